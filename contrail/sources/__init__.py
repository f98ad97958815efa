"""Readers and writers: landed snapshots, the hourly state table, the window
store and the training dataset."""
