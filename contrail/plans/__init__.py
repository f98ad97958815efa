"""End-to-end jobs: ingest, preprocessing, dataset preparation, profiling."""
