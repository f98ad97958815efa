"""DataFrame operators: validation, deduplication, rates, tracks, windows,
datasets, resampling and profiling."""
