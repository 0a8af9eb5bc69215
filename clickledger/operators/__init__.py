"""DataFrame transformations for warehouse models, analytics, data quality checks and profiling."""
