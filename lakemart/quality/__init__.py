"""Data-quality checks. Parquet does not enforce constraints, so these jobs report violations."""
