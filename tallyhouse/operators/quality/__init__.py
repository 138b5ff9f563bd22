"""Data quality checks and validated loads for the constraints that Parquet does not enforce."""
