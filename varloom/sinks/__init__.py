"""Output writers: restartable stores and layouts for Parquet and BED files."""
