"""Complete jobs. Each reads a warehouse folder of Parquet tables and returns a DataFrame."""
