"""Data sources and sinks: Parquet, CSV, JDBC databases and job-managed tables."""
