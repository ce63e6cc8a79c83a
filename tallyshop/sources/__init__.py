"""Readers and writers: Parquet tables, CSV files, a JDBC database and versioned tables."""
