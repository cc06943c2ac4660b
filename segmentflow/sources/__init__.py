"""Readers and writers: project tables, CSV and Parquet files, replicas, JDBC, matrices."""
