"""Readers and writers: Parquet tables, CSV exports, JDBC and the append store."""
