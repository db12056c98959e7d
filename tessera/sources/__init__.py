"""Readers and writers: Parquet folders, catalog tables, CSV and JDBC."""
