"""Readers and writers: Parquet folders, the warehouse, catalog tables, text files and JDBC."""
