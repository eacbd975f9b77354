"""Readers and writers: Parquet tables, SQL databases, workbooks, CSV files and the mart."""
