"""Readers and writers: Parquet tables, delivered workbooks, JDBC and price files."""
