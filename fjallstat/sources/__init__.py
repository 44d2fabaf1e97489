"""Readers and writers: Parquet tables, delimited text feeds and text sinks."""
