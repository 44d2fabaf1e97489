"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds one Parquet file per table (``<name>.parquet``).  Jobs
that write results (text exports, tables, stream sinks) write into new
folders below the session's work root and return what they wrote.
"""
