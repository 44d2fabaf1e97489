"""Spark jobs for weather-station time series and a department-store database.

Climate summaries, kernel-regression temperature forecasts, feed ingestion
and audits, company queries and streaming upkeep, each written as DataFrame
plans that Catalyst optimizes and runs at cluster scale.
"""

__version__ = "0.1.0"
