"""Published per-region station lists, cleaned for membership filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Leading and trailing white space, including carriage returns and tabs.
_EDGE_SPACE = r"^\s+|\s+$"


def clean_region_lists(region_stations: DataFrame) -> DataFrame:
    """One row per distinct (region, trimmed station id); empty ids are dropped.

    Leading zeros are significant ('010023' and '10023' differ) and the
    region text is kept exactly.  Columns: region, station.
    """
    trimmed = region_stations.select("region", F.regexp_replace("station", _EDGE_SPACE, "").alias("station"))
    return trimmed.where(F.col("station") != "").distinct()


def region_station_set(region_stations: DataFrame, region: str) -> DataFrame:
    """The distinct cleaned station ids listed for one region: station."""
    return clean_region_lists(region_stations.where(F.col("region") == region)).select("station")
