"""Declared schemas of every table the jobs read or write.

Columns are typed once, at the source; every operator accepts any DataFrame
with these columns, so Parquet tables and parsed text feeds are
interchangeable.
"""

from pyspark.sql import types as T

READINGS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("quality", T.StringType()),
    ]
)

# Live deliveries of readings, in order of arrival.
PRECIPITATION_FEED = T.StructType(
    [T.StructField("delivery_id", T.LongType()), T.StructField("received", T.TimestampNTZType()), *READINGS.fields]
)

# Readings stored with a partition for each year.
READINGS_BY_YEAR = T.StructType([*READINGS.fields, T.StructField("year", T.IntegerType())])

STATIONS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("active_from", T.DateType()),
        T.StructField("active_to", T.DateType()),
        T.StructField("elevation", T.DoubleType()),
    ]
)

REGION_STATIONS = T.StructType(
    [T.StructField("region", T.StringType()), T.StructField("station", T.StringType())]
)

RAW_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("received", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

EMPLOYEES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("salary", T.IntegerType()),
        T.StructField("manager", T.LongType()),
        T.StructField("birthyear", T.IntegerType()),
        T.StructField("startyear", T.IntegerType()),
    ]
)

DEPTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("store", T.IntegerType()),
        T.StructField("floor", T.IntegerType()),
        T.StructField("manager", T.LongType()),
    ]
)

PARTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("qoh", T.IntegerType()),
    ]
)

SUPPLIERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.LongType()),
    ]
)

CITIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

ITEMS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("dept", T.LongType()),
        T.StructField("price", T.LongType()),
        T.StructField("qoh", T.LongType()),
        T.StructField("supplier", T.LongType()),
    ]
)

SUPPLY = T.StructType(
    [
        T.StructField("supplier", T.LongType()),
        T.StructField("part", T.LongType()),
        T.StructField("shipdate", T.DateType()),
        T.StructField("quan", T.IntegerType()),
    ]
)

# Typed readings as produced by the line parser, keyed by the feed line.
PARSED_READINGS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("quality", T.StringType()),
    ]
)

PARSED_STATIONS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

TABLES = {
    "temperature_readings": READINGS,
    "precipitation_readings": READINGS,
    "precipitation_feed": PRECIPITATION_FEED,
    "stations": STATIONS,
    "region_stations": REGION_STATIONS,
    "raw_lines": RAW_LINES,
    "shop_employees": EMPLOYEES,
    "shop_depts": DEPTS,
    "shop_parts": PARTS,
    "shop_suppliers": SUPPLIERS,
    "shop_cities": CITIES,
    "shop_items": ITEMS,
    "shop_supply": SUPPLY,
}
