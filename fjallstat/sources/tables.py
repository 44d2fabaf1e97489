"""Reading the project's Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fjallstat.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, typed by its declared schema when known.

    Passing the schema skips footer inference and fails fast on a drifted
    file; column pruning and filter pushdown still reach the Parquet scan.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder, by attribute or name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def temperature(self) -> DataFrame:
        return self["temperature_readings"]

    @property
    def precipitation(self) -> DataFrame:
        return self["precipitation_readings"]

    @property
    def stations(self) -> DataFrame:
        return self["stations"]

    @property
    def region_stations(self) -> DataFrame:
        return self["region_stations"]

    @property
    def raw_lines(self) -> DataFrame:
        return self["raw_lines"]

    @property
    def employees(self) -> DataFrame:
        return self["shop_employees"]

    @property
    def depts(self) -> DataFrame:
        return self["shop_depts"]

    @property
    def parts(self) -> DataFrame:
        return self["shop_parts"]

    @property
    def suppliers(self) -> DataFrame:
        return self["shop_suppliers"]

    @property
    def cities(self) -> DataFrame:
        return self["shop_cities"]

    @property
    def items(self) -> DataFrame:
        return self["shop_items"]

    @property
    def supply(self) -> DataFrame:
        return self["shop_supply"]


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Names a typed DataFrame for SQL (``spark.sql``) in this session."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def register_tables(spark: SparkSession, data_dir: str, names=None) -> list[str]:
    """Registers every known table of a data folder as a view under its own name.

    Afterwards questions can also be asked in Spark SQL, for example
    ``spark.sql("SELECT name FROM shop_depts ORDER BY lower(name)")``.
    Returns the names registered.
    """
    out = []
    for name in names or TABLES:
        register_view(read_table(spark, data_dir, name), name)
        out.append(name)
    return out
