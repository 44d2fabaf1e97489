"""Text sinks: delimited part files written into a folder that must be new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Blanks at the edges of a text are part of it.
_EDGE_BLANKS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_text(df: DataFrame, path: str, sep: str = ";") -> str:
    """Write ``df`` as headerless delimited part files into a new folder.

    The folder must not exist (the write fails rather than overwrite).  A
    sorted DataFrame is range-partitioned by Spark, so part files follow the
    sort order and each keeps its rows in order: reading the parts in name
    order gives the rows back in the result's order.
    """
    (
        df.write.mode("errorifexists")
        .option("sep", sep)
        .option("header", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .options(**_EDGE_BLANKS)
        .csv(path)
    )
    return path


def read_text_result(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """Read delimited part files written by :func:`write_text` with their schema.

    An empty field is null and a quoted empty field an empty text.  The
    reader tells them apart only if null has a name that no field has.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("nullValue", "\0")
        .option("dateFormat", "yyyy-MM-dd")
        .options(**_EDGE_BLANKS)
        .csv(path)
    )


def format_lines(df: DataFrame, cols: list[str], sep: str = "\t") -> DataFrame:
    """Render each row as one delimited line in a single ``line`` column; a null is an empty field."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    return df.select(F.concat_ws(sep, *fields).alias("line"))


def write_lines(df: DataFrame, path: str) -> str:
    """Write a one-column ``line`` DataFrame as plain text part files."""
    df.write.mode("errorifexists").text(path)
    return path
