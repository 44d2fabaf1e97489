"""Creating, filling and reading back catalog tables with declared columns.

Parquet tables carry column types (including ``VARCHAR(20)``, which Spark
enforces on insert) but no keys, so key and reference rules are audited
with DataFrame jobs before anything is inserted.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjallstat.operators.audit import constraint_rules, rule_violations
from fjallstat.plans.company import ITEM_COLS, item_constraints, items_below_average_price

log = logging.getLogger(__name__)

# Declared columns of the cheap-item table.
ITEM_TABLE_COLUMNS = "id BIGINT NOT NULL, name VARCHAR(20), dept BIGINT, price BIGINT, qoh BIGINT, supplier BIGINT"
QUARANTINE_COLUMNS = "id BIGINT, name STRING, dept BIGINT, price BIGINT, qoh BIGINT, supplier BIGINT, reason STRING"

# Rules a row must satisfy to enter the item table.
TABLE_RULES = (
    "null_id",
    "duplicate_id",
    "name_too_long",
    "negative_id",
    "negative_price",
    "negative_qoh",
    "unknown_dept",
    "unknown_supplier",
)


def recreate_table(spark: SparkSession, name: str, columns: str, location: str) -> None:
    """Drops ``name`` if present and creates it with explicit columns at ``location``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{location}'")


def insert_select(spark: SparkSession, name: str, df: DataFrame, columns: list[str]) -> None:
    """Appends ``df`` to table ``name``, matching the listed columns by position."""
    df.select(*columns).write.insertInto(name)


@dataclass
class Materialized:
    inserted: bool
    violations: DataFrame
    table: DataFrame


def candidate_violations(candidates: DataFrame, depts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every (candidate row, broken table rule), repeated ids judged among the candidates."""
    flagged, rules = constraint_rules(candidates, **item_constraints(depts, suppliers))
    rules = [r for r in rules if r[0] in TABLE_RULES]
    return rule_violations(flagged, rules, ITEM_COLS)


def materialize_cheap_items(
    spark: SparkSession, items: DataFrame, depts: DataFrame, suppliers: DataFrame, name: str, location: str
) -> Materialized:
    """Recreates the item table and fills it with the items below the mean price.

    All or nothing: the candidates are audited first, and on any violation
    nothing is inserted and the table reads back empty.
    """
    candidates = items_below_average_price(items)
    violations = candidate_violations(candidates, depts, suppliers)
    recreate_table(spark, name, ITEM_TABLE_COLUMNS, location)
    ok = violations.isEmpty()
    if ok:
        insert_select(spark, name, candidates, ITEM_COLS)
    else:
        log.warning("table %s left empty: candidate rows break its keys or domains", name)
    return Materialized(ok, violations, spark.table(name))


def materialize_valid_cheap_items(
    spark: SparkSession,
    items: DataFrame,
    depts: DataFrame,
    suppliers: DataFrame,
    name: str,
    location: str,
    quarantine_name: str,
    quarantine_location: str,
) -> DataFrame:
    """Fills a new item table with the valid cheap items and quarantines the rest.

    A candidate is rejected for any broken rule (all rows of a repeated id
    are rejected), but its id may be negative; its reasons are joined with commas in the quarantine
    table.  Recreating both tables makes a rerun give the same result.
    """
    candidates = items_below_average_price(items)
    flagged, rules = constraint_rules(candidates, **item_constraints(depts, suppliers))
    rules = [r for r in rules if r[0] in TABLE_RULES and r[0] != "negative_id"]
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(r)) for r, cond in rules])
    judged = flagged.select(*ITEM_COLS, F.array_join(F.filter(names, lambda x: x.isNotNull()), ",").alias("reason"))
    recreate_table(spark, name, ITEM_TABLE_COLUMNS, location)
    recreate_table(spark, quarantine_name, QUARANTINE_COLUMNS, quarantine_location)
    insert_select(spark, quarantine_name, judged.where(F.col("reason") != ""), [*ITEM_COLS, "reason"])
    insert_select(spark, name, judged.where(F.col("reason") == ""), ITEM_COLS)
    return spark.table(name)
