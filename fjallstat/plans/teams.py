"""Totals over everyone below each manager, direct and indirect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjallstat.session import work_root

_TOTALS = ("heads", "salaries", "payroll")


def team_payroll(employees: DataFrame) -> DataFrame:
    """Headcount and payroll below each manager: id, direct_reports, team_size, team_payroll.

    An id counts once, with its largest salary and the manager that all its
    rows agree on (none if they differ; null counts as a value).  A team is
    every other employee whose chain of managers leads to its head.  In a
    circle of managers everyone heads all others in it and everyone below
    them.  team_payroll is null if no salary in the team is known.  Heads of
    empty teams and rows without an id are left out.

    Chains double in each step: an id with the totals of the n levels below it
    takes those of the ids n levels down, so the steps grow with the logarithm
    of the depth and no list of managers and their people arises.  Once the
    ids that chains lead to no longer become fewer, they are the circles.
    """
    work_root(employees.sparkSession)
    own = _one_row_per_id(employees).checkpoint()
    state, circles, before = own.withColumn("above", F.col("manager")), None, None
    while True:
        circles = state.where("above IS NOT NULL").select(F.col("above").alias("id")).distinct().checkpoint()
        if (left := circles.count()) == before or left == 0:
            break
        state, before = _doubled(state).checkpoint(), left
    below = state.join(circles, "id", "left_anti").select("id", *_TOTALS)
    if left:
        below = below.union(_circle_totals(own, state, circles))
    direct = own.where("manager <> id").groupBy(F.col("manager").alias("id")).agg(F.count("*").alias("direct_reports"))
    mine = own.select("id", *[F.col(c).alias(f"own_{c}") for c in _TOTALS])
    team = {c: F.col(c) - F.col(f"own_{c}") for c in _TOTALS}
    return (
        below.join(mine, "id")
        .join(direct, "id")
        .select("id", "direct_reports", team["heads"].alias("team_size"), F.when(team["salaries"] > 0, team["payroll"]).alias("team_payroll"))
        .where("team_size > 0")
    )


def _one_row_per_id(employees: DataFrame) -> DataFrame:
    """id, manager (null unless it is an employee), heads (1), salaries (0 or 1) and payroll."""
    agreed = (F.count("manager") == F.count("*")) & (F.min("manager") == F.max("manager"))
    ids = employees.where("id IS NOT NULL").groupBy("id").agg(
        F.when(agreed, F.min("manager")).alias("manager"), F.max("salary").cast("long").alias("salary")
    )
    known = ids.select(F.col("id").alias("manager"), F.col("id").alias("known"))
    return ids.join(known, "manager", "left").select(
        "id",
        F.col("known").alias("manager"),
        F.lit(1).cast("long").alias("heads"),
        F.when(F.col("salary").isNull(), 0).otherwise(1).cast("long").alias("salaries"),
        F.coalesce("salary", F.lit(0)).alias("payroll"),
    )


def _doubled(state: DataFrame) -> DataFrame:
    """Totals over twice as many levels, and the id twice as many levels above."""
    added = state.where("above IS NOT NULL").groupBy(F.col("above").alias("id")).agg(*[F.sum(c).alias(f"more_{c}") for c in _TOTALS])
    higher = state.select(F.col("id").alias("above"), F.col("above").alias("higher"))
    return (
        state.join(added, "id", "left")
        .join(higher, "above", "left")
        .select("id", "manager", F.col("higher").alias("above"), *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in _TOTALS])
    )


def _circle_totals(own: DataFrame, state: DataFrame, circles: DataFrame) -> DataFrame:
    """For each id on a circle, the totals of everyone whose chain leads there.

    A circle is named by its least id, found by doubling too.
    """
    named = own.join(circles, "id", "left_semi").select("id", F.col("manager").alias("above"), F.col("id").alias("circle")).checkpoint()
    changed = True
    while changed:
        after = named.select(F.col("id").alias("above"), F.col("above").alias("higher"), F.col("circle").alias("other"))
        after = named.join(after, "above").select(
            "id", F.col("higher").alias("above"), F.least("circle", "other").alias("circle"), (F.col("other") < F.col("circle")).alias("lower")
        )
        named = after.checkpoint()
        changed = not named.where("lower").isEmpty()
    names = named.select("id", "circle")
    leading = own.join(state.select("id", "above"), "id").join(names.withColumnRenamed("id", "above"), "above")
    totals = leading.groupBy("circle").agg(*[F.sum(c).alias(c) for c in _TOTALS])
    return names.join(totals, "circle").select("id", *_TOTALS)
