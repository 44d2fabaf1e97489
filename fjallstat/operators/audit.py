"""Rule audits that return the violating rows, one row per (row, broken rule)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_violations(df: DataFrame, rules: list[tuple[str, Column]], keep: list[str]) -> DataFrame:
    """One output row per input row and rule it breaks, in a single pass.

    Each row gets the array of names of the rules it breaks, which is then
    exploded; a row breaking three rules appears three times and a repeated
    input row repeats its output.  Columns: rule, then ``keep``.
    """
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    broken = F.filter(names, lambda x: x.isNotNull())
    return df.select(F.explode(broken).alias("rule"), *keep)


def repeated_keys(df: DataFrame, key: str, flag: str = "_repeated") -> DataFrame:
    """Adds a boolean ``flag``: the non-null key occurs on two or more rows.

    Counts per key with a partial aggregate and joins the repeated keys back,
    which adaptive execution broadcasts or skew-splits as their size demands.
    """
    dups = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(key, F.lit(True).alias(flag))
    )
    return df.join(dups, on=key, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def constraint_rules(
    df: DataFrame,
    primary_key: str | None = None,
    foreign_keys: list[tuple[str, DataFrame, str]] = (),
    domains: list[tuple[str, Column]] = (),
) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """A table's declared keys and domains as rules, and the table with the flags they need.

    ``primary_key`` gives rules 'null_<key>' and 'duplicate_<key>' (every row
    of a repeated key); each foreign key (column, referenced table,
    referenced column) gives 'unknown_<column>' for a non-null value with no
    match; ``domains`` are (name, condition that marks a violation).
    Reference tables are reduced to their distinct keys before the join.
    """
    keys: list[tuple[str, Column]] = []
    references: list[tuple[str, Column]] = []
    flagged = df
    if primary_key is not None:
        flagged = repeated_keys(flagged, primary_key, "_dup_key")
        keys = [(f"null_{primary_key}", F.col(primary_key).isNull()), (f"duplicate_{primary_key}", F.col("_dup_key"))]
    for i, (col, ref, ref_col) in enumerate(foreign_keys):
        flag = f"_fk{i}"
        ids = ref.select(F.col(ref_col).alias(col)).distinct().withColumn(flag, F.lit(True))
        flagged = flagged.join(ids, col, "left")
        references.append((f"unknown_{col}", F.col(col).isNotNull() & F.col(flag).isNull()))
    return flagged, [*keys, *domains, *references]


def audit_constraints(df: DataFrame, keep: list[str], **constraints) -> DataFrame:
    """Rows breaking a table's declared keys and domains, one row per (row, rule); see :func:`constraint_rules`."""
    flagged, rules = constraint_rules(df, **constraints)
    return rule_violations(flagged, rules, keep)
