"""Department-store company questions.

Inputs are the company tables (employees, depts, parts, suppliers, cities,
items, supply).  Text comparisons that ignore case lower-case both sides
and keep accents and white space significant.  Lookups by name are scalar
subqueries, so a name that matches several rows fails the job instead of
silently picking one.  Deliveries are skewed towards a few suppliers, so
they are pre-aggregated per (supplier, part) before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fjallstat.operators.audit import audit_constraints, repeated_keys, rule_violations
from fjallstat.operators.ranking import top_k
from fjallstat.session import work_root

EMPLOYEE_COLS = ["id", "name", "salary", "manager", "birthyear", "startyear"]
ITEM_COLS = ["id", "name", "dept", "price", "qoh", "supplier"]
PART_COLS = ["id", "name", "color", "weight", "qoh"]


def _same_text(c: str | Column, value: str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(col) == F.lower(F.lit(value))


def department_names(depts: DataFrame) -> DataFrame:
    """Every department name, alphabetical without regard to case."""
    return depts.select("name").orderBy(F.lower("name"))


def parts_out_of_stock(parts: DataFrame) -> DataFrame:
    return parts.where(F.col("qoh") == 0)


def employees_by_salary(employees: DataFrame, low: int = 9000, high: int = 10000) -> DataFrame:
    return employees.where(F.col("salary").between(low, high))


def employee_start_age(employees: DataFrame) -> DataFrame:
    """Name and age at start (start year minus birth year, as computed)."""
    return employees.select("name", (F.col("startyear") - F.col("birthyear")).cast("int").alias("age"))


def employees_by_surname(employees: DataFrame, suffix: str = "son") -> DataFrame:
    """Names stored as 'Last, First' whose last name ends with ``suffix``."""
    return employees.where(F.lower("name").contains(suffix.lower() + ","))


def supplier_items_by_name(items: DataFrame, suppliers: DataFrame, name: str = "Kestrel-Lund") -> DataFrame:
    """Items of the one supplier with this name; several matches fail the job."""
    supplier_id = suppliers.where(_same_text("name", name)).select("id").scalar()
    return items.where(F.col("supplier") == supplier_id)


def supplier_items_join(items: DataFrame, suppliers: DataFrame, name: str = "Kestrel-Lund") -> DataFrame:
    """Items of every supplier with this name, by joining items to suppliers."""
    matching = suppliers.where(_same_text("name", name)).select(F.col("id").alias("_sid"))
    return items.join(matching, items["supplier"] == matching["_sid"]).select(*[items[c] for c in ITEM_COLS])


def cities_with_suppliers(cities: DataFrame, suppliers: DataFrame) -> DataFrame:
    return cities.join(suppliers.select(F.col("city").alias("id")), "id", "left_semi")


def heavier_parts(parts: DataFrame, name: str = "card reader") -> DataFrame:
    """Name and colour of parts heavier than the one part with this name."""
    weight = parts.where(_same_text("name", name)).select("weight").scalar()
    return parts.where(F.col("weight") > weight).select("name", "color")


def heavier_parts_pairs(parts: DataFrame, name: str = "card reader") -> DataFrame:
    """One row per (part, matching part) pair where the part is heavier.

    The matching parts are counted per weight and added up from the lightest
    weight, so a part learns from its own weight how often it is repeated and
    the two sides are never compared with each other.
    """
    per_weight = parts.where(F.col("weight").isNotNull()).groupBy("weight").agg(F.count_if(_same_text("name", name)).alias("_n"))
    lighter = F.sum("_n").over(Window.orderBy("weight").rowsBetween(Window.unboundedPreceding, -1))
    repeats = per_weight.withColumn("_pairs", lighter).where("_pairs > 0").select("weight", "_pairs")
    pairs = parts.join(repeats, "weight").withColumn("_pair", F.explode(F.sequence(F.lit(1).cast("long"), "_pairs")))
    return pairs.select("name", "color")


def average_part_weight(parts: DataFrame, color: str = "black") -> DataFrame:
    """Mean non-null weight of parts of one colour; one row, null when none."""
    return parts.where(_same_text("color", color)).agg(F.avg("weight").alias("avg_weight"))


def _delivery_weights(supply: DataFrame, parts: DataFrame) -> DataFrame:
    """Per supplier: sum of quantity times part weight over deliveries of existing parts.

    Quantities are summed per (supplier, part) first; ``weight * sum(quan)``
    equals the sum of products exactly, and the join then meets one row per
    pair instead of one per delivery.  Columns: supplier, total_weight.
    """
    per_part = supply.groupBy("supplier", "part").agg(F.sum("quan").alias("_q"))
    weights = parts.select(F.col("id").alias("part"), F.col("weight").cast("bigint").alias("_w"))
    return (
        per_part.join(weights, "part", "inner")
        .groupBy("supplier")
        .agg(F.sum(F.col("_q") * F.col("_w")).alias("total_weight"))
    )


def delivered_weight(
    supply: DataFrame, suppliers: DataFrame, cities: DataFrame, parts: DataFrame, state: str = "mass"
) -> DataFrame:
    """Total delivered weight per supplier located in one state: id, name, total_weight."""
    in_state = cities.where(_same_text("state", state)).select(F.col("id").alias("city"))
    located = suppliers.join(in_state, "city", "left_semi").select("id", "name")
    deliveries = supply.join(located.select(F.col("id").alias("supplier")), "supplier", "left_semi")
    totals = _delivery_weights(deliveries, parts).withColumnRenamed("supplier", "id")
    return located.join(totals, "id").select("id", "name", "total_weight")


def items_below_average_price(items: DataFrame) -> DataFrame:
    """Items priced strictly below the mean of all non-null prices."""
    mean = items.agg(F.avg("price")).scalar()
    return items.where(F.col("price") < mean)


def parts_never_supplied(parts: DataFrame, supply: DataFrame) -> DataFrame:
    return parts.join(supply.select(F.col("part").alias("id")), "id", "left_anti")


def supplier_delivery_totals(supply: DataFrame, parts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Deliveries, quantity, weight and shipping span per supplier seen in deliveries."""
    per_part = supply.groupBy("supplier", "part").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("quan").alias("_q"),
        F.min("shipdate").alias("_first"),
        F.max("shipdate").alias("_last"),
    )
    weights = parts.select(F.col("id").alias("part"), F.col("weight").cast("bigint").alias("_w"))
    totals = (
        per_part.join(weights, "part", "left")
        .groupBy("supplier")
        .agg(
            F.sum("_n").alias("n_deliveries"),
            F.sum("_q").alias("total_quan"),
            F.sum(F.col("_q") * F.col("_w")).alias("total_weight"),
            F.min("_first").alias("first_ship"),
            F.max("_last").alias("last_ship"),
        )
    )
    known = suppliers.select(F.col("id").alias("supplier")).distinct().withColumn("known_supplier", F.lit(True))
    return totals.join(known, "supplier", "left").select(
        "supplier",
        "n_deliveries",
        "total_quan",
        "total_weight",
        "first_ship",
        "last_ship",
        F.coalesce(F.col("known_supplier"), F.lit(False)).alias("known_supplier"),
    )


def top_suppliers_by_state(
    supply: DataFrame, suppliers: DataFrame, cities: DataFrame, parts: DataFrame, k: int = 3
) -> DataFrame:
    """The ``k`` suppliers with the largest delivered weight per state."""
    state = F.lower(F.trim(F.col("state")))
    located = suppliers.join(
        cities.where(F.col("state").isNotNull()).select(F.col("id").alias("city"), state.alias("state")), "city"
    ).select("id", "name", "state")
    totals = _delivery_weights(supply, parts).where(F.col("total_weight").isNotNull()).withColumnRenamed("supplier", "id")
    ranked = top_k(located.join(totals, "id"), ["state"], [F.desc("total_weight"), F.asc("id")], k)
    return ranked.select("state", F.col("rank").cast("int").alias("rank"), "id", "name", "total_weight")


def audit_employees(employees: DataFrame) -> DataFrame:
    """Employee rows with repeated ids, start before birth or an unknown manager."""
    ids = employees.select(F.col("id").alias("manager")).distinct().withColumn("_known", F.lit(True))
    flagged = repeated_keys(employees, "id", "_dup").join(ids, "manager", "left")
    rules = [
        ("duplicate_id", F.col("_dup")),
        ("start_before_birth", F.col("startyear") < F.col("birthyear")),
        ("unknown_manager", F.col("manager").isNotNull() & F.col("_known").isNull()),
    ]
    return rule_violations(flagged, rules, ["id", "name", "manager", "birthyear", "startyear"])


def item_constraints(depts: DataFrame, suppliers: DataFrame) -> dict:
    """The item table's key, references and domains, for the audits in ``operators/audit.py``."""
    return {
        "primary_key": "id",
        "foreign_keys": [("dept", depts, "id"), ("supplier", suppliers, "id")],
        "domains": [
            ("name_too_long", F.char_length("name") > 20),
            ("negative_id", F.col("id") < 0),
            ("negative_price", F.col("price") < 0),
            ("negative_qoh", F.col("qoh") < 0),
        ],
    }


def audit_items(items: DataFrame, depts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One row per (item row, broken rule): rule, then the item's columns; ids may be negative here."""
    return audit_constraints(items, ITEM_COLS, **item_constraints(depts, suppliers)).where(F.col("rule") != "negative_id")


def audit_supply(supply: DataFrame, parts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Delivery rows whose part or supplier has no row in its table."""
    part_ids = parts.select(F.col("id").alias("part")).distinct().withColumn("_part_ok", F.lit(True))
    supplier_ids = suppliers.select(F.col("id").alias("supplier")).distinct().withColumn("_sup_ok", F.lit(True))
    flagged = supply.join(part_ids, "part", "left").join(supplier_ids, "supplier", "left")
    rules = [
        ("unknown_part", F.col("_part_ok").isNull()),
        ("unknown_supplier", F.col("_sup_ok").isNull()),
    ]
    return rule_violations(flagged, rules, ["supplier", "part", "shipdate", "quan"])


def reporting_depth(employees: DataFrame) -> DataFrame:
    """Top of each employee's management chain and the number of steps to it.

    Pointer jumping: every open row holds an ancestor and its distance, and
    each round replaces the ancestor by the ancestor's ancestor, so chains
    of length L resolve in about log2(L) rounds, each a join of the id table
    with itself.  A chain through an id whose rows disagree on the manager,
    through an unknown manager, or into a cycle (distance beyond the number
    of ids) ends with null top and depth.  Rounds are checkpointed.
    Columns: id, top_id, depth.
    """
    work_root(employees.sparkSession)
    per_id = employees.groupBy("id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("manager").alias("_nm"),
        F.min("manager").alias("_lo"),
        F.max("manager").alias("_hi"),
    )
    consistent = (F.col("_nm") == 0) | ((F.col("_nm") == F.col("_n")) & (F.col("_lo") == F.col("_hi")))
    base = per_id.select("id", consistent.alias("ok"), F.when(consistent, F.col("_lo")).alias("manager"))
    known = per_id.select(F.col("id").alias("manager"), F.lit(True).alias("_known"))
    base = base.join(known, "manager", "left")
    n_ids = per_id.count()
    status = (
        F.when(~F.col("ok"), "bad")
        .when(F.col("manager").isNull(), "done")
        .when(F.col("_known").isNull(), "bad")
        .otherwise("open")
    )
    state = base.select(
        "id",
        status.alias("status"),
        F.when(status == "open", F.col("manager")).alias("ptr"),
        F.when(status == "open", F.lit(1)).when(status == "done", F.lit(0)).alias("dist"),
        F.when(status == "done", F.col("id")).alias("top"),
    ).checkpoint()
    while not state.where(F.col("status") == "open").isEmpty():
        s = state.alias("s")
        p = state.select(
            F.col("id").alias("p_id"),
            F.col("status").alias("p_status"),
            F.col("ptr").alias("p_ptr"),
            F.col("dist").alias("p_dist"),
            F.col("top").alias("p_top"),
        )
        j = s.join(p, F.col("s.ptr") == F.col("p_id"), "left")
        is_open = F.col("status") == "open"
        new_dist = F.col("dist") + F.col("p_dist")
        nxt_status = (
            F.when(~is_open, F.col("status"))
            .when(F.col("p_status") == "done", "done")
            .when(F.col("p_status") == "bad", "bad")
            .when(new_dist > n_ids, "bad")
            .otherwise("open")
        )
        state = j.select(
            "id",
            nxt_status.alias("status"),
            F.when(is_open & (F.col("p_status") == "open"), F.col("p_ptr")).when(~is_open, F.col("ptr")).alias("ptr"),
            F.when(is_open, new_dist).otherwise(F.col("dist")).alias("dist"),
            F.when(is_open & (F.col("p_status") == "done"), F.col("p_top")).when(~is_open, F.col("top")).alias("top"),
        ).checkpoint()
    done = F.col("status") == "done"
    return state.select(
        "id", F.when(done, F.col("top")).alias("top_id"), F.when(done, F.col("dist")).cast("int").alias("depth")
    )


def department_stock_value(items: DataFrame, depts: DataFrame) -> DataFrame:
    """Items and stock value (price times quantity on hand) per department.

    Items whose department is not in the department table are left out;
    rows with a null price or quantity count as items but add no value.
    Columns: dept, name, n_items, stock_value.
    """
    per_dept = items.groupBy("dept").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum(F.col("price") * F.col("qoh")).alias("stock_value")
    )
    names = depts.select(F.col("id").alias("dept"), "name")
    return per_dept.join(names, "dept").select("dept", "name", "n_items", "stock_value")
