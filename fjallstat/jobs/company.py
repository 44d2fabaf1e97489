"""Company questions over the shop tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fjallstat.plans import company as co
from fjallstat.plans import tables as tb
from fjallstat.plans.dropout import dropout_cover
from fjallstat.plans.teams import team_payroll
from fjallstat.session import new_folder
from fjallstat.sources.tables import Tables

CHEAP_ITEMS_TABLE = "cheap_items"
VALID_ITEMS_TABLE = "valid_cheap_items"
REJECTED_ITEMS_TABLE = "rejected_cheap_items"


def all_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee row as stored."""
    return Tables(spark, data_dir).employees


def department_names_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department names, alphabetical without regard to case."""
    return co.department_names(Tables(spark, data_dir).depts)


def parts_out_of_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts with nothing on hand."""
    return co.parts_out_of_stock(Tables(spark, data_dir).parts)


def employees_in_salary_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees earning 9000 to 10000, both included."""
    return co.employees_by_salary(Tables(spark, data_dir).employees, 9000, 10000)


def employee_start_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's age in their start year."""
    return co.employee_start_age(Tables(spark, data_dir).employees)


def employees_surname_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose last name ends with 'son'."""
    return co.employees_by_surname(Tables(spark, data_dir).employees, "son")


def supplier_items_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the supplier named Kestrel-Lund, by scalar subquery."""
    t = Tables(spark, data_dir)
    return co.supplier_items_by_name(t.items, t.suppliers, "Kestrel-Lund")


def supplier_items_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of suppliers named Kestrel-Lund, by join."""
    t = Tables(spark, data_dir)
    return co.supplier_items_join(t.items, t.suppliers, "Kestrel-Lund")


def cities_with_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities with at least one supplier."""
    t = Tables(spark, data_dir)
    return co.cities_with_suppliers(t.cities, t.suppliers)


def heavier_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts heavier than the part named 'card reader', by scalar subquery."""
    return co.heavier_parts(Tables(spark, data_dir).parts, "card reader")


def heavier_parts_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts heavier than any part named 'card reader', one row per such pair."""
    return co.heavier_parts_pairs(Tables(spark, data_dir).parts, "card reader")


def average_part_weight_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weight of black parts."""
    return co.average_part_weight(Tables(spark, data_dir).parts, "black")


def delivered_weight_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered weight per supplier located in Mass."""
    t = Tables(spark, data_dir)
    return co.delivered_weight(t.supply, t.suppliers, t.cities, t.parts, "mass")


def items_below_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items priced below the mean price."""
    return co.items_below_average_price(Tables(spark, data_dir).items)


def materialize_cheap_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreates the cheap-item table, fills it all or nothing, and reads it back."""
    t = Tables(spark, data_dir)
    location = new_folder(spark, CHEAP_ITEMS_TABLE)
    return tb.materialize_cheap_items(spark, t.items, t.depts, t.suppliers, CHEAP_ITEMS_TABLE, location).table


def materialize_valid_cheap_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills a new item table with valid cheap items, quarantining the others."""
    t = Tables(spark, data_dir)
    return tb.materialize_valid_cheap_items(
        spark,
        t.items,
        t.depts,
        t.suppliers,
        VALID_ITEMS_TABLE,
        new_folder(spark, VALID_ITEMS_TABLE),
        REJECTED_ITEMS_TABLE,
        new_folder(spark, REJECTED_ITEMS_TABLE),
    )


def audit_item_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows breaking key, reference, length or sign rules."""
    t = Tables(spark, data_dir)
    return co.audit_items(t.items, t.depts, t.suppliers)


def audit_employee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows with repeated ids, impossible dates or unknown managers."""
    return co.audit_employees(Tables(spark, data_dir).employees)


def audit_supply_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery rows pointing to missing parts or suppliers."""
    t = Tables(spark, data_dir)
    return co.audit_supply(t.supply, t.parts, t.suppliers)


def supplier_delivery_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, quantity, weight and shipping span per supplier."""
    t = Tables(spark, data_dir)
    return co.supplier_delivery_totals(t.supply, t.parts, t.suppliers)


def parts_never_supplied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts no delivery has brought."""
    t = Tables(spark, data_dir)
    return co.parts_never_supplied(t.parts, t.supply)


def top_suppliers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three heaviest-delivering suppliers per state."""
    t = Tables(spark, data_dir)
    return co.top_suppliers_by_state(t.supply, t.suppliers, t.cities, t.parts, 3)


def employee_reporting_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top of each employee's management chain and its distance."""
    return co.reporting_depth(Tables(spark, data_dir).employees)


def department_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and stock value per department."""
    t = Tables(spark, data_dir)
    return co.department_stock_value(t.items, t.depts)


def manager_team_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and total salary of everyone below each manager."""
    return team_payroll(Tables(spark, data_dir).employees)


def supplier_dropout_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts lost if a supplier drops out, and the supplier that could take over most others."""
    return dropout_cover(Tables(spark, data_dir).supply)


def run_company_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreates the cheap-item table and answers the fourteen questions in order.

    Each answer is written to a folder of its own.  Returns one row per
    question: its number, name, the answer's folder and its number of rows.
    """
    answers = [
        ("all_employees", all_employees),
        ("department_names_sorted", department_names_sorted),
        ("parts_out_of_stock", parts_out_of_stock),
        ("employees_in_salary_range", employees_in_salary_range),
        ("employee_start_age", employee_start_age),
        ("employees_surname_suffix", employees_surname_suffix),
        ("supplier_items_by_name", supplier_items_by_name),
        ("supplier_items_join", supplier_items_join),
        ("cities_with_suppliers", cities_with_suppliers),
        ("heavier_parts", heavier_parts),
        ("heavier_parts_pairs", heavier_parts_pairs),
        ("average_part_weight_by_color", average_part_weight_by_color),
        ("delivered_weight_by_state", delivered_weight_by_state),
        ("materialize_cheap_items", materialize_cheap_items),
    ]
    base, rows = new_folder(spark, "company_questions"), []
    for number, (name, job) in enumerate(answers, start=1):
        folder = f"{base}/{number:02d}-{name}"
        job(spark, data_dir).write.parquet(folder)
        rows.append((number, name, folder, spark.read.parquet(folder).count()))
    return spark.createDataFrame(rows, "question int, name string, folder string, n_rows bigint")
