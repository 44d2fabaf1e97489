"""Company jobs against DuckDB over the same tables."""

import pytest

from fjallstat.jobs import company

ORDERED = {"department_names_sorted": None}

JOBS = [
    "all_employees",
    "department_names_sorted",
    "parts_out_of_stock",
    "employees_in_salary_range",
    "employee_start_age",
    "employees_surname_suffix",
    "supplier_items_by_name",
    "supplier_items_join",
    "cities_with_suppliers",
    "heavier_parts",
    "heavier_parts_pairs",
    "average_part_weight_by_color",
    "delivered_weight_by_state",
    "items_below_average_price",
    "parts_never_supplied",
    "supplier_delivery_totals",
    "top_suppliers_by_state",
    "audit_employee_records",
    "audit_item_constraints",
    "audit_supply_references",
    "materialize_cheap_items",
    "materialize_valid_cheap_items",
    "employee_reporting_depth",
    "manager_team_payroll",
    "supplier_dropout_cover",
    "department_stock_value",
]


def test_department_names_sorted_ignoring_case(spark, sf01):
    names = [r.name for r in company.department_names_sorted(spark, sf01).collect()]
    assert [n.lower() for n in names] == sorted(n.lower() for n in names)
