"""Sales reports by employee and job title, the employee change feed, and the salary-masking view.

Reports on current employees exclude sales that reference an expired SCD Type 2 version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.layers.star import with_branch, mask_salaries
from lakemart.model.conventions import FEED_KEY, MONEY_TOTAL_TYPE
from lakemart.model.entities import EMPLOYEE
from lakemart.model.tables import (
    CE_EMPLOYEES,
    CE_STORE_BRANCHES,
    CE_TRANSACTIONS,
    EMPLOYEES_PUBLIC,
    VALIDITY_COLUMNS,
)
from lakemart.operators.history import differs_from_previous, with_previous_version
from lakemart.operators.rows import top
from lakemart.reports.totals import sum_measures, aggregate_sales, with_current_members
from lakemart.sources.tables import open_tables

_NAME_COLUMNS = ("employee_firstname", "employee_lastname")


def employees_public(spark: SparkSession, location: str) -> DataFrame:
    """Return current employees with their branch details and masked salaries.

    The result is also registered as the temp view `v_employees_public`.
    """
    tables = open_tables(spark, location)
    current_employees = mask_salaries(tables.read(CE_EMPLOYEES))
    view = with_branch(current_employees, tables.read(CE_STORE_BRANCHES)).selectExpr(
        "employee_id",
        "employee_src_id",
        *EMPLOYEE.attributes,
        "store_branch_id",
        "store_branch_state",
        "store_branch_city",
        *VALIDITY_COLUMNS,
        *FEED_KEY,
    )
    view.createOrReplaceTempView(EMPLOYEES_PUBLIC.name)
    return view


def _get_current_totals(spark: SparkSession, location: str, *columns: str) -> DataFrame:
    tables = open_tables(spark, location)
    totals = aggregate_sales(tables.read(CE_TRANSACTIONS), "employee_id")
    return with_current_members(totals, tables, EMPLOYEE, *columns)


def title_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return sales count and revenue per job title for current employees."""
    totals = _get_current_totals(spark, location, "employee_title")
    return totals.groupBy("employee_title").agg(
        *sum_measures("transactions", "revenue")
    )


def top_employees(spark: SparkSession, location: str, count: int = 10) -> DataFrame:
    """Return the top current employees by revenue. The ranking includes the unknown employee."""
    display_columns = (*_NAME_COLUMNS, "employee_title")
    totals = _get_current_totals(spark, location, *display_columns)
    by_employee = totals.groupBy("employee_id", *display_columns).agg(
        *sum_measures("revenue")
    )
    return top(by_employee, count, F.desc("revenue"), "employee_id")


def employee_revenue_in_state(
    spark: SparkSession, location: str, state: str = "Ny"
) -> DataFrame:
    """Return revenue per current employee whose branch is in `state`, across all sale locations."""
    tables = open_tables(spark, location)
    branches = tables.read(CE_STORE_BRANCHES).where(
        F.col("store_branch_state") == state
    )
    employees = (
        tables.read(CE_EMPLOYEES)
        .where("is_active")
        .join(branches, "store_branch_id", "semi")
    )
    return (
        aggregate_sales(tables.read(CE_TRANSACTIONS), "employee_id")
        .join(employees, "employee_id")
        .select("employee_id", *_NAME_COLUMNS, F.col("revenue").cast(MONEY_TOTAL_TYPE))
    )


def employee_change_feed(spark: SparkSession, location: str) -> DataFrame:
    """Return title, salary, branch and contact changes between consecutive employee versions."""
    versions = open_tables(spark, location).read(CE_EMPLOYEES)
    salary_change = F.col("employee_salary") - F.col("previous.employee_salary")
    tracked_columns = ("store_branch_id", *EMPLOYEE.attributes)
    return with_previous_version(
        versions, EMPLOYEE.natural_key, EMPLOYEE.id, *tracked_columns
    ).select(
        "employee_id",
        "employee_src_id",
        "source_system",
        F.col("start_dt").alias("changed_on"),
        F.col("previous.employee_title").alias("old_title"),
        F.col("employee_title").alias("new_title"),
        salary_change.cast(MONEY_TOTAL_TYPE).alias("salary_change"),
        differs_from_previous("employee_title").alias("title_changed"),
        differs_from_previous("store_branch_id").alias("branch_changed"),
        differs_from_previous("employee_email", "employee_phone_number").alias(
            "contact_changed"
        ),
    )
