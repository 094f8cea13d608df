"""The fifty most requested business reports, computed from the star schema."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.formats import to_json_object
from lakemart.operators.rows import union_all
from lakemart.reports.star import Slice, compute_partial_sums, slice_star
from lakemart.session import run_concurrently
from lakemart.sources.scratch import materialize
from lakemart.sources.tables import Tables

_CUSTOMER_COLUMNS = ("customer_src_id", "customer_firstname", "customer_lastname")
_EMPLOYEE_COLUMNS = ("employee_src_id", "employee_firstname", "employee_lastname")
_STORE_COLUMNS = ("store_branch_src_id", "store_branch_city", "store_branch_state")
_MONTH_COLUMNS = ("month_num", "month_name")
_VALUE_TYPE = "decimal(26,8)"
_REPORT_PACK_SCHEMA = (
    f"report string, group_key string, measure string, value {_VALUE_TYPE}"
)


def _make_slice(measure: str, *by: str, top: int | None = None, **where: Any) -> Slice:
    return Slice((measure,), by, where, top)


_make_revenue_slice = partial(_make_slice, "revenue")

STANDARD_REPORTS = {
    "total_revenue": _make_revenue_slice(),
    "total_transactions": _make_slice("transactions"),
    "total_gross_profit": _make_slice("gross_profit"),
    "average_sale": _make_slice("avg_sale_amount"),
    "average_discount": _make_slice("avg_discount_pct"),
    "deep_discount_revenue": _make_slice("deep_discount_revenue"),
    # Time
    "revenue_by_year": _make_revenue_slice("year"),
    "revenue_and_profit_by_year": Slice(("revenue", "gross_profit"), ("year",)),
    "revenue_2023": _make_revenue_slice(year=2023),
    "revenue_2024_q1": _make_revenue_slice(year=2024, quarter=1),
    "revenue_by_month_2022": _make_revenue_slice(*_MONTH_COLUMNS, year=2022),
    "most_profitable_month_2023": _make_slice(
        "gross_profit", *_MONTH_COLUMNS, year=2023, top=1
    ),
    "weekend_transactions": _make_slice("transactions", is_weekend=True),
    "revenue_weekend_and_weekday": _make_revenue_slice("is_weekend"),
    # Products
    "revenue_by_category": _make_revenue_slice("product_category"),
    "quantity_by_category": _make_slice("quantity", "product_category"),
    "margin_by_category": _make_slice("avg_profit_margin", "product_category"),
    "revenue_by_year_and_category": _make_revenue_slice("year", "product_category"),
    "footwear_revenue": _make_revenue_slice(product_category="Footwear"),
    "top_products": _make_revenue_slice("product_name", top=5),
    "best_margin_product": _make_slice(
        "avg_profit_margin", "product_src_id", "product_name", top=1
    ),
    # Customers
    "buying_customers": _make_slice("customers"),
    "revenue_by_country": _make_revenue_slice("customer_country"),
    "transactions_by_country": _make_slice("transactions", "customer_country"),
    "us_revenue": _make_revenue_slice(customer_country="United States"),
    "top_customers": _make_revenue_slice(*_CUSTOMER_COLUMNS, top=5),
    "top_us_customers_2023": _make_revenue_slice(
        *_CUSTOMER_COLUMNS, customer_country="United States", year=2023, top=5
    ),
    # Employees
    "revenue_by_title": _make_revenue_slice("employee_title"),
    "transactions_by_title": _make_slice("transactions", "employee_title"),
    "store_manager_revenue": _make_revenue_slice(employee_title="Store Manager"),
    "top_employees": _make_revenue_slice(*_EMPLOYEE_COLUMNS, "employee_title", top=10),
    "new_york_employee_revenue": _make_revenue_slice(
        *_EMPLOYEE_COLUMNS, employee_store_branch_state="Ny"
    ),
    # Stores
    "revenue_by_state": _make_revenue_slice("store_branch_state"),
    "average_sale_by_state": _make_slice("avg_sale_amount", "store_branch_state"),
    "revenue_by_year_and_state": _make_revenue_slice("year", "store_branch_state"),
    "profit_by_state_2024": _make_slice(
        "gross_profit", "store_branch_state", year=2024
    ),
    "california_revenue": _make_revenue_slice(store_branch_state="Ca"),
    "most_profitable_store": _make_slice("gross_profit", *_STORE_COLUMNS, top=1),
    # Payment and channel
    "revenue_by_payment_method": _make_revenue_slice("junk_payment_method"),
    "revenue_by_year_and_payment_method": _make_revenue_slice(
        "year", "junk_payment_method"
    ),
    "credit_card_revenue": _make_revenue_slice(junk_payment_method="Credit Card"),
    "revenue_by_currency": _make_revenue_slice("junk_currency_paid"),
    "revenue_by_channel": _make_revenue_slice("junk_sales_channel"),
    "revenue_by_channel_and_category": _make_revenue_slice(
        "junk_sales_channel", "product_category"
    ),
    "in_store_revenue": _make_revenue_slice(junk_sales_channel="In-Store"),
    # Shipping
    "returned_transactions": _make_slice(
        "transactions", junk_shipment_status="Returned"
    ),
    "revenue_by_carrier": _make_revenue_slice("shipping_carrier"),
    "revenue_by_shipping_method": _make_revenue_slice("shipping_method"),
    "revenue_by_shipping_method_and_category": _make_revenue_slice(
        "shipping_method", "product_category"
    ),
    "express_shipping_revenue": _make_revenue_slice(shipping_method="Express Shipping"),
}


def _unpivot_report(name: str, spec: Slice, report_df: DataFrame) -> DataFrame:
    group_key = to_json_object(*spec.by) if spec.by else F.lit("{}")
    measure_columns = [F.col(measure).cast(_VALUE_TYPE) for measure in spec.measures]
    wide_df = report_df.select(
        F.lit(name).alias("report"), group_key.alias("group_key"), *measure_columns
    )
    return wide_df.unpivot(["report", "group_key"], None, "measure", "value")


def write_report_pack(tables: Tables, output_path: str) -> DataFrame:
    """Write all standard reports to one table, with a row per report, group and measure.

    `group_key` holds the group's attributes as a JSON object. Reports on the same dimensions
    share a fact table scan, for a total of nine column-pruned scans.
    """
    report_groups: dict[frozenset, dict[str, Slice]] = {}
    for name, spec in STANDARD_REPORTS.items():
        report_groups.setdefault(spec.member_dimensions, {})[name] = spec

    def write_partition(partition_id: int, reports: dict[str, Slice]) -> None:
        sums_df = materialize(
            compute_partial_sums(tables, list(reports.values())), "partial-sums"
        )
        report_dfs = (
            _unpivot_report(n, s, slice_star(tables, s, sums_df))
            for n, s in reports.items()
        )
        union_all(report_dfs).write.parquet(f"{output_path}/part={partition_id}")

    run_concurrently(
        tables.spark,
        [partial(write_partition, *args) for args in enumerate(report_groups.values())],
    )
    return (
        tables.spark.read.schema(_REPORT_PACK_SCHEMA).parquet(output_path).drop("part")
    )
