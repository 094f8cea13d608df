"""Test reports against hand-calculated results and data quality checks against injected errors,
using a star schema with four synthetic sales."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakemart.model.conventions import MIN_DATE
from lakemart.model.feeds import OFFLINE, ONLINE
from lakemart.model.tables import DM_JUNK, DM_PRODUCTS, FCT_TRANSACTIONS
from lakemart.plans.loads import run_load
from lakemart.quality import constraints
from lakemart.quality.star import integrity, reconciliation, repairable_links
from lakemart.reports.standard import write_report_pack
from lakemart.sources.warehouse import Transaction, Warehouse
from tests.support import append_raw_sales, collect_sorted_rows, sale

BOOT = {"product_name": "boot", "product_category": "footwear", "unit_cost": "30"}
CAP = {
    "product_id": "P2",
    "product_name": "cap",
    "product_category": "hats",
    "unit_cost": "2",
}
MANAGER = {
    "employee_id": "E1",
    "employee_firstname": "bo",
    "employee_title": "store manager",
}
CLERK = {"employee_id": "E2", "employee_firstname": "cy", "employee_title": "clerk"}
SHOP = {"sales_channel": "in-store", "currency_paid": "usd", "customer_firstname": "al"}
WEB = {
    "sales_channel": "web",
    "currency_paid": "eur",
    "shipping_carrier": "post",
    **CLERK,
}
NEW_YORK_BRANCH = {
    "storebranch_id": "B1",
    "storebranch_state": "NY",
    "storebranch_city": "troy",
    **SHOP,
}
CALIFORNIA_BRANCH = {
    "storebranch_id": "B2",
    "storebranch_state": "CA",
    "storebranch_city": "napa",
    **SHOP,
}
US_CUSTOMER = {
    "customer_id": "C2",
    "customer_firstname": "di",
    "customer_country": "united states",
}
PERU_CUSTOMER = {
    "customer_id": "C3",
    "customer_firstname": "ed",
    "customer_country": "peru",
}
EXPRESS_SHIPMENT = {"shipping_id": "H1", "shipping_method": "express shipping", **WEB}
RETURNED_SHIPMENT = {
    "shipping_id": "H2",
    "shipping_method": "slow",
    "shipment_status": "returned",
    **WEB,
}
CARD_PAYMENT = {"payment_method": "credit card"}

# Profits are 40, 8, 20 and 12; margins are 0.4, 0.8, 0.4 and 0.6. Group labels omit IDs and "n. a.".
EXPECTED_RESULTS = {
    "total_revenue": 180,
    "total_transactions": 4,
    "total_gross_profit": 80,
    "average_sale": 45,
    "average_discount": 12.5,
    "deep_discount_revenue": 10,
    "revenue_by_year": {"2022": 100, "2023": 70, "2024": 10},
    "revenue_and_profit_by_year": {
        "2022": [40, 100],
        "2023": [32, 70],
        "2024": [8, 10],
    },
    "revenue_2023": 70,
    "revenue_2024_q1": 10,
    "revenue_by_month_2022": {"1 January": 100},
    "most_profitable_month_2023": {"3 March": 20},
    "weekend_transactions": 1,
    "revenue_weekend_and_weekday": {"True": 100, "False": 80},
    "revenue_by_category": {"Footwear": 150, "Hats": 30},
    "quantity_by_category": {"Footwear": 3, "Hats": 5},
    "margin_by_category": {"Footwear": 0.4, "Hats": 0.7},
    "revenue_by_year_and_category": {
        "2022 Footwear": 100,
        "2023 Footwear": 50,
        "2023 Hats": 20,
        "2024 Hats": 10,
    },
    "footwear_revenue": 150,
    "top_products": {"Boot": 150, "Cap": 30},
    "best_margin_product": {"Cap": 0.8},
    "buying_customers": 3,
    "revenue_by_country": {"": 110, "United States": 50, "Peru": 20},
    "transactions_by_country": {"": 2, "United States": 1, "Peru": 1},
    "us_revenue": 50,
    "top_customers": {"Al": 110, "Di": 50, "Ed": 20},
    "top_us_customers_2023": {"Di": 50},
    "revenue_by_title": {"Store Manager": 100, "Clerk": 80},
    "transactions_by_title": {"Store Manager": 1, "Clerk": 3},
    "store_manager_revenue": 100,
    "top_employees": {"Bo Store Manager": 100, "Cy Clerk": [10, 70]},
    "new_york_employee_revenue": {"Bo": 100},
    "revenue_by_state": {"Ny": 100, "Ca": 10, "": 70},
    "average_sale_by_state": {"Ny": 100, "Ca": 10, "": 35},
    "revenue_by_year_and_state": {"2022 Ny": 100, "2023": 70, "2024 Ca": 10},
    "profit_by_state_2024": {"Ca": 8},
    "california_revenue": 10,
    "most_profitable_store": {"Troy Ny": 40},
    "revenue_by_payment_method": {"Credit Card": 150, "Cash": 30},
    "revenue_by_year_and_payment_method": {
        "2022 Credit Card": 100,
        "2023 Credit Card": 50,
        "2023 Cash": 20,
        "2024 Cash": 10,
    },
    "credit_card_revenue": 150,
    "revenue_by_currency": {"USD": 110, "EUR": 70},
    "revenue_by_channel": {"In-Store": 110, "Web": 70},
    "revenue_by_channel_and_category": {
        "In-Store Footwear": 100,
        "In-Store Hats": 10,
        "Web Footwear": 50,
        "Web Hats": 20,
    },
    "in_store_revenue": 110,
    "returned_transactions": 1,
    "revenue_by_carrier": {"": 110, "Post": 70},
    "revenue_by_shipping_method": {"": 110, "Express Shipping": 50, "Slow": 20},
    "revenue_by_shipping_method_and_category": {
        "Footwear": 100,
        "Hats": 10,
        "Express Shipping Footwear": 50,
        "Slow Hats": 20,
    },
    "express_shipping_revenue": 50,
}


def make_sale(
    sale_number: int,
    sale_date: str,
    quantity: int,
    amount: int,
    discount: int,
    attributes: dict,
) -> dict:
    measures = {
        "quantity_sold": quantity,
        "sales_amount": amount,
        "discount_applied": discount,
    }
    return sale(
        sale_number,
        transaction_date=sale_date,
        **{k: str(v) for k, v in measures.items()},
        **attributes,
    )


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("tiny")))
    append_raw_sales(
        warehouse,
        OFFLINE,
        make_sale(
            1, "2022-01-01", 2, 100, 20, BOOT | MANAGER | NEW_YORK_BRANCH | CARD_PAYMENT
        ),
        make_sale(2, "2024-02-01", 1, 10, 30, CAP | CLERK | CALIFORNIA_BRANCH),
    )
    append_raw_sales(
        warehouse,
        ONLINE,
        make_sale(
            3,
            "2023-03-01",
            1,
            50,
            0,
            BOOT | US_CUSTOMER | EXPRESS_SHIPMENT | CARD_PAYMENT,
        ),
        make_sale(4, "2023-05-01", 4, 20, 0, CAP | PERU_CUSTOMER | RETURNED_SHIPMENT),
    )
    run_load(warehouse, load_date=date(2024, 7, 1))
    return warehouse


def inject_fact_errors(warehouse: Warehouse, **columns: str) -> Transaction:
    """Return an uncommitted transaction with fact columns overwritten by the given SQL expressions."""
    txn = Transaction(warehouse)
    facts_df = txn.read(FCT_TRANSACTIONS).withColumn(
        "amount", F.col("transaction_sale_amount")
    )
    txn.replace(
        FCT_TRANSACTIONS,
        facts_df.withColumns({name: F.expr(sql) for name, sql in columns.items()}),
    )
    return txn


def test_all_standard_reports_match_hand_calculated_results(loaded, tmp_path):
    actual, expected = {}, {}
    for report, key, _, value in write_report_pack(
        loaded.snapshot(), f"{tmp_path}/pack"
    ).collect():
        label_parts = (
            v
            for k, v in json.loads(key).items()
            if v != "n. a." and not k.endswith("_id")
        )
        group = report, " ".join(map(str, label_parts))
        actual[group] = sorted([*actual.get(group, []), float(value)])
    for report, groups in EXPECTED_RESULTS.items():
        for group, value in (
            groups.items() if isinstance(groups, dict) else [("", groups)]
        ):
            expected[report, group] = value if isinstance(value, list) else [value]
    assert actual == expected


def test_foreign_key_violations_and_duplicate_keys_are_counted(loaded, monkeypatch):
    txn = inject_fact_errors(
        loaded,
        customer_surr_id="IF(amount >= 50, 123456, customer_surr_id)",
        junk_surr_id="IF(amount = 10, NULL, junk_surr_id)",
        shipped_date_key="NULL",
    )
    txn.append(DM_PRODUCTS, txn.read(DM_PRODUCTS).where("product_name = 'Cap'"))
    duplicate_df = txn.read(DM_JUNK).where(
        "junk_sales_channel = 'Web' AND junk_shipment_status IS NULL"
    )
    txn.append(
        DM_JUNK, duplicate_df.withColumn("junk_surr_id", F.lit(123456)).fillna("n. a.")
    )

    violations_df = integrity(txn).where("violations > 0")
    assert collect_sorted_rows(violations_df, "rule", "column_name", "violations") == [
        ("reference", "customer_surr_id", 2),
        ("reference", "junk_surr_id", 1),
        ("unique", "combination", 1),
        ("unique", "product_src_id", 2),
        ("unique", "product_surr_id", 2),
    ]
    monkeypatch.setattr(constraints, "open_tables", lambda *_: txn)
    duplicate_keys_df = constraints.star_key_check(txn.spark, "").where(
        "repeated_keys > 0"
    )
    assert collect_sorted_rows(duplicate_keys_df, "table_name", "repeated_rows") == [
        ("dm_products", 4)
    ]


def test_reconciliation_reports_missing_mismatched_and_orphaned_sales(loaded):
    txn = inject_fact_errors(
        loaded, transaction_sale_amount="IF(amount = 50, 55, amount)"
    )
    txn.delete(FCT_TRANSACTIONS, F.expr("transaction_sale_amount = 20"))
    txn.delete(OFFLINE.staged, F.expr("src_id = 2"))
    assert collect_sorted_rows(reconciliation(txn)) == [
        ("OFFLINE", 202201, "agrees", 1, 100, 100),
        ("OFFLINE", 202402, "no_source", 1, 10, 0),
        ("ONLINE", 202303, "differs", 1, 55, 50),
        ("ONLINE", 202305, "missing", 1, 0, 20),
    ]


def test_repairable_links_lists_unknown_foreign_keys_that_now_resolve(loaded):
    foreign_key_columns = ("product_surr_id", "supplier_surr_id", "customer_surr_id")
    txn = inject_fact_errors(
        loaded, **{name: f"IF(amount = 20, -1, {name})" for name in foreign_key_columns}
    )
    assert collect_sorted_rows(repairable_links(txn).drop("transaction_id")) == [
        ("customer", "C3", MIN_DATE, Decimal(20)),
        ("product", "P2", None, Decimal(20)),
        ("supplier", "S1", None, Decimal(20)),
    ]
