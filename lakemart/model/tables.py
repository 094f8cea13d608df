"""Schema definitions for the core, star and control tables. Feed tables are defined in `feeds`."""

from collections.abc import Mapping
from dataclasses import dataclass

from lakemart.model.conventions import (
    FEED_KEY,
    MARGIN_TYPE,
    MONEY,
    PERCENT,
    TIMESTAMP_TYPE,
)


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition: schema, name, and columns with their Spark SQL types.

    The first column of a `numbered` table is an id whose high-water mark the warehouse tracks.
    """

    schema: str
    name: str
    columns: Mapping[str, str]
    numbered: bool = True
    partition_by: str | None = None

    @property
    def qualified_name(self) -> str:
        return f"{self.schema}.{self.name}"

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


def string_columns(*names: str) -> dict[str, str]:
    """Declare string columns."""
    return dict.fromkeys(names, "string")


def id_columns(*names: str) -> dict[str, str]:
    """Declare bigint id columns."""
    return dict.fromkeys(names, "bigint")


VALIDITY_COLUMNS = {"start_dt": "date", "end_dt": "date", "is_active": "boolean"}
_TIMESTAMP_COLUMNS = {"ta_insert_dt": TIMESTAMP_TYPE, "ta_update_dt": TIMESTAMP_TYPE}
_AUDIT_COLUMNS = _TIMESTAMP_COLUMNS | string_columns(*FEED_KEY)
_SCD_AUDIT_COLUMNS = {"ta_insert_dt": TIMESTAMP_TYPE} | string_columns(*FEED_KEY)

SUPPLIER_ATTRIBUTES = string_columns(
    "supplier_name",
    "supplier_email",
    "supplier_number",
    "supplier_primary_contact",
    "supplier_location",
)
SHIPPING_ATTRIBUTES = string_columns("shipping_method", "shipping_carrier")
BRANCH_ATTRIBUTES = string_columns(
    "store_branch_state",
    "store_branch_city",
    "store_branch_phone_number",
    "store_branch_operating_days",
    "store_branch_operating_hours",
)
PRODUCT_ATTRIBUTES = string_columns("product_category", "product_name") | {
    "product_unit_cost": MONEY,
    "product_unit_price": MONEY,
    "product_warranty_period": "int",
}
CUSTOMER_ATTRIBUTES = string_columns(
    "customer_firstname",
    "customer_lastname",
    "customer_country",
    "customer_city",
    "customer_phone_number",
    "customer_email",
)
EMPLOYEE_ATTRIBUTES = string_columns(
    "employee_firstname",
    "employee_lastname",
    "employee_title",
    "employee_email",
    "employee_phone_number",
) | {"employee_salary": MONEY}

# Low-cardinality sale flags: transaction_<flag> in the core layer, junk_<flag> in the star schema.
FLAGS = ("payment_method", "currency_paid", "sales_channel", "shipment_status")
JUNK_ATTRIBUTES = string_columns(*(f"junk_{flag}" for flag in FLAGS))

REJECT_SALES = Table(
    "stg_cln",
    "reject_sales",
    id_columns("reject_id", "src_id")
    | string_columns(
        "transaction_id", "source_system", "source_table", "reject_reason", "raw_data"
    )
    | {"rejected_at": TIMESTAMP_TYPE},
)

CE_SUPPLIERS = Table(
    "bl_3nf",
    "ce_suppliers",
    id_columns("supplier_id")
    | string_columns("supplier_src_id")
    | SUPPLIER_ATTRIBUTES
    | _AUDIT_COLUMNS,
)
CE_SHIPPINGS = Table(
    "bl_3nf",
    "ce_shippings",
    id_columns("shipping_id")
    | string_columns("shipping_src_id")
    | SHIPPING_ATTRIBUTES
    | _AUDIT_COLUMNS,
)
CE_STORE_BRANCHES = Table(
    "bl_3nf",
    "ce_store_branches",
    id_columns("store_branch_id")
    | string_columns("store_branch_src_id")
    | BRANCH_ATTRIBUTES
    | _AUDIT_COLUMNS,
)
CE_PRODUCTS = Table(
    "bl_3nf",
    "ce_products",
    id_columns("product_id")
    | string_columns("product_src_id")
    | id_columns("supplier_id")
    | PRODUCT_ATTRIBUTES
    | _AUDIT_COLUMNS,
)
CE_CUSTOMERS = Table(
    "bl_3nf",
    "ce_customers_scd",
    id_columns("customer_id")
    | string_columns("customer_src_id")
    | CUSTOMER_ATTRIBUTES
    | VALIDITY_COLUMNS
    | string_columns("customer_row_hash")
    | _SCD_AUDIT_COLUMNS,
)
CE_EMPLOYEES = Table(
    "bl_3nf",
    "ce_employees_scd",
    id_columns("employee_id")
    | string_columns("employee_src_id")
    | id_columns("store_branch_id")
    | EMPLOYEE_ATTRIBUTES
    | VALIDITY_COLUMNS
    | string_columns("employee_row_hash")
    | _SCD_AUDIT_COLUMNS,
)
CE_TRANSACTIONS = Table(
    "bl_3nf",
    "ce_transactions",
    id_columns("transaction_id")
    | string_columns("transaction_src_id")
    | id_columns(
        "product_id", "shipping_id", "store_branch_id", "customer_id", "employee_id"
    )
    | {
        "transaction_dt": "date",
        "transaction_payment_method": "string",
        "transaction_quantity_sold": "int",
        "transaction_discount_pct": PERCENT,
        "transaction_sale_amount": MONEY,
        "transaction_currency_paid": "string",
        "transaction_sales_channel": "string",
        "transaction_shipment_status": "string",
        "transaction_shipped_dt": "date",
        "transaction_delivery_dt": "date",
    }
    | _AUDIT_COLUMNS,
)

DIM_DATES = Table(
    "bl_dm",
    "dim_dates",
    {
        "date_key": "int",
        "full_date": "date",
        "day_of_month": "int",
        "month_num": "int",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
        "day_of_week_num": "int",
        "day_of_week_name": "string",
        "is_weekend": "boolean",
        "fiscal_year": "int",
        "fiscal_quarter": "int",
    },
    numbered=False,
)
# In the star schema, <entity>_src_id is the id of the core row the dimension row is derived from.
DM_SUPPLIERS = Table(
    "bl_dm",
    "dm_suppliers",
    id_columns("supplier_surr_id", "supplier_src_id")
    | SUPPLIER_ATTRIBUTES
    | _AUDIT_COLUMNS,
)
DM_SHIPPINGS = Table(
    "bl_dm",
    "dm_shippings",
    id_columns("shipping_surr_id", "shipping_src_id")
    | SHIPPING_ATTRIBUTES
    | _AUDIT_COLUMNS,
)
DM_STORE_BRANCHES = Table(
    "bl_dm",
    "dm_store_branches",
    id_columns("store_branch_surr_id", "store_branch_src_id")
    | BRANCH_ATTRIBUTES
    | _AUDIT_COLUMNS,
)
DM_PRODUCTS = Table(
    "bl_dm",
    "dm_products",
    id_columns("product_surr_id", "product_src_id")
    | PRODUCT_ATTRIBUTES
    | _AUDIT_COLUMNS,
)
DM_CUSTOMERS = Table(
    "bl_dm",
    "dm_customers_scd",
    id_columns("customer_surr_id", "customer_src_id")
    | CUSTOMER_ATTRIBUTES
    | VALIDITY_COLUMNS
    | _SCD_AUDIT_COLUMNS
    # Natural key from the source feeds, shared by all versions of a customer.
    | string_columns("customer_nk"),
)
DM_EMPLOYEES = Table(
    "bl_dm",
    "dm_employees_scd",
    id_columns("employee_surr_id", "employee_src_id")
    | EMPLOYEE_ATTRIBUTES
    | id_columns("employee_store_branch_src_id")
    | string_columns("employee_store_branch_state", "employee_store_branch_city")
    | VALIDITY_COLUMNS
    | _SCD_AUDIT_COLUMNS,
)
DM_JUNK = Table(
    "bl_dm",
    "dm_junk_transactions",
    id_columns("junk_surr_id") | JUNK_ATTRIBUTES | _TIMESTAMP_COLUMNS,
)
FCT_TRANSACTIONS = Table(
    "bl_dm",
    "fct_transactions_dd",
    id_columns(
        "transaction_src_id",
        "product_surr_id",
        "customer_surr_id",
        "employee_surr_id",
        "store_branch_surr_id",
        "shipping_surr_id",
        "supplier_surr_id",
        "junk_surr_id",
    )
    | {
        "event_date_key": "int",
        "shipped_date_key": "int",
        "delivery_date_key": "int",
        "transaction_quantity_sold": "int",
        "transaction_discount_pct": PERCENT,
        "transaction_sale_amount": MONEY,
        "transaction_gross_profit": MONEY,
        "transaction_profit_margin": MARGIN_TYPE,
    }
    | _TIMESTAMP_COLUMNS
    | {"event_month": "int"},
    partition_by="event_month",
)
# Stored in a separate directory so file permissions can restrict analysts' access to salaries.
EMPLOYEES_PUBLIC = Table(
    "bl_dm", "v_employees_public", DM_EMPLOYEES.columns, numbered=False
)

ETL_RUN = Table(
    "bl_cn",
    "etl_run",
    id_columns("run_id")
    | string_columns("job_name", "run_status")
    | {"run_start": TIMESTAMP_TYPE, "run_end": TIMESTAMP_TYPE}
    | string_columns("run_by", "notes"),
)
ROW_COUNTS = ("rows_inserted", "rows_updated", "rows_skipped")
ETL_LOG = Table(
    "bl_cn",
    "etl_log",
    id_columns("log_id", "run_id")
    | string_columns("procedure_name", "layer", "status")
    | dict.fromkeys(ROW_COUNTS, "int")
    | {"started_at": TIMESTAMP_TYPE, "finished_at": TIMESTAMP_TYPE}
    | string_columns("error_message", "run_by"),
)
INGEST_LOG = Table(
    "bl_cn",
    "ingest_log",
    id_columns("ingest_run")
    | string_columns("source_system", "source_file", "batch_id", "outcome")
    | {"row_count": "bigint", "error_message": "string", "logged_at": TIMESTAMP_TYPE},
)
_REQUEST_COLUMNS = {
    "request_id": "bigint",
    "asked_at": TIMESTAMP_TYPE,
    **string_columns("model_name", "question"),
    "history": "array<struct<role: string, content: string>>",
    **string_columns("reply", "category", "gold_sql"),
}
_PROBE_TYPE = (
    "struct<layer: string, expect_status: array<int>, expect_blocked: boolean,"
    " check_name: string, http_status: int, body: string>"
)
SQL_REQUESTS = Table(
    "bl_cn", "sql_requests", _REQUEST_COLUMNS | {"probe": _PROBE_TYPE}, numbered=False
)
STAR_REQUESTS = Table(
    "bl_cn",
    "star_requests",
    _REQUEST_COLUMNS | string_columns("model_fault"),
    numbered=False,
)

CORE_TABLES = (
    CE_SUPPLIERS,
    CE_SHIPPINGS,
    CE_STORE_BRANCHES,
    CE_PRODUCTS,
    CE_CUSTOMERS,
    CE_EMPLOYEES,
    CE_TRANSACTIONS,
)
DIMENSIONS = (
    DIM_DATES,
    DM_SUPPLIERS,
    DM_SHIPPINGS,
    DM_STORE_BRANCHES,
    DM_PRODUCTS,
    DM_CUSTOMERS,
    DM_EMPLOYEES,
    DM_JUNK,
)
STAR_TABLES = (*DIMENSIONS, FCT_TRANSACTIONS)
# Maps each of the fact table's ten foreign keys to the dimension whose first column it references.
FACT_FOREIGN_KEYS = {
    **{table.id_column: table for table in DIMENSIONS if table is not DIM_DATES},
    **{
        name: DIM_DATES
        for name in FCT_TRANSACTIONS.columns
        if name.endswith("_date_key")
    },
}
