"""Schemas and column metadata for the offline (in-store) and online sales feeds."""

from dataclasses import dataclass
from enum import Enum, auto
from functools import cached_property

from lakemart.model.conventions import MONEY, PERCENT, TIMESTAMP_TYPE
from lakemart.model.tables import Table, id_columns, string_columns


class FieldKind(Enum):
    """A column's semantic type, which selects its cleaning rule. Empty optional text becomes null."""

    CODE = auto()
    OPTIONAL_CODE = auto()
    NAME = auto()
    OPTIONAL_NAME = auto()
    EMAIL = auto()
    PHONE = auto()
    CURRENCY = auto()
    MONEY = auto()
    PERCENT = auto()
    COUNT = auto()
    DATE = auto()


_STAGED_TYPES = {
    FieldKind.MONEY: MONEY,
    FieldKind.PERCENT: PERCENT,
    FieldKind.COUNT: "int",
    FieldKind.DATE: "date",
}


@dataclass(frozen=True)
class Field:
    """A business column, identified by its name in the staging table.

    `limit` and `required` are constraints that downstream systems place on string values. They are
    validated after loading and never cause a value to be truncated or rejected.
    """

    name: str
    kind: FieldKind
    limit: int | None = None
    required: bool = False
    raw: str | None = None
    only: str | None = None

    @property
    def raw_name(self) -> str:
        return self.raw or self.name

    @property
    def staged_type(self) -> str:
        return _STAGED_TYPES.get(self.kind, "string")


def _branch_field(suffix: str, kind: FieldKind, max_length: int) -> Field:
    return Field(
        f"store_branch_{suffix}",
        kind,
        max_length,
        raw=f"storebranch_{suffix}",
        only="OFFLINE",
    )


# The business columns of both feeds, in table order.
FIELDS = (
    Field("customer_id", FieldKind.CODE, 15, required=True),
    Field("customer_firstname", FieldKind.NAME, 50, required=True),
    Field("customer_lastname", FieldKind.NAME, 50, required=True),
    Field("customer_country", FieldKind.OPTIONAL_NAME, 50, only="ONLINE"),
    Field("customer_city", FieldKind.OPTIONAL_NAME, 50, only="ONLINE"),
    Field("customer_phone_number", FieldKind.PHONE, 20, only="ONLINE"),
    Field("customer_email", FieldKind.EMAIL, 100),
    Field("product_id", FieldKind.CODE, 15, required=True),
    Field("product_category", FieldKind.NAME, 100, required=True),
    Field("product_name", FieldKind.NAME, 100, required=True),
    Field("product_unit_cost", FieldKind.MONEY, raw="unit_cost"),
    Field("product_unit_price", FieldKind.MONEY, raw="unit_price"),
    Field("product_warranty_period", FieldKind.COUNT, raw="warranty_period_months"),
    Field("transaction_id", FieldKind.CODE, 15, required=True),
    Field("transaction_dt", FieldKind.DATE, raw="transaction_date"),
    Field("transaction_quantity_sold", FieldKind.COUNT, raw="quantity_sold"),
    Field("transaction_discount_pct", FieldKind.PERCENT, raw="discount_applied"),
    Field("transaction_sale_amount", FieldKind.MONEY, raw="sales_amount"),
    Field(
        "transaction_payment_method",
        FieldKind.NAME,
        50,
        required=True,
        raw="payment_method",
    ),
    Field(
        "transaction_currency_paid",
        FieldKind.CURRENCY,
        10,
        required=True,
        raw="currency_paid",
    ),
    Field(
        "transaction_sales_channel",
        FieldKind.NAME,
        20,
        required=True,
        raw="sales_channel",
    ),
    Field("employee_id", FieldKind.CODE, 15, required=True),
    Field("employee_firstname", FieldKind.NAME, 50, required=True),
    Field("employee_lastname", FieldKind.NAME, 50, required=True),
    Field("employee_title", FieldKind.NAME, 50, required=True),
    Field("employee_email", FieldKind.EMAIL, 100),
    Field("employee_phone_number", FieldKind.PHONE, 20),
    Field("employee_salary", FieldKind.MONEY),
    _branch_field("id", FieldKind.OPTIONAL_CODE, 15),
    _branch_field("state", FieldKind.OPTIONAL_NAME, 50),
    _branch_field("city", FieldKind.OPTIONAL_NAME, 50),
    _branch_field("phone_number", FieldKind.PHONE, 20),
    _branch_field("operating_days", FieldKind.OPTIONAL_CODE, 50),
    _branch_field("operating_hours", FieldKind.OPTIONAL_CODE, 50),
    Field("supplier_id", FieldKind.CODE, 15, required=True),
    Field("supplier_name", FieldKind.NAME, 100, required=True),
    Field("supplier_email", FieldKind.EMAIL, 100),
    Field("supplier_number", FieldKind.PHONE, 20),
    Field("supplier_primary_contact", FieldKind.OPTIONAL_NAME, 100),
    Field("supplier_location", FieldKind.OPTIONAL_NAME, 100),
    Field("shipping_id", FieldKind.CODE, 15, only="ONLINE"),
    Field("shipping_method", FieldKind.OPTIONAL_NAME, 100, only="ONLINE"),
    Field("shipping_carrier", FieldKind.OPTIONAL_NAME, 100, only="ONLINE"),
    Field("shipped_dt", FieldKind.DATE, raw="shipped_date", only="ONLINE"),
    Field("delivery_dt", FieldKind.DATE, raw="delivery_date", only="ONLINE"),
    Field("shipment_status", FieldKind.OPTIONAL_NAME, 50, only="ONLINE"),
)

# Lineage columns carried from raw to staging that record when and how each row was loaded.
LINEAGE_COLUMNS = string_columns("batch_id", "load_type") | {
    "staged_at": TIMESTAMP_TYPE
}


@dataclass(frozen=True)
class Feed:
    """A sales source with its raw (all-string) table and its typed staging table."""

    system: str

    @property
    def entity(self) -> str:
        return f"SALES_{self.system}"

    @property
    def name(self) -> str:
        return self.system.lower()

    @cached_property
    def fields(self) -> tuple[Field, ...]:
        return tuple(field for field in FIELDS if field.only in (None, self.system))

    @cached_property
    def business_columns(self) -> tuple[str, ...]:
        return tuple(field.raw_name for field in self.fields)

    @cached_property
    def raw(self) -> Table:
        return Table(
            "src",
            f"sales_{self.name}",
            id_columns("src_id")
            | string_columns("batch_id", "load_type")
            | {"batch_dt": TIMESTAMP_TYPE, "staged_at": TIMESTAMP_TYPE}
            | string_columns("source_file", *self.business_columns)
            | {"src_insert_dt": TIMESTAMP_TYPE, "src_filename": "string"},
        )

    @cached_property
    def staged(self) -> Table:
        return Table(
            "stg_cln",
            f"sales_{self.name}",
            id_columns("src_id")
            | {field.name: field.staged_type for field in self.fields}
            | string_columns("customer_row_hash", "employee_row_hash")
            | LINEAGE_COLUMNS,
            numbered=False,
        )


OFFLINE = Feed("OFFLINE")
ONLINE = Feed("ONLINE")
FEEDS = (OFFLINE, ONLINE)
RAW_TABLES = (OFFLINE.raw, ONLINE.raw)
# Raw rows streamed directly into the cleaned tables, retained so those tables can be rebuilt.
STREAMED_TABLES = {
    feed: Table(
        feed.raw.schema, f"streamed_{feed.name}", feed.raw.columns, numbered=False
    )
    for feed in FEEDS
}
