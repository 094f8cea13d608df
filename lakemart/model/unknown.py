"""The unknown member: the default row referenced by missing or unresolved foreign keys."""

from typing import Any

from lakemart.model.conventions import (
    MIN_DATE,
    MAX_DATE,
    FEED_KEY,
    MONEY,
    TIMESTAMP_TYPE,
    UNKNOWN_SOURCE,
    UNKNOWN_ID,
    UNKNOWN_TEXT,
)
from lakemart.model.tables import Table

# Unknown member defaults by column type, followed by per-column overrides.
_UNKNOWN_BY_TYPE = {
    "bigint": UNKNOWN_ID,
    "string": UNKNOWN_TEXT,
    "int": 1,
    "boolean": False,
    "date": MIN_DATE,
    TIMESTAMP_TYPE: f"{MIN_DATE}T00:00:00",
    MONEY: 0,
}
_UNKNOWN_BY_COLUMN = {
    **dict.fromkeys(FEED_KEY, UNKNOWN_SOURCE),
    "end_dt": MAX_DATE,
    "is_active": True,
    "employee_salary": None,
    "product_warranty_period": None,
    "date_key": UNKNOWN_ID,
    "year": MIN_DATE.year,
    "fiscal_year": MIN_DATE.year,
}


def build_unknown_member(table: Table) -> dict[str, Any]:
    """Build the unknown member row for a table."""
    return {
        name: _UNKNOWN_BY_COLUMN.get(name, _UNKNOWN_BY_TYPE[sql_type])
        for name, sql_type in table.columns.items()
    }
