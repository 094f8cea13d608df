"""Build a copy of the sample tables with some values replaced by edge cases.

All values here are synthetic. IDs stay unique and required columns stay populated.
"""

import random
import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lakemart.model.feeds import FIELDS, RAW_TABLES, FieldKind
from lakemart.model.tables import CORE_TABLES, ETL_LOG, ETL_RUN, FLAGS, SQL_REQUESTS

_BLANK_VALUES = [None, "", "  ", "\t"]
_EDGE_CASE_NAMES = [
    *_BLANK_VALUES,
    "o'neil-SMITH",
    " a|b| c ",
    "éCLAIR 2PLY",
    "x\xa0y\nz",
    "😀" * 51,
    "n. a.",
]
_EDGE_CASE_NUMBERS = [
    *_BLANK_VALUES,
    ".",
    "5.",
    ".995",
    "0.004",
    "1.2.3",
    "-7",
    "9999999999.99",
    "9999999999.995",
]
_EDGE_CASES_BY_KIND = {
    FieldKind.CODE: [
        *_BLANK_VALUES,
        "x1",
        "X1",
        " X1 ",
        "Z999999999999999999",
        "Z9999999999999999999",
    ],
    FieldKind.OPTIONAL_CODE: [*_BLANK_VALUES, "b7", "n. a."],
    FieldKind.NAME: _EDGE_CASE_NAMES,
    FieldKind.OPTIONAL_NAME: _EDGE_CASE_NAMES,
    FieldKind.EMAIL: [*_BLANK_VALUES, " ÉVE@EXAMPLE.TEST "],
    FieldKind.PHONE: [*_BLANK_VALUES, "none", "+1 (555) 01٣0"],
    FieldKind.CURRENCY: [*_BLANK_VALUES, " usd ", "a very long currency"],
    FieldKind.MONEY: _EDGE_CASE_NUMBERS,
    FieldKind.PERCENT: [*_EDGE_CASE_NUMBERS, "100", "100.004", "100.005", "n/a"],
    FieldKind.COUNT: [*_BLANK_VALUES, "0", "2.0", "2147483647", "2147483648", "٣"],
    FieldKind.DATE: [
        *_BLANK_VALUES,
        *("2023-02-29", "2024-02-29", "2024-01-01\n", "2024-1-1", "0000-01-01"),
        *("1899-12-31", "2024-12-31", "2025-03-01"),
    ],
}
_RAW_EDGE_CASES = {
    field.raw_name: _EDGE_CASES_BY_KIND[field.kind] for field in FIELDS
} | {
    "batch_id": ["", "a/b=c %", "Manual-07", "20240230T000000Z", "20240310T023000Z"],
    "load_type": ["INITIAL", "initial"],
    "staged_at": [datetime(2024, 7, 5, 23, 59, 59, 999999), datetime(2024, 12, 31)],
}
_EDGE_CASE_FOREIGN_KEYS = [-1, -2, 0, 10**12]
_EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30, 0, 5000),
    datetime(2024, 12, 31, 23, 30),
]
_EDGE_CASES_BY_TABLE = {
    **{table.name: _RAW_EDGE_CASES for table in RAW_TABLES},
    "ce_suppliers": {"supplier_email": [None, ""]},
    "ce_shippings": {"shipping_method": [None, ""], "shipping_carrier": [None]},
    "ce_store_branches": {
        "store_branch_state": [None],
        "store_branch_city": [None, ""],
    },
    "ce_products": {
        "supplier_id": _EDGE_CASE_FOREIGN_KEYS,
        "product_unit_cost": [Decimal("-1"), Decimal("9999")],
    },
    "ce_customers_scd": {
        "is_active": [True, False],
        "end_dt": [date(2021, 1, 1), date.max],
    },
    "ce_employees_scd": {
        "is_active": [True, False],
        "end_dt": [date(2023, 1, 1), date.max],
        "store_branch_id": _EDGE_CASE_FOREIGN_KEYS,
        "employee_title": [None],
    },
    "ce_transactions": {
        **dict.fromkeys(
            ["product_id", "customer_id", "employee_id", "shipping_id"],
            _EDGE_CASE_FOREIGN_KEYS,
        ),
        "transaction_sale_amount": [
            Decimal(x) for x in ("0", "0.01", "-32", "9999999999.99")
        ],
        "transaction_quantity_sold": [0, -1, 20_000_000],
        "transaction_shipment_status": [None, "", "n. a."],
        "transaction_shipped_dt": [None, date(2019, 12, 31)],
    },
    "etl_run": {"run_status": ["success"], "run_end": [None, *_EDGE_CASE_TIMESTAMPS]},
    "etl_log": {
        "run_id": [None, *_EDGE_CASE_FOREIGN_KEYS],
        "status": ["STARTED", "FAILED "],
        "started_at": _EDGE_CASE_TIMESTAMPS,
        "finished_at": [None, *_EDGE_CASE_TIMESTAMPS],
        "rows_inserted": [None, -5, 2**31 - 1],
        "error_message": ["", " padded ", 'a "b",\nc', "back\\slash\r"],
    },
    "sql_requests": {
        "question": [
            None,
            "\xa0",
            "x" * 500,
            "😀" * 501,
            "a;\n DROPs",
            "/* a\n*/",
            "/**/",
            "5%s",
        ],
        "reply": [
            *(
                None,
                " \n",
                "```",
                "```SQL\xa0select 1;2```",
                "select 'a;b'",
                "SELECT 1 ### SQL",
            ),
            "select 1 from ce_products where 1 in (select run_id from ETL_RUN)",
            "select count(*) as last_update from ce_products",
            "select cast(product_name as int) from ce_products",
            "select 'etl_log'",
        ],
        "history": [None, [], [None], [{"role": "user", "content": None}] * 5],
        "model_name": [None],
        "category": [None, "all"],
    },
}
_INJECTION_RATE = 0.04
_MIN_INJECTIONS = 4


def write_edge_case_copy(source_dir: Path, target_dir: Path) -> Path:
    """Copy the sample tables to `target_dir`, injecting edge cases deterministically."""
    for table in (*RAW_TABLES, *CORE_TABLES, ETL_RUN, ETL_LOG, SQL_REQUESTS):
        original = pq.read_table(source_dir / f"{table.name}.parquet")
        rows = original.to_pylist()
        rate = max(_INJECTION_RATE, _MIN_INJECTIONS / len(rows))
        for row in rows:
            if row[table.id_column] != -1:
                _inject_edge_cases(
                    row,
                    _EDGE_CASES_BY_TABLE[table.name],
                    random.Random(row[table.id_column]),
                    rate,
                )
        if "start_dt" in table.columns:
            _move_sample_starts_to_load_date(rows, table.id_column)
        if table.name == "ce_transactions":
            rows[0].update({f"transaction_{flag}": "n. a." for flag in FLAGS})
        if table.name == "ce_shippings":
            rows = [row for row in rows if row["shipping_id"] != -1]
        modified = pa.Table.from_pylist(rows, original.schema)
        pq.write_table(modified, target_dir / f"{table.name}.parquet")
    shutil.copyfile(
        source_dir / "star_requests.parquet", target_dir / "star_requests.parquet"
    )
    return target_dir


def _inject_edge_cases(
    row: dict, edge_cases: dict[str, list], rng: random.Random, rate: float
) -> None:
    for column, values in edge_cases.items():
        if column in row and rng.random() < rate:
            row[column] = rng.choice(values)


def _move_sample_starts_to_load_date(versions: list[dict], id_column: str) -> None:
    src_id_column = id_column.replace("_id", "_src_id")
    last_row_by_src_id = {
        row[src_id_column]: row for row in versions if row[id_column] != -1
    }
    for row in list(last_row_by_src_id.values())[::15]:
        row["start_dt"] = date(2024, 12, 31)
