"""The date and junk dimensions share one scan of the transactions."""

import pytest

from lakemart.layers.calendar import DATE_ROLES, get_missing_dates
from lakemart.layers.star import get_junk_changes, get_date_bounds_by_flags
from lakemart.model.conventions import STAR_LAYER
from lakemart.model.tables import CE_TRANSACTIONS, DIM_DATES, DM_JUNK
from lakemart.plans.loads import run_load
from lakemart.sources.scratch import create_literal_df
from tests.support import noted_writes, collect_sorted_rows


def make_transactions_df(spark, *rows: tuple):
    columns = ("transaction_id", "transaction_payment_method", *DATE_ROLES.values())
    return create_literal_df(
        spark, (dict(zip(columns, row)) for row in rows), CE_TRANSACTIONS.ddl
    )


def test_transactions_are_read_once_for_dimensions_and_once_for_facts(spark, warehouse):
    with warehouse.transaction() as tables:
        tables.append(
            CE_TRANSACTIONS, make_transactions_df(spark, (1, "Cash", "2024-06-15"))
        )
    with noted_writes() as writes:
        run_load(warehouse, [STAR_LAYER])
    assert (
        sum(CE_TRANSACTIONS.name in path for _, scans in writes for path in scans) == 2
    )
    assert collect_sorted_rows(warehouse.read(DIM_DATES), "date_key") == [
        (-1,),
        (20240615,),
    ]
    assert collect_sorted_rows(warehouse.read(DM_JUNK), "junk_payment_method") == [
        ("Cash",),
        ("n. a.",),
    ]


@pytest.mark.parametrize(
    "rows, days",
    [
        ([], 0),
        ([(1, "Cash"), (1, "Cash"), (None, None)], 0),
        (
            [
                (1, None, "2024-06-15", "2024-06-11"),
                (2, "", None, None, "2024-06-20"),
                (3, "X"),
            ],
            10,
        ),
    ],
)
def test_date_bounds_yield_same_dimensions_for_null_duplicate_and_empty_sales(
    spark, warehouse, rows, days
):
    sales_df = make_transactions_df(spark, *rows)
    date_bounds_df = get_date_bounds_by_flags(sales_df)
    junk_df = warehouse.read(DM_JUNK)
    missing_dates = collect_sorted_rows(
        get_missing_dates(warehouse.read(DIM_DATES), date_bounds_df)
    )
    assert len(missing_dates) == days
    assert missing_dates == collect_sorted_rows(
        get_missing_dates(warehouse.read(DIM_DATES), sales_df)
    )
    assert collect_sorted_rows(
        get_junk_changes(junk_df, date_bounds_df)
    ) == collect_sorted_rows(get_junk_changes(junk_df, sales_df))
