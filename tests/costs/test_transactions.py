"""A load scans existing transactions only once to detect redelivered sales."""

from functools import partial

import pytest

from lakemart.model.conventions import CORE_LAYER
from lakemart.model.entities import SALE_ENTITIES, SALE_KEY
from lakemart.model.tables import CE_TRANSACTIONS
from lakemart.operators.rows import exclude_existing_keys
from lakemart.plans.core import store_transactions
from lakemart.plans.layer_run import layer_run
from lakemart.sources.scratch import create_literal_df, materialize
from tests.support import make_df, noted_writes, collect_sorted_rows


def load_sale_ids(warehouse, *sale_ids: str) -> None:
    keys = (dict(zip(SALE_KEY, (sale_id, "WEB", "SALES"))) for sale_id in sale_ids)
    sales_df = create_literal_df(warehouse.spark, keys, CE_TRANSACTIONS.ddl)
    sales_df = sales_df.selectExpr(
        "*", *(f"'M1' AS {entity.src_id}" for entity in SALE_ENTITIES)
    )
    with layer_run(warehouse, CORE_LAYER) as run:
        store_transactions(run, sales_df.drop(*(entity.id for entity in SALE_ENTITIES)))


def test_scans_existing_transactions_once(warehouse):
    load_sale_ids(warehouse, "T1", "T2")
    with noted_writes() as writes:
        load_sale_ids(warehouse, "T2", "T3")
    assert (
        sum(CE_TRANSACTIONS.name in path for _, scans in writes for path in scans) == 1
    )
    transactions_df = warehouse.read(CE_TRANSACTIONS)
    assert collect_sorted_rows(transactions_df, "transaction_src_id") == [
        ("T1",),
        ("T2",),
        ("T3",),
    ]


@pytest.mark.parametrize(
    "offered, new",
    [
        ([], []),
        ([("a", "x"), ("a", "x")], []),
        ([("a", "x"), ("b", "x"), ("b", "x")], [("b", "x"), ("b", "x")]),
        ([(None, "x"), ("", "x"), ("a", None)], [(None, "x"), ("a", None)]),
    ],
)
def test_materializing_matches_preserves_results_for_null_and_duplicate_keys(
    spark, offered, new
):
    ddl = "k string, feed string"
    join_keys = ["k", "feed"]
    existing_df = make_df(
        spark, ddl, ("a", "x"), ("a", "x"), ("", "x"), (None, "x"), ("a", None)
    )
    incoming_df = make_df(spark, ddl, *offered)
    materialize_fn = partial(materialize, label="matches")
    assert (
        collect_sorted_rows(
            exclude_existing_keys(incoming_df, existing_df, join_keys, materialize_fn)
        )
        == collect_sorted_rows(
            exclude_existing_keys(incoming_df, existing_df, join_keys)
        )
        == new
    )
