"""Fact loads minimize shuffles and join dimension text attributes only after shuffling."""

from lakemart.jobs.loads import initial_load
from lakemart.model.feeds import OFFLINE, ONLINE
from lakemart.model.tables import FCT_TRANSACTIONS
from lakemart.sources.warehouse import Warehouse
from tests.support import (
    NO_BROADCAST_SETTINGS,
    append_raw_sales,
    get_physical_plan,
    sale,
    settings,
    collect_shuffle_stats,
)


def test_fact_load_broadcasts_key_lookups_and_joins_attributes_last(
    spark, warehouse, monkeypatch
):
    plans, original_write = {}, Warehouse.write

    def capture_plan_and_write(self, table, rows, folder_per=None):
        if table is FCT_TRANSACTIONS:
            plans[table] = get_physical_plan(rows)
        return original_write(self, table, rows, folder_per)

    monkeypatch.setattr(Warehouse, "write", capture_plan_and_write)
    append_raw_sales(warehouse, OFFLINE, sale(1))
    append_raw_sales(warehouse, ONLINE, sale(2))
    with settings(spark, NO_BROADCAST_SETTINGS):
        shuffles = collect_shuffle_stats(initial_load(spark, warehouse.root.path))
    assert plans[FCT_TRANSACTIONS].count("BroadcastHashJoin") == 5
    assert not any(
        {"transaction_id", "customer_email"} <= columns for columns, _ in shuffles
    )
