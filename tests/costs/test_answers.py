"""Coalescing a small query result must not collapse upstream work into the write task."""

import pytest

from lakemart.questions.answers import MAX_ROWS
from lakemart.questions.sandbox import Sandbox
from tests.support import (
    NO_BROADCAST_SETTINGS,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


@pytest.mark.parametrize("calendar", [100, 5000])
def test_join_runs_in_separate_stage_from_coalesced_result(spark, calendar):
    sandbox = Sandbox(spark, ())
    sandbox.expose("days", sandbox.session.range(calendar))
    sandbox.expose("sales", sandbox.session.range(20_000).selectExpr("id % 88 AS sold"))
    query = "SELECT id FROM days WHERE id < 90 AND NOT EXISTS (SELECT 1 FROM sales WHERE sold = id)"
    with settings(sandbox.session, NO_BROADCAST_SETTINGS):
        result_df = sandbox.prepare(query).limit(MAX_ROWS + 1).coalesce(1)
        assert collect_sorted_rows(result_df) == [(88,), (89,)]
    plan_above_join, _ = get_physical_plan(result_df).split("SortMergeJoin")
    assert "Exchange SinglePartition" in plan_above_join
