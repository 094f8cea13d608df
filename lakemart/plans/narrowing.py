"""Prefilter large member tables to the rows that may match a batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakemart.model.tables import Table
from lakemart.operators.rows import prefilter_by_keys
from lakemart.sources.warehouse import Transaction

# Up to this many members, joining the whole table is cheaper than prefiltering it.
FEW_MEMBERS = 1_000_000
# Prefiltering is also not worthwhile at or below this ratio of members to batch rows.
FEW_MEMBERS_PER_ROW = 2


def read_candidate_members(
    tables: Transaction, table: Table, batch_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Read a superset of the rows in a surrogate-keyed table that match the batch on `key_cols`."""
    members_df = tables.read(table)
    member_count = tables.last_id(table)
    if (
        member_count <= FEW_MEMBERS
        or member_count <= FEW_MEMBERS_PER_ROW * batch_df.count()
    ):
        return members_df
    return prefilter_by_keys(members_df, batch_df, key_cols)
