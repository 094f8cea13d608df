"""A persisted snapshot of the feeds' members, used to prepare the next batch.

The latest state of each member is stored as Parquet. Member counts and id high-water marks,
from which new ids continue, are stored as JSON.
"""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.layers.core import get_latest_members
from lakemart.model.entities import ENTITIES, Entity
from lakemart.model.feeds import FEEDS
from lakemart.operators.rows import union_all
from lakemart.session import run_concurrently
from lakemart.sources.files import Folder, Journal
from lakemart.sources.scratch import create_literal_df

_COUNTERS_SCHEMA = (
    "source_system string, entity string, members bigint, high_water_mark bigint"
)
_TRANSACTION_ENTITY = "transaction"


def extract_id_number(member_id: Column | str) -> Column:
    """Extract the numeric suffix of a letters-then-digits id such as PROD1000; null otherwise."""
    return F.regexp_extract(member_id, r"\A[A-Za-z]+([0-9]{1,18})\z", 1).try_cast(
        "bigint"
    )


class MemberSnapshot:
    """A snapshot stored in one folder. A new version becomes current only once fully written."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._saved = Journal(spark, self._folder / "_saved")

    def save(self, sales_df: DataFrame) -> None:
        """Save a snapshot from the staged sales of both feeds, scanning them once per entity."""
        snapshot_id = uuid.uuid4().hex

        def save_members(entity: Entity) -> DataFrame:
            path = self._folder / f"{snapshot_id}/{entity.name}"
            members_df = get_latest_members(sales_df, entity)
            members_df.write.parquet(path)
            saved_df = self._spark.read.schema(members_df.schema).parquet(path)
            return _select_entity_ids(saved_df, entity.name, entity.src_id)

        id_dfs = run_concurrently(
            self._spark, [partial(save_members, entity) for entity in ENTITIES]
        )
        id_dfs.append(
            _select_entity_ids(sales_df, _TRANSACTION_ENTITY, "transaction_id")
        )
        counters_df = (
            union_all([*id_dfs, self._all_counters()])
            .groupBy("source_system", "entity")
            .agg(
                F.count("id").alias("members"),
                F.max(extract_id_number("id")).alias("high_water_mark"),
            )
        )
        counters_df.write.json(self._folder / f"{snapshot_id}/counters")
        self._saved.add({"edition": snapshot_id})

    def members(self, entity: Entity) -> DataFrame:
        """Return the latest state of each of the entity's members."""
        return self._spark.read.parquet(self._in_force(entity.name))

    def counters(self) -> DataFrame:
        """Return the member count and id high-water mark per feed and entity."""
        return self._spark.read.schema(_COUNTERS_SCHEMA).json(
            self._in_force("counters")
        )

    def _in_force(self, name: str) -> str:
        latest_entry = self._saved.latest()
        if not latest_entry:
            raise FileNotFoundError(
                f"No snapshot has been saved in {self._folder.path}."
            )
        return self._folder / f"{latest_entry['edition']}/{name}"

    def _all_counters(self) -> DataFrame:
        """Build a placeholder row with no id per feed and entity, so empty ones count as zero."""
        rows = [
            {"source_system": feed.system, "entity": name}
            for feed in FEEDS
            for name in (_TRANSACTION_ENTITY, *(entity.name for entity in ENTITIES))
            if f"{name}_id" in feed.staged.columns
        ]
        return create_literal_df(
            self._spark, rows, "source_system string, entity string"
        )


def _select_entity_ids(df: DataFrame, entity_name: str, id_col: str) -> DataFrame:
    return df.select(
        "source_system", F.lit(entity_name).alias("entity"), F.col(id_col).alias("id")
    )
