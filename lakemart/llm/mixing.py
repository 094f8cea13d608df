"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents, reshuffled every epoch. An entry's virtual finish time is
its queue's cumulative word count, including that entry, divided by the source's target.
The mix is all entries ordered by finish time and truncated at the budget. Any contiguous range of
it therefore holds the sources in their target proportions, to within one document per source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.corpus import WORD, assign_doc_ids, text_or_empty
from lakemart.llm.steps import interim_steps, stored
from lakemart.session import get_shuffle_partitions

_RANGES_PER_PARTITION = 8


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Build a `plan_mix` weight expression that looks up weights by source name."""
    weight = F.lit(default)
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), value).otherwise(weight)
    return weight


def round_robin_weights(*weights: float) -> Column:
    """Assign `plan_mix` weights round-robin to sources ordered by code point, nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit(list(weights))[source_idx % len(weights)]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix.

    `sizes` holds each document's word count and its source's size and target. `entries` has one row
    for each time a document is sampled, with `mix_offset`, the number of preceding words in the mix.
    """

    corpus: DataFrame
    sizes: DataFrame
    entries: DataFrame

    def usage(self) -> DataFrame:
        """Return per-document `size`, `source_size`, `target`, `taken` (words sampled) and `source`."""
        sampled_words = self.entries.groupBy("doc_id").agg(F.sum("size").alias("taken"))
        return (
            self.sizes.join(sampled_words, "doc_id", "left")
            .fillna({"taken": 0})
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def documents(self) -> DataFrame:
        """Return the documents in mix order, with all columns and one row per sampled occurrence."""
        rows = self.corpus.select("doc_id", F.struct("*").alias("row"))
        return rows.join(self.entries, "doc_id").orderBy("mix_offset").select("row.*")


def _with_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing any source's shortfall to the rest by weight.

    Sources are sorted in the order they are exhausted. The words per unit of weight are then the
    maximum ratio of remaining budget to remaining weight over all prefixes of exhausted sources.
    """
    global_window = Window.partitionBy()
    exhaustion_window = Window.orderBy(F.try_divide("supply", "weight"), "source")
    allocated = F.sum("supply").over(
        exhaustion_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_weight = F.sum("weight").over(
        exhaustion_window.rowsBetween(0, Window.unboundedFollowing)
    )
    share = F.coalesce(F.max("rate").over(global_window), F.lit(0.0)) * F.col("weight")
    supply = F.when(F.col("weight") > 0, F.col("source_size") * max_epochs).otherwise(0)
    return (
        sources.withColumn("supply", supply)
        .withColumn(
            "budget", F.sum("source_size").over(global_window) * float(budget_ratio)
        )
        .withColumn(
            "rate",
            F.try_divide(
                F.col("budget") - F.coalesce(allocated, F.lit(0)), remaining_weight
            ),
        )
        .withColumn("target", F.least(F.col("supply").cast("double"), share))
        .withColumn("queue", F.row_number().over(exhaustion_window))
        .select("source", "queue", "source_size", "target", "budget")
    )


def _with_cumulative_words(
    df: DataFrame, group_cols: Sequence[str], key_range: Column, *order: str
) -> DataFrame:
    """Add `so_far`, the running sum of `size` per group, ordered by `key_range` and then `order`.

    The group-level window sees only one subtotal per range, so a group need not fit in one task.
    """
    ranged = df.withColumn("range", key_range)
    keys = [*group_cols, "range"]
    range_offset = F.sum("words").over(
        Window.partitionBy(*group_cols).orderBy("range")
    ) - F.col("words")
    offsets = (
        ranged.groupBy(keys)
        .agg(F.sum("size").alias("words"))
        .withColumn("earlier", range_offset)
    )
    range_window = (
        Window.partitionBy(keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("earlier") + F.sum("size").over(range_window)
    return ranged.join(offsets, keys).select(*df.columns, running_total.alias("so_far"))


def plan_mix(
    documents: DataFrame,
    weight: Column,
    budget_ratio: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix across `source` values, with `budget_ratio` times the corpus word count as budget.

    `weight` is an expression over one row per source, with `source` and `source_size`, such as
    `named_weights(...)` or `F.sqrt("source_size")`. Documents are sampled whole, at most
    `max_epochs` times. The same seed gives the same mix on any cluster; ties go to the smaller id.

    Null is treated as a regular source. Sources with a null or non-positive weight and documents
    without words are never sampled. Duplicate rows count once.
    """
    spark = documents.sparkSession
    corpus = assign_doc_ids(documents)
    range_bits = (_RANGES_PER_PARTITION * get_shuffle_partitions(spark)).bit_length()
    with interim_steps(spark) as store:
        size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size")
        word_counts = store(corpus.select("doc_id", "source", size))
        sources = word_counts.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = sources.withColumn(
            "weight", F.greatest(weight.cast("double"), F.lit(0.0))
        )
        targets = store(_with_targets(sources, budget_ratio, max_epochs))
        same_source = word_counts["source"].eqNullSafe(targets["source"])
        sizes = stored(
            word_counts.join(targets, same_source).drop(targets["source"]), "mix-sizes"
        )

        queued = (
            sizes.where("size > 0 AND target > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs))))
            .withColumn("shuffled", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
        )
        queue_range = F.struct("epoch", F.shiftright("shuffled", 64 - range_bits))
        finish_times = store(
            _with_cumulative_words(
                queued, ["queue"], queue_range, "shuffled", "doc_id"
            ).select(
                "doc_id", "epoch", "size", "budget", F.expr("so_far / target AS finish")
            )
        )

        finish_range = F.floor(F.log1p("finish") * 2**range_bits)
        entries = (
            _with_cumulative_words(finish_times, [], finish_range, "finish", "doc_id")
            .where("so_far <= budget")
            .select(
                "doc_id",
                "epoch",
                "size",
                "finish",
                F.expr("so_far - size AS mix_offset"),
            )
        )
        return MixPlan(corpus, sizes, stored(entries, "mix-entries"))
