"""Text quality scoring by perplexity under an interpolated modified Kneser-Ney language model.

The model (Chen and Goodman, 1998) is a set of distributed count tables built from reference text.
They are sharded by n-gram hash and never shuffled during scoring. Each block of documents looks up
each of its distinct n-grams only once, so frequent words do not cause skew.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm import ngram_blocks
from lakemart.llm.corpus import contents, assign_doc_ids
from lakemart.llm.ngram_blocks import MESSAGE_SCHEMA, SHARD_COUNTS_SCHEMA
from lakemart.llm.steps import interim_steps, stored, materialise_bucketed
from lakemart.operators.rows import union_all
from lakemart.session import get_shuffle_partitions

# Standard discounts for counts of 1, 2, and 3 or more, used when the corpus is too small or too
# repetitive to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_BINS_PER_LOG_UNIT = 1000


@dataclass(frozen=True)
class KneserNey:
    """A trained model: sharded n-gram counts and global smoothing parameters.

    `discounts` holds three values per n-gram order, starting with unigrams.
    """

    order: int
    shards: int
    counts: DataFrame
    discounts: tuple[tuple[float, ...], ...]
    unigram_total: float
    unseen_chance: float


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2, and 3 or more from the n-gram counts of counts."""
    n = (n1, n2, n3, n4)
    if not all(n):
        return FALLBACK_DISCOUNTS
    estimates = tuple(
        k - (k + 1) * n1 / (n1 + 2 * n2) * n[k] / n[k - 1] for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _aggregate_counts(messages: DataFrame, order: int, shards: int) -> DataFrame:
    by_shard = messages.repartitionById(shards, "shard").sortWithinPartitions("shard")
    return by_shard.mapInArrow(
        partial(ngram_blocks.tally, order=order), SHARD_COUNTS_SCHEMA
    )


def train(
    reference_docs: DataFrame, order: int = 3, shards: int | None = None
) -> KneserNey:
    """Train a model on n-grams of up to `order` words. Duplicate rows are counted each time.

    Each text is one sequence: split on ASCII whitespace, with A-Z lowercased and an end token
    appended. Lower orders use continuation counts (the number of distinct preceding words). A shard
    should hold at most a few million n-grams; the default is one shard per shuffle partition.
    If the reference corpus is empty, every perplexity is 1.
    """
    if order < 1:
        raise ValueError("An n-gram has one word at least.")
    spark = reference_docs.sparkSession
    shards = shards or get_shuffle_partitions(spark)
    source_df = contents(reference_docs)
    count_fn = partial(ngram_blocks.count_ngrams, order=order)
    sum_exprs = [
        F.coalesce(F.sum(c), F.lit(0))
        for c in ("grams", "total", "n1", "n2", "n3", "n4")
    ]

    with interim_steps(spark) as materialise:
        count_tables, discounts_by_order = [], ()
        for ngram_order in range(order, 0, -1):
            messages = source_df.mapInArrow(
                partial(count_fn, shards=shards), MESSAGE_SCHEMA
            )
            source_df = materialise(_aggregate_counts(messages, ngram_order, shards))
            count_fn = partial(ngram_blocks.count_shorter, order=ngram_order)
            num_ngrams, total, *counts_of_counts = source_df.agg(*sum_exprs).first()
            discounts_by_order = (discounts(*counts_of_counts), *discounts_by_order)
            count_tables.append(
                source_df.mapInArrow(
                    partial(ngram_blocks.by_key, order=ngram_order), MESSAGE_SCHEMA
                )
            )
        counts = materialise_bucketed(
            union_all(count_tables), "ngrams", "shard", shards
        )

    n1, n2, *_ = counts_of_counts
    discounted_mass = sum(
        d * n for d, n in zip(discounts_by_order[0], (n1, n2, num_ngrams - n1 - n2))
    )
    unseen_prob = discounted_mass / total / (num_ngrams + 1) if total else 1.0
    return KneserNey(order, shards, counts, discounts_by_order, total or 1, unseen_prob)


def _score_texts(texts: DataFrame, model: KneserNey) -> DataFrame:
    request_fn = partial(ngram_blocks.ask, order=model.order, shards=model.shards)
    score_fn = partial(
        ngram_blocks.score,
        discounts=model.discounts,
        unigram_total=model.unigram_total,
        unseen_chance=model.unseen_chance,
    )
    # Sort so that a retried task builds the same blocks regardless of input row order.
    lookup_requests = texts.sortWithinPartitions("doc_id").mapInArrow(
        request_fn, MESSAGE_SCHEMA
    )
    return (
        lookup_requests.groupBy("shard")
        .cogroup(model.counts.groupBy("shard"))
        .applyInArrow(ngram_blocks.answer, MESSAGE_SCHEMA)
        .repartition("block")
        .sortWithinPartitions("block", "kind", "shard")
        .mapInArrow(score_fn, ngram_blocks.SCORE_SCHEMA)
    )


def compute_perplexities(
    documents: DataFrame, model: KneserNey, passes: int = 6
) -> DataFrame:
    """Return `doc_id`, `n_tokens` (words plus the end token) and `perplexity` for each document.

    Documents are hashed into `passes` splits that are scored sequentially, which reduces the join's
    peak disk usage without affecting the results. Duplicate rows are scored once.
    """
    texts = contents(assign_doc_ids(documents))
    split_id = F.pmod(F.xxhash64("doc_id"), F.lit(passes))
    splits = (texts.where(split_id == i) for i in range(passes))
    return union_all(
        stored(_score_texts(split_df, model), "perplexities") for split_df in splits
    )


def classify_quality(
    documents: DataFrame, model: KneserNey, quantile: float = 0.85, passes: int = 6
) -> DataFrame:
    """Return each document's `lang`, `n_tokens`, `perplexity`, language `threshold` and `kept` flag.

    The threshold is the perplexity `quantile` over all documents in that language, rounded up by
    at most 0.1%. Documents at or below it are kept, so ties are treated equally. A null language
    forms its own group. A text with no words is scored on its end token and is never kept.
    """
    if not 0 < quantile <= 1:
        raise ValueError("The quantile is above 0 and at most 1.")
    documents = assign_doc_ids(documents)
    scored = compute_perplexities(documents, model, passes).join(
        documents["doc_id", "lang"], "doc_id"
    )
    perplexity_bin = F.ceil(F.log("perplexity") * _BINS_PER_LOG_UNIT)
    scored = stored(scored.withColumn("band", perplexity_bin), "scored")

    # With binned values, the exact quantile needs only a small histogram from each task.
    threshold_bin = F.expr(
        f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY band) AS last_band"
    )
    thresholds = stored(
        scored.groupBy(F.col("lang").alias("language")).agg(threshold_bin), "thresholds"
    )
    return scored.join(thresholds, F.col("lang").eqNullSafe(F.col("language"))).select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        F.exp(F.col("last_band") / _BINS_PER_LOG_UNIT).alias("threshold"),
        F.expr("band <= last_band AND n_tokens > 1").alias("kept"),
    )
