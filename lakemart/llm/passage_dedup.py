"""Deduplicate passages using a suffix array that is sorted bucket by bucket.

Suffixes are partitioned across the cluster by their leading q-gram. A bucket with one short
segment needs no sorting, so its text is never shuffled. The others are refined by bucket pointers
within tasks (see `suffix_buckets`). Hashes only partition suffixes; matching compares exact bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm import arrays, suffix_buckets
from lakemart.llm.arrays import Batches
from lakemart.llm.corpus import contents, assign_doc_ids
from lakemart.llm.steps import Store, interim_steps, stored
from lakemart.operators.rows import union_all
from lakemart.session import get_shuffle_partitions

_CHUNK_KEY = ["doc_id", "origin"]
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_CLEANED_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept_bytes binary"


def _find_candidate_segments(
    chunks: DataFrame, gram: int, length: int, lane_size: int, store: Store
) -> DataFrame:
    """Collect each chunk's segments that share a bucket, salting large buckets into lanes."""
    list_segments = partial(suffix_buckets.list_stretches, gram=gram, length=length)
    n_lanes = F.ceil(F.col("count") / lane_size).alias("lanes")
    lane = F.xxhash64(
        "bucket", F.pmod(F.xxhash64(*_CHUNK_KEY, "start", "lanes"), F.col("lanes"))
    )
    segment = F.struct(
        lane.alias("lane"), (F.col("lanes") > 1).alias("split"), "start", "size"
    )
    with interim_steps(chunks.sparkSession) as store_temp:
        segments = store_temp(
            chunks.mapInArrow(list_segments, suffix_buckets.SEGMENT_SCHEMA)
        )
        shared_buckets = (
            segments.groupBy("bucket")
            .count()
            .where("count > 1")
            .select("bucket", n_lanes)
        )
        candidates = segments.join(store_temp(shared_buckets), "bucket")
        return store(
            candidates.groupBy(_CHUNK_KEY).agg(F.collect_list(segment).alias("wanted"))
        )


def _build_sorted_runs(
    chunks: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Repartition the candidate segments' text by lane and sort the suffixes within each lane."""
    return (
        chunks.join(candidates, _CHUNK_KEY)
        .mapInArrow(suffix_buckets.cut_stretches, suffix_buckets.SEGMENT_CONTENT_SCHEMA)
        .repartition(get_shuffle_partitions(chunks.sparkSession), "lane")
        .sortWithinPartitions("lane")
        .mapInArrow(
            partial(suffix_buckets.sort_lanes, length=length), suffix_buckets.RUN_SCHEMA
        )
    )


def _find_duplicate_ranges(texts: DataFrame, length: int, lane_size: int) -> DataFrame:
    """Return the possibly overlapping duplicate byte `ranges` of each document that has any.

    First occurrences in each lane of a split bucket are rebucketed by longer q-grams and re-sorted.
    The q-grams eventually span whole windows, which each lane emits once, so the loop terminates.
    """
    pending = texts.withColumn("start", F.lit(0))
    duplicate_runs = []
    with interim_steps(texts.sparkSession) as store:
        for gram in chain([max(length // 3, 1), length - length // 8], repeat(length)):
            chunks = pending.select("doc_id", F.col("start").alias("origin"), "content")
            candidates = _find_candidate_segments(
                chunks, gram, length, lane_size, store
            )
            runs = store(_build_sorted_runs(chunks, candidates, length))
            duplicate_runs.append(runs.where("content IS NULL"))
            pending = runs.where("content IS NOT NULL")
            if pending.isEmpty():
                break
        ranges = F.collect_list(F.struct("start", "end")).alias("ranges")
        return stored(
            union_all(duplicate_runs).groupBy("doc_id").agg(ranges), "repeated-ranges"
        )


def _merge_ranges(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent byte ranges into maximal spans."""
    if not len(starts):
        return []
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
    )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches, 1 << 20):
        texts, ranges = batch["content"].to_pylist(), batch["ranges"].flatten()
        starts, ends = ranges.field("start").to_numpy(), ranges.field("end").to_numpy()
        offsets = arrays.lengths_to_offsets(
            batch["ranges"].value_lengths().fill_null(0)
        )
        spans = [_merge_ranges(starts[a:b], ends[a:b]) for a, b in pairwise(offsets)]
        kept_bytes = [
            b"".join(
                text[a:b]
                for (_, a), (b, _) in pairwise([(0, 0), *doc_spans, (None, None)])
            )
            for text, doc_spans in zip(texts, spans)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                "kept_bytes": kept_bytes,
            }
        )


def remove_repeated_passages(
    documents: DataFrame, length: int = 100, lane_size: int = 2048
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs earlier.

    Earlier means in a smaller `doc_id`, or at a lower offset in the same text, even if overlapping.
    Substrings are matched against the original input and never span documents. Duplicate rows count
    once, and null, empty or short texts are left unchanged.

    Returns per document `doc_id`, `n_bytes`, `spans` (the maximal removed ranges, in UTF-8 bytes,
    `end` exclusive), `kept_bytes`, and `kept_text`, in which a partially removed character becomes
    U+FFFD. Buckets of any size are processed in lanes (sub-buckets) of about `lane_size` segments;
    the lane size does not affect the result.
    """
    if length < 1 or lane_size < 2:
        raise ValueError("A passage has one byte at least, and a lane two stretches.")
    texts = contents(assign_doc_ids(documents))
    with_ranges = texts.join(
        _find_duplicate_ranges(texts, length, lane_size), "doc_id", "left"
    )
    kept_text = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    return with_ranges.mapInArrow(_remove_spans, _CLEANED_SCHEMA).withColumn(
        "kept_text", kept_text
    )
