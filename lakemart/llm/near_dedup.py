"""Find near duplicates with MinHash LSH, signature filtering, exact checks and connected components.

Buckets are never capped and need not fit in one task. A skewed bucket is split into blocks, which
are first searched independently. This merges a large cluster of near duplicates at linear cost.
The blocks are then compared pairwise so that no edge is missed, skipping pairs within the
already merged cluster and documents that provably have no match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.components import connected_components, relabel
from lakemart.llm.corpus import contents, assign_doc_ids, exclude_by_ids
from lakemart.llm.minhash import (
    EDGE_SCHEMA,
    BYTES_PER_MINHASH,
    SHINGLE_SCHEMA,
    SKETCH_SCHEMA,
    MinHash,
)
from lakemart.llm.steps import Store, interim_steps, stored
from lakemart.session import get_shuffle_partitions

# A longer document occupies several slots in a block, so that blocks are also bounded in bytes.
_SHINGLES_PER_SLOT = 2048


def _block_count(slots: Column, block_size: int) -> Column:
    return F.ceil(slots / block_size)


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc_id"), n_blocks)


def _get_bucket_members(
    sketches: DataFrame, minhash: MinHash, block_size: int, store: Store
) -> DataFrame:
    """Return one row per document and band in a non-singleton bucket, with its `blocks` count."""
    band_bytes = minhash.rows * BYTES_PER_MINHASH
    buckets = F.transform(
        F.sequence(F.lit(0), F.lit(minhash.bands - 1)),
        lambda band: F.xxhash64(
            band, F.substring("signature", band * band_bytes + 1, band_bytes)
        ),
    )
    slots = F.least(
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT), F.lit(block_size // 2)
    )
    banded = sketches.select(
        "doc_id", slots.alias("places"), F.posexplode(buckets).alias("band", "bucket")
    )
    bucket_sizes = banded.groupBy("bucket").agg(
        F.count("*").alias("members"),
        _block_count(F.sum("places"), block_size).alias("blocks"),
    )
    return store(
        banded.join(store(bucket_sizes.where("members > 1").drop("members")), "bucket")
    )


def _build_single_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block. Only skewed buckets have more than one block."""
    tile = F.xxhash64("bucket", _assign_block(F.col("blocks"))).alias("tile")
    return members.select(tile, "band", "doc_id", F.col("doc_id").alias("component"))


def _prune_skewed_buckets(
    skewed: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the members of skewed buckets that share enough shingles with the rest to have a match.

    This removes pages that have only boilerplate in common.
    """
    texts = candidates.select("doc_id", "content").join(skewed, "doc_id", "left_semi")
    shingles = texts.mapInArrow(minhash.list_shingles, SHINGLE_SCHEMA).groupBy(
        "shingle"
    )
    doc_freqs = shingles.agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    unique_counts = (
        doc_freqs.where("holders = 1")
        .groupBy("doc_id")
        .count()
        .join(candidates, "doc_id")
    )
    unmatchable = unique_counts.where(
        f"100 * (n_shingles - count) < {minhash.percent} * n_shingles"
    )
    return skewed.join(unmatchable, "doc_id", "left_anti")


def _block_pairs(skewed: DataFrame, block_size: int, store: Store) -> DataFrame:
    """Build two-block tiles covering a bucket's pairs, except those within its largest component.

    Documents outside that main component fill the first blocks, which are paired with every block.
    """
    component_sizes = skewed.groupBy("bucket", "component").agg(
        F.sum("places").alias("places")
    )
    layouts = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("places", "component"))["component"].alias("main"),
        _block_count(F.max("places"), block_size).alias("main_blocks"),
        _block_count(F.sum("places") - F.max("places"), block_size).alias(
            "stray_blocks"
        ),
    )
    minor_blocks = F.col("stray_blocks")
    main_blocks = F.col("main_blocks")
    is_minor = F.col("component") != F.col("main")
    block = F.when(is_minor, _assign_block(minor_blocks)).otherwise(
        minor_blocks + _assign_block(main_blocks)
    )
    blocks_to_compare = F.when(is_minor, minor_blocks + main_blocks).otherwise(
        minor_blocks
    )
    tile = F.xxhash64("bucket", F.least(block, "other"), F.greatest(block, "other"))
    return (
        skewed.join(store(layouts.where(minor_blocks > 0)), "bucket")
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks_to_compare - 1)))
        .select(tile.alias("tile"), "band", "doc_id", "component")
    )


def _find_edges(tiles: DataFrame, candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Find edges between components in each tile, joining text only after the signature filter."""

    def partition_by_tile(df: DataFrame) -> DataFrame:
        # Sort deterministically so that a retried task produces the same edges.
        n_partitions = get_shuffle_partitions(df.sparkSession)
        return df.repartition(n_partitions, "tile").sortWithinPartitions(
            "tile", "doc_id"
        )

    with_signatures = tiles.join(candidates.drop("content"), "doc_id")
    screened = partition_by_tile(with_signatures).mapInArrow(
        minhash.screen, with_signatures.schema
    )
    with_texts = screened.join(candidates.select("doc_id", "content"), "doc_id")
    return partition_by_tile(with_texts).mapInArrow(minhash.confirm, EDGE_SCHEMA)


def near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block_size: int = 1024
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the smallest id in the connected component, and that document is the one kept.
    Words are split on ASCII whitespace, with A to Z lowercased. A document without words matches
    nothing. Duplicate rows count once.

    A task compares at most two blocks of about `block_size` documents at a time; the block size
    does not affect the result. Identical shingle sets are deduplicated before the search.
    """
    if block_size < 2:
        raise ValueError("A block holds two documents at least.")
    texts = contents(assign_doc_ids(documents))
    with interim_steps(documents.sparkSession) as store:
        sketches = store(texts.mapInArrow(minhash.sketch, SKETCH_SCHEMA))
        first_doc = F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first")
        non_empty = sketches.where("n_shingles > 0")
        distinct = store(
            non_empty.groupBy("digest").agg(first_doc).select("digest", "first.*")
        )

        members = _get_bucket_members(distinct, minhash, block_size, store)
        candidate_sketches = distinct.drop("digest").join(
            members, "doc_id", "left_semi"
        )
        candidates = store(candidate_sketches.join(texts, "doc_id"))
        merges = [
            connected_components(
                _find_edges(_build_single_block_tiles(members), candidates, minhash),
                store,
            )
        ]

        skewed = members.where("blocks > 1").withColumn("component", F.col("doc_id"))
        if not skewed.isEmpty():
            skewed = relabel(
                _prune_skewed_buckets(skewed, candidates, minhash),
                "component",
                merges[0],
            )
            tiles = _block_pairs(store(skewed), block_size, store)
            merges.append(
                connected_components(_find_edges(tiles, candidates, minhash), store)
            )

        roots = distinct.select("digest", F.col("doc_id").alias("component"))
        for components in merges:
            roots = relabel(roots, "component", components)
        root = F.coalesce("component", "doc_id")
        result = sketches.join(roots, "digest", "left").select(
            "doc_id",
            "n_shingles",
            root.alias("component_id"),
            (root == F.col("doc_id")).alias("kept"),
        )
        return stored(result, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return one row, with all columns, for each document that `near_duplicates` keeps."""
    documents = assign_doc_ids(documents)
    return exclude_by_ids(
        documents, near_duplicates(documents, minhash).where("NOT kept")
    )
