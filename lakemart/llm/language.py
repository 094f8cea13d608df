"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are interleaved by slot, so a few reads and ANDs give the bitmask of all languages
whose filter contains an n-gram. A text is assigned the language with the most hits, after
correcting for each filter's false positive rate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm import arrays
from lakemart.llm.arrays import HASH_MULTIPLIER, Batches
from lakemart.llm.corpus import contents
from lakemart.llm.steps import interim_steps
from lakemart.sources.scratch import create_literal_df

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# 2**22 slots: 4 MB per eight languages, regardless of corpus size.
_SLOT_BITS = 22
_PAGE_CELLS = 1 << 12
_NUM_PROBES = 2
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit `k % 8` of `slices[k // 8]` belongs to `languages[k]`."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    slices: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Return the false positive rate of each language's Bloom filter."""
        bit_counts = [
            np.bincount(masks, minlength=256) @ _BYTE_TO_BITS for masks in self.slices
        ]
        return (
            np.ravel(bit_counts)[: len(self.languages)] / 2**_SLOT_BITS
        ) ** _NUM_PROBES


def _hash_ngrams(
    texts: list[bytes], orders: Sequence[int], is_letter: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and the per-text n-gram counts for each order.

    N-grams never cross words: each lies within one run of letters and its padding spaces.
    """
    code_points, offsets = arrays.to_code_points(texts)
    letter_mask = is_letter[code_points]
    code_points = np.where(letter_mask, code_points, ord(" ")).astype(np.uint64)
    hashes = code_points * HASH_MULTIPLIER
    in_word = letter_mask
    for n in range(1, max(orders) + 1):
        if n == 2:
            in_word = letter_mask[:-1] | letter_mask[1:]
        elif n > 2:
            in_word = in_word[:-1] & letter_mask[n - 2 : -1]
        if n > 1:
            hashes = (hashes[:-1] + code_points[n - 1 :]) * HASH_MULTIPLIER
        if n in orders:
            positions = np.flatnonzero(in_word)
            yield hashes[positions], np.diff(np.searchsorted(positions, offsets))


def _get_bloom_slots(hashes: np.ndarray) -> list[np.ndarray]:
    bits = arrays.splitmix64(hashes).view(np.int64)
    return [
        bits >> (probe * _SLOT_BITS) & (2**_SLOT_BITS - 1)
        for probe in range(_NUM_PROBES)
    ]


def _count_ngrams(batches: Batches, orders: Sequence[int]) -> Iterator[pa.RecordBatch]:
    is_letter = np.strings.isalpha(arrays.all_characters())
    for batch in batches:
        for lang in batch["lang"].unique():
            for chunk in arrays.slices(
                [batch.filter(pc.equal(batch["lang"], lang))], 1 << 20
            ):
                for hashes, _ in _hash_ngrams(
                    chunk["content"].to_pylist(), orders, is_letter
                ):
                    ngrams, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    langs = pa.repeat(lang, len(ngrams))
                    yield pa.record_batch(
                        {"lang": langs, "gram": ngrams, "count": counts}
                    )


def _compute_bit_positions(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the page, offset and language bitmask to set for each n-gram and probe."""
    for batch in batches:
        slice_index, bit = np.divmod(batch["language"].to_numpy(), 8)
        for slots in _get_bloom_slots(batch["gram"].to_numpy().view(np.uint64)):
            page, offset = np.divmod(slice_index << _SLOT_BITS | slots, _PAGE_CELLS)
            yield pa.record_batch({"page": page, "cell": offset, "mask": 1 << bit})


def _build_filter_page(bits: pa.Table) -> pa.Table:
    masks = np.zeros(_PAGE_CELLS, np.uint8)
    np.bitwise_or.at(
        masks, bits["cell"].to_numpy(), bits["mask"].to_numpy().astype(np.uint8)
    )
    return pa.table({"page": bits["page"][:1], "masks": [masks.tobytes()]})


def train_filters(
    documents: DataFrame,
    orders: Sequence[int] = (1, 3, 5),
    min_share: float = 1e-6,
    min_ratio: float = 0.2,
) -> LanguageFilters:
    """Train one Bloom filter per `lang`, ignoring rows with a null `lang` or no letters.

    An n-gram is added to a language's filter if its relative frequency is at least `min_share`,
    and at least `min_ratio` times that in any other language. The first threshold caps a filter
    at 1 / `min_share` entries. The second prevents quotations and mislabelled rows from adding
    every n-gram to every filter as the corpus grows.
    """
    labelled = contents(
        documents.where("lang IS NOT NULL"), F.col("lang").cast("string")
    )
    spark = documents.sparkSession
    count_ngrams = partial(_count_ngrams, orders=orders)
    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, gram long, count long"
    )
    with interim_steps(spark) as materialise:
        counts = materialise(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        totals = sorted(counts.groupBy("lang").sum("count").take(MAX_LANGUAGES + 1))
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"`lang` has more than {MAX_LANGUAGES} different values.")
        lang_rows = (
            {"lang": t[0], "total": t[1], "language": i} for i, t in enumerate(totals)
        )
        languages = create_literal_df(
            spark, lang_rows, "lang string, total long, language long"
        )
        pages = (
            counts.join(F.broadcast(languages), "lang")
            .withColumn("share", F.col("count") / F.col("total"))
            .where(F.col("share") >= min_share)
            .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
            .where(F.col("share") >= min_ratio * F.col("highest"))
            .select("language", "gram")
            .mapInArrow(_compute_bit_positions, "page long, cell long, mask long")
            .groupBy("page")
            .applyInArrow(_build_filter_page, "page long, masks binary")
            .collect()
        )

    slices = np.zeros((-(-len(totals) // 8), 2**_SLOT_BITS), np.uint8)
    for page, masks in pages:
        slices.reshape(-1, _PAGE_CELLS)[page] = np.frombuffer(masks, np.uint8)
    return LanguageFilters(tuple(lang for lang, _ in totals), tuple(orders), slices)


def _count_filter_hits(
    hashes: np.ndarray, counts: np.ndarray, slices: np.ndarray
) -> np.ndarray:
    """Count how many of each text's n-grams match each language's Bloom filter."""
    slots = _get_bloom_slots(hashes)
    row_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    hits = np.empty((len(counts), len(slices), 8), np.int64)
    for slice_index, masks in enumerate(slices):
        hit_masks = np.bitwise_and.reduce([masks[probe_slots] for probe_slots in slots])
        histogram = np.bincount(row_offsets + hit_masks, minlength=256 * len(counts))
        hits[:, slice_index] = histogram.reshape(-1, 256) @ _BYTE_TO_BITS
    return hits.reshape(len(counts), -1)


def detect_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each row's language from its text alone, returning `doc_id`, `lang_pred`, `score`.

    The score is the estimated fraction of the text's n-grams in the language's filter. Ties go to
    the language that sorts first. A text that is null or has no letters gets `und` with score 0,
    as does every text if `filters` has no languages.
    """
    labels = np.array([UNDETERMINED, *filters.languages], object)
    orders = filters.orders
    fp_rates = filters.false_positive_rates()
    slices_bc = documents.sparkSession.sparkContext.broadcast(filters.slices)

    def predict(batches: Batches) -> Iterator[pa.RecordBatch]:
        is_letter = np.strings.isalpha(arrays.all_characters())
        for chunk in arrays.slices(batches, 1 << 17):
            ngrams = list(_hash_ngrams(chunk["content"].to_pylist(), orders, is_letter))
            total = sum(counts for _, counts in ngrams)[:, None]
            hits = sum(_count_filter_hits(*pair, slices_bc.value) for pair in ngrams)[
                :, : len(fp_rates)
            ]
            scores = (hits / np.maximum(total, 1) - fp_rates) / (1 - fp_rates)
            scores = np.hstack((np.where(total, -np.inf, 0.0), scores))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "lang_pred": labels[scores.argmax(axis=1)],
                    "score": scores.max(axis=1).clip(0, 1),
                }
            )

    return contents(documents).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )
