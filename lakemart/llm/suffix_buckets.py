"""Per-task routines for finding duplicate passages: assign suffixes to buckets and sort each one.

A *window* is the first `length` bytes of a suffix. Its bucket is its minimizer (the q-gram in it
with the smallest hash), so identical windows share a bucket regardless of position. Adjacent
windows usually share one too, and are shuffled together as a single *segment* (stretch) of text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakemart.llm import arrays
from lakemart.llm.arrays import HASH_MULTIPLIER, Batches

SEGMENT_SCHEMA = "bucket long, doc_id long, origin int, start int, size int"
SEGMENT_CONTENT_SCHEMA = (
    "lane long, split boolean, doc_id long, start int, content binary"
)
RUN_SCHEMA = "doc_id long, start int, end int, content binary"

_SLICE_BYTES = 1 << 20
_SCAN_BYTES = 1 << 15
_LONG_SEGMENT_THRESHOLD = 256


def _iter_doubling_offsets(known: int, target: int) -> Iterator[int]:
    """Yield the prefix-doubling offsets that extend `known` bytes to exactly `target` bytes."""
    while known < target:
        offset = min(known, target - known)
        yield offset
        known += offset


def compute_bucket_pointers(text: bytes, depth: int) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array sorted to `depth` bytes.

    Uses bucket-pointer refinement (Schürmann and Stoye, 2007). Suffixes are bucketed by their
    first q bytes. A bucket with a common n-byte prefix is then sorted by the pointers of the
    suffixes at offset n, and the refined pointers become the sort keys of the next round.
    Singleton buckets need no further sorting. The text is treated as zero-padded.
    """
    q = min(depth, 8)
    suffixes = np.arange(len(text))
    pointers = np.zeros(len(text) + depth, np.int64)
    keys = np.ndarray(len(text), ">u8", text + bytes(8), strides=(1,)) >> (64 - 8 * q)
    positions = suffixes
    for offset in (*_iter_doubling_offsets(q, depth), 0):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_bucket_start = arrays.run_start_mask(keys[order])
        pointers[suffixes] = np.maximum.accumulate(positions * is_bucket_start)
        unresolved = np.flatnonzero(
            ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        )
        suffixes = suffixes[unresolved]
        positions = positions[unresolved]
        keys = pointers[suffixes] << 32 | pointers[suffixes + offset]
    return pointers[: len(text)]


def _scan_bucket_boundaries(
    data: np.ndarray, gram: int, length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per scan block, the window positions where the bucket changes, the buckets starting
    there, and the positions of windows whose last q-gram is their minimizer."""
    for block_start in range(0, len(data) - length + 1, _SCAN_BYTES):
        hashes = data[block_start : block_start + _SCAN_BYTES + length - 1].astype(
            np.uint64
        )
        for offset in _iter_doubling_offsets(1, gram):
            hashes = (
                hashes[:-offset] * pow(HASH_MULTIPLIER, offset, 2**64) + hashes[offset:]
            )
        buckets = hashes = (hashes * HASH_MULTIPLIER).view(np.int64)
        for offset in _iter_doubling_offsets(1, length - gram + 1):
            buckets = np.minimum(buckets[:-offset], buckets[offset:])
        is_boundary = arrays.run_start_mask(buckets)
        # Periodic text never changes bucket, so force boundaries to keep segments short.
        is_boundary[::_LONG_SEGMENT_THRESHOLD] |= ~arrays.run_start_mask(
            buckets[::_LONG_SEGMENT_THRESHOLD]
        )
        is_minimizer = hashes[length - gram :] == buckets
        yield np.flatnonzero(is_boundary) + block_start, buckets[
            is_boundary
        ], np.flatnonzero(is_minimizer) + block_start


def list_stretches(
    batches: Batches, gram: int, length: int
) -> Iterator[pa.RecordBatch]:
    """Split text chunks into segments and yield each segment's bucket and position.

    Every window belongs to exactly one segment. Segments are split where their minimizer first
    recurs, so a segment that is alone in its bucket cannot contain duplicate windows.
    """
    for chunks in arrays.slices(batches, _SLICE_BYTES):
        texts = chunks["content"].to_pylist()
        offsets = arrays.lengths_to_offsets([len(text) for text in texts])
        if offsets[-1] < length:
            continue
        scan_results = _scan_bucket_boundaries(
            np.frombuffer(b"".join(texts), np.uint8), gram, length
        )
        bucket_starts, buckets, minimizer_hits = map(np.concatenate, zip(*scan_results))
        boundaries = np.concatenate((bucket_starts, offsets))
        next_hits = np.append(minimizer_hits, offsets[-1])[
            np.searchsorted(minimizer_hits, boundaries, side="right")
        ]
        boundaries = arrays.distinct(np.concatenate((boundaries, next_hits)))
        starts = boundaries[:-1]
        chunk_idx = np.searchsorted(offsets, starts, side="right") - 1
        sizes = np.minimum(boundaries[1:] + length - 1, offsets[chunk_idx + 1]) - starts
        segments = {
            "bucket": buckets[np.searchsorted(bucket_starts, starts, side="right") - 1],
            "doc_id": chunks["doc_id"].take(chunk_idx),
            "origin": chunks["origin"].take(chunk_idx),
            "start": (starts - offsets[chunk_idx]).astype(np.int32),
            "size": sizes.astype(np.int32),
        }
        yield pa.record_batch(segments).filter(sizes >= length)


def cut_stretches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Extract the segments listed in each text chunk's `wanted` column."""
    for chunks in arrays.slices(batches, _SLICE_BYTES):
        texts, segments = chunks["content"].to_pylist(), chunks["wanted"].flatten()
        chunk_idx, _ = arrays.segment_indices(
            chunks["wanted"].value_lengths().to_numpy()
        )
        starts = segments.field("start").to_numpy()
        sizes = segments.field("size").to_numpy()
        spans = zip(chunk_idx.tolist(), starts.tolist(), (starts + sizes).tolist())
        yield pa.record_batch(
            {
                "lane": segments.field("lane"),
                "split": segments.field("split"),
                "doc_id": chunks["doc_id"].take(chunk_idx),
                "start": chunks["origin"].to_numpy()[chunk_idx] + starts,
                "content": pa.array([texts[i][start:end] for i, start, end in spans]),
            }
        )


def _flag_duplicate_windows(
    segments: pa.Array, window_counts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask over the segments' windows, in order, marking duplicates of an earlier window."""
    encoded = segments.dictionary_encode()
    texts = encoded.dictionary.to_pylist()
    pointers = compute_bucket_pointers(b"".join(texts), length)
    segment_idx, window_offsets = arrays.segment_indices(window_counts)
    starts = arrays.lengths_to_offsets([len(text) for text in texts])[
        encoded.indices.to_numpy()
    ]
    buckets = pointers[starts[segment_idx] + window_offsets]
    window_idx = np.arange(len(window_offsets))
    first_occurrence = np.full(len(pointers), len(window_idx))
    np.minimum.at(first_occurrence, buckets, window_idx)
    return first_occurrence[buckets] < window_idx


def sort_lanes(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes in each `lane` group and yield the byte ranges of its duplicate windows.

    If a lane holds only part of a bucket, its remaining windows may not be first occurrences.
    They are also emitted, with their `content`, for another deduplication pass.
    """
    for batch in arrays.rebatch_by_key(batches, "lane", rows=1024):
        batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        window_counts = pc.binary_length(batch["content"]).to_numpy() - length + 1
        is_duplicate = _flag_duplicate_windows(batch["content"], window_counts, length)

        offsets = arrays.lengths_to_offsets(window_counts)
        run_starts = arrays.run_start_mask(is_duplicate)
        run_starts[offsets[:-1]] = True
        run_starts = np.flatnonzero(run_starts)
        segment_idx = np.searchsorted(offsets, run_starts, side="right") - 1
        starts = run_starts - offsets[segment_idx]
        ends = starts + np.diff(run_starts, append=offsets[-1]) + length - 1
        needs_recheck = (
            ~is_duplicate[run_starts]
            & batch["split"].to_numpy(zero_copy_only=False)[segment_idx]
        )
        content = [None] * len(run_starts)
        for run in np.flatnonzero(needs_recheck):
            content[run] = batch["content"][segment_idx[run]].as_py()[
                starts[run] : ends[run]
            ]

        segment_starts = batch["start"].to_numpy()[segment_idx]
        runs = {
            "doc_id": batch["doc_id"].take(segment_idx),
            "start": (segment_starts + starts).astype(np.int32),
            "end": (segment_starts + ends).astype(np.int32),
            "content": pa.array(content, pa.binary()),
        }
        yield pa.record_batch(runs).filter(is_duplicate[run_starts] | needs_recheck)
