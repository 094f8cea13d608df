"""Executor-side helpers for slicing Arrow batches and hashing words."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# 2**64 divided by the golden ratio: an odd multiplier for rolling hashes.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_FOLD_CASE_AND_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment index and position in that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def slices(batches: Batches, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `target_bytes` of `content` each."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch["content"]).to_numpy())[:-1]
        boundaries = [
            *np.flatnonzero(run_start_mask(starts // target_bytes)),
            len(batch),
        ]
        for start, end in pairwise(boundaries):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str, rows: int) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` into batches of about `rows` rows without splitting groups."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), rows):
            combined = pa.concat_batches([*pending, batch.slice(start, rows)])
            last_group_start = np.flatnonzero(run_start_mask(combined[key].to_numpy()))[
                -1
            ]
            if last_group_start:
                yield combined.slice(0, last_group_start)
            pending = [combined.slice(last_group_start)]
    yield from pending


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word, in order, and the word count of each text.

    Words are split on ASCII whitespace, and ASCII letters are lowercased before hashing.
    """
    data = b" ".join([b"", *texts, b" " * 8]).translate(_FOLD_CASE_AND_SPACE)
    boundaries = np.flatnonzero(
        run_start_mask(np.frombuffer(data, np.uint8) == ord(" "))
    )[1:]
    starts, ends = boundaries[::2], boundaries[1::2]
    counts = np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts]))
    )

    block_counts = (ends - starts + 7) >> 3
    word_indices, block_indices = segment_indices(block_counts)
    offsets = starts[word_indices] + 8 * block_indices
    remaining_bytes = (ends[word_indices] - offsets).astype(np.uint64)
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[offsets]
    word_bits = blocks << (64 - 8 * np.minimum(remaining_bytes, 8))
    return (
        np.add.reduceat(
            splitmix64(word_bits + remaining_bytes * HASH_MULTIPLIER),
            lengths_to_offsets(block_counts)[:-1],
        ),
        counts,
    )


def to_code_points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets of the texts, lowercased and space-padded on both sides."""
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets([len(text) for text in padded])


def all_characters() -> np.ndarray:
    """Return every code point as a string, for building character class lookup tables."""
    return np.arange(0x110000, dtype=np.uint32).view("U1")
