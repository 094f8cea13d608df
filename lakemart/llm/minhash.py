"""Task-level near-duplicate detection: compute MinHash sketches and compare texts within a tile.

A *tile* is a bounded set of documents from one LSH band's bucket. Candidate pairs exist only inside
the task, which outputs either candidate documents or one edge per merged document.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, count
from math import comb

import numpy as np
import pyarrow as pa

from lakemart.llm import arrays
from lakemart.llm.arrays import HASH_MULTIPLIER, Batches

BYTES_PER_MINHASH = 2
SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, signature binary"
SHINGLE_SCHEMA = "doc_id long, shingle long"
EDGE_SCHEMA = "component long, linked long"

_SLICE_BYTES = 1 << 18
_SIGNATURE_MISS_RATE = 1e-9


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose `width`-word shingles have a Jaccard similarity of at least `percent`.

    A pair with similarity s shares no band with probability (1 - s**rows)**bands. With the default
    banding, this false negative rate is 3 in a million at 0.8 and 7 in a billion at 0.85.
    """

    percent: int = 80
    width: int = 5
    bands: int = 32
    rows: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or min(self.width, self.bands, self.rows) < 1:
            raise ValueError(
                "`percent` is from 1 to 100, and the other settings are positive."
            )

    def least_agreement(self) -> int:
        """Return the minimum number of matching MinHash values required of a candidate pair.

        A pair at the similarity threshold has fewer matches with probability at most 1e-9.
        """
        n, p = self.bands * self.rows, self.percent / 100
        pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return sum(cdf <= _SIGNATURE_MISS_RATE for cdf in accumulate(pmf))

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than `width` words forms one shingle, or none if it has no words.
        """
        words, counts = arrays.word_hashes(texts)
        starts = arrays.lengths_to_offsets(counts + self.width)
        text_idx, word_idx = arrays.segment_indices(counts)
        padded = np.zeros(starts[-1] + self.width, np.uint64)
        padded[starts[text_idx] + word_idx] = words
        shingles = np.zeros(starts[-1], np.uint64)
        for offset in range(self.width):
            shingles = (
                shingles * HASH_MULTIPLIER + padded[offset : offset + len(shingles)]
            )
        sizes = np.maximum(counts - self.width + 1, counts > 0)
        return [
            arrays.distinct(shingles[start : start + size])
            for start, size in zip(starts, sizes)
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the low 16 bits of each set's minimum under each multiply-add-shift hash."""
        n_hashes = self.bands * self.rows
        hash_params = arrays.splitmix64(
            np.arange(1, 2 * n_hashes + 1, dtype=np.uint64) * HASH_MULTIPLIER
        )
        sizes = np.array([len(shingles) for shingles in sets])
        keys = np.concatenate(sets) >> 32
        starts = arrays.lengths_to_offsets(sizes[sizes > 0])[:-1]
        minima = np.empty((n_hashes, len(starts)), np.uint64)
        hashed = np.empty_like(keys)
        for minima_row, (factor, addend) in zip(
            minima, hash_params.reshape(n_hashes, 2)
        ):
            np.multiply(keys, factor, out=hashed)
            hashed += addend
            np.minimum.reduceat(hashed, starts, out=minima_row)
        signatures = np.zeros((len(sets), n_hashes), "<u2")
        signatures[sizes > 0] = (minima.T >> 32).astype("<u2")
        return signatures

    def sketch(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the size, digest and MinHash signature of each text's shingle set."""
        for batch in arrays.slices(batches, _SLICE_BYTES):
            sets = self.shingle_sets(batch["content"].to_pylist())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        hashlib.sha256(shingles).digest()[:16] for shingles in sets
                    ],
                    "signature": [
                        signature.tobytes() for signature in self.signatures(sets)
                    ],
                }
            )

    def list_shingles(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Explode each text into one row per distinct shingle."""
        for batch in arrays.slices(batches, _SLICE_BYTES):
            sets = self.shingle_sets(batch["content"].to_pylist())
            ids = np.repeat(
                batch["doc_id"].to_numpy(), [len(shingles) for shingles in sets]
            )
            yield pa.record_batch(
                {"doc_id": ids, "shingle": np.concatenate(sets).view(np.int64)}
            )

    def _candidates(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices of the pairs in each tile that pass the size and signature filters.

        A pair that shares several bands is emitted only for the first of them.
        """
        tile, band, component, size = (
            tiles[name].to_numpy()
            for name in ("tile", "band", "component", "n_shingles")
        )
        signatures = np.frombuffer(b"".join(tiles["signature"].to_pylist()), "<u2")
        signatures = signatures.reshape(len(tiles), -1)
        min_matches = self.least_agreement()
        left_idx = np.arange(len(tiles))
        for offset in count(1):
            left_idx = left_idx[left_idx + offset < len(tiles)]
            left_idx = left_idx[tile[left_idx] == tile[left_idx + offset]]
            if not len(left_idx):
                return
            a, b = left_idx, left_idx + offset
            size_ok = 100 * np.minimum(size[a], size[b]) >= self.percent * np.maximum(
                size[a], size[b]
            )
            a = a[size_ok & (component[a] != component[b])]
            matches = signatures[a] == signatures[a + offset]
            is_similar = matches.sum(axis=1, dtype=np.uint16) >= min_matches
            first_band = (
                matches[is_similar]
                .reshape(-1, self.bands, self.rows)
                .all(axis=2)
                .argmax(axis=1)
            )
            a = a[is_similar][first_band == band[a[is_similar]]]
            yield a, a + offset

    def screen(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Keep the rows that belong to a candidate pair. Input must be sorted by tile."""
        for tiles in arrays.rebatch_by_key(batches, "tile", rows=8192):
            is_candidate = np.zeros(len(tiles), bool)
            for a, b in self._candidates(tiles):
                is_candidate[a] = is_candidate[b] = True
            yield tiles.filter(is_candidate)

    def _similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        combined = np.concatenate((left, right))
        combined.sort()
        n_shared = np.count_nonzero(combined[1:] == combined[:-1])
        return 100 * n_shared >= self.percent * (len(combined) - n_shared)

    def confirm(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Verify candidates by exact Jaccard similarity and yield a spanning forest of matches."""
        for tiles in arrays.rebatch_by_key(batches, "tile", rows=256):
            chunks = arrays.slices([tiles], _SLICE_BYTES)
            sets = [
                s
                for chunk in chunks
                for s in self.shingle_sets(chunk["content"].to_pylist())
            ]
            old_labels = tiles["component"].to_numpy()
            labels = old_labels.copy()
            for left_idx, right_idx in self._candidates(tiles):
                is_unmerged = labels[left_idx] != labels[right_idx]
                for a, b in zip(
                    left_idx[is_unmerged].tolist(), right_idx[is_unmerged].tolist()
                ):
                    if labels[a] != labels[b] and self._similar(sets[a], sets[b]):
                        low, high = sorted((labels[a], labels[b]))
                        labels[labels == high] = low
            yield pa.record_batch({"component": old_labels, "linked": labels}).filter(
                old_labels != labels
            )
