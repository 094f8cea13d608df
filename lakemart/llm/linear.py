"""Sparse logistic regression on hashed word-prefix features.

Features are binary rather than counted or scaled, so three insults carry the same weight in a long
text as in a short one. Prefixes let the model learn a stem from its inflected forms.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from lakemart.llm import arrays
from lakemart.llm.arrays import HASH_MULTIPLIER

_SPACE, _LETTER, _SYMBOL = range(3)
# Scripts from this code point on are mostly written without spaces, so a word may start anywhere.
_CJK_START_CODE_POINT = 0x2E80
_SHORTEST, _LONGEST = 2, 12
_FEATURE_BITS = 40
_PREFILTER_BITS = 20
_L1, _L2, _STEPS = 0.05, 0.1, 600
_PRIOR_LOG_ODDS = -4.0


def character_classes() -> np.ndarray:
    """Classify every code point as whitespace, alphanumeric or symbol."""
    characters = arrays.all_characters()
    conditions = [np.strings.isspace(characters), np.strings.isalnum(characters)]
    return np.select(conditions, [_SPACE, _LETTER], _SYMBOL).astype(np.uint8)


def _hash_word_prefixes(
    code_points: np.ndarray, is_continuation: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word-prefix hashes and the words' start offsets for each prefix length.

    The end-of-word boundary counts as a final character, so the whole word is also a feature.
    """
    hashes = np.zeros(len(starts), np.uint64)
    for length in range(1, _LONGEST + 1):
        in_word = is_continuation[starts + (length - 1)] | (length == 1)
        hashes = (
            hashes + code_points[starts + (length - 1)] * in_word + 1
        ) * HASH_MULTIPLIER
        if length >= _SHORTEST:
            yield (hashes >> (64 - _FEATURE_BITS)).view(np.int64), starts
        remaining = np.flatnonzero(in_word)
        hashes = hashes[remaining]
        starts = starts[remaining]


@dataclass(frozen=True)
class Examples:
    """Sparse feature matrix: text `rows[i]` has `features[i]`. `words` holds the word counts."""

    words: np.ndarray
    rows: np.ndarray
    features: np.ndarray

    @classmethod
    def of(
        cls, texts: list[bytes], known: np.ndarray | None, class_table: np.ndarray
    ) -> "Examples":
        """Extract `known` features (all if None) from full texts. Symbol runs count as words."""
        code_points, offsets = arrays.to_code_points(texts)
        classes = class_table[code_points]
        is_boundary = arrays.run_start_mask(classes)
        starts = np.flatnonzero(
            (is_boundary | (code_points >= _CJK_START_CODE_POINT)) & (classes != _SPACE)
        )
        prefilter = np.full(2**_PREFILTER_BITS, known is None)
        if known is not None:
            prefilter[known >> (_FEATURE_BITS - _PREFILTER_BITS)] = True

        entries = []
        for features, positions in _hash_word_prefixes(
            code_points, ~is_boundary, starts
        ):
            candidates = np.flatnonzero(
                prefilter[features >> (_FEATURE_BITS - _PREFILTER_BITS)]
            )
            counts = np.diff(np.searchsorted(positions[candidates], offsets))
            entries.append(
                arrays.segment_indices(counts)[0] << _FEATURE_BITS
                | features[candidates]
            )
        rows, features = np.divmod(
            arrays.distinct(np.concatenate(entries)), 2**_FEATURE_BITS
        )
        selected = slice(None) if known is None else np.isin(features, known)
        return cls(
            np.diff(np.searchsorted(starts, offsets)),
            rows[selected],
            features[selected],
        )

    def matrix(
        self, features: np.ndarray, earlier: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return the design matrix in COO format (rows, columns, values). Its columns are the
        intercept, the scaled log word count, the `earlier` probabilities, then `features`.
        """
        dense = np.array(
            [np.ones(len(self.words)), np.log1p(self.words) / 5 - 1, *earlier]
        )
        mask = np.isin(self.features, features)
        columns, rows = np.indices(dense.shape).reshape(2, -1)
        return (
            np.concatenate((rows, self.rows[mask])),
            np.concatenate(
                (columns, len(dense) + np.searchsorted(features, self.features[mask]))
            ),
            np.concatenate((dense.ravel(), np.ones(mask.sum()))),
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((log_odds + _PRIOR_LOG_ODDS) / 2)


@dataclass(frozen=True)
class LinearModel:
    """Logistic model with sorted `features` and one weight per column of `Examples.matrix`."""

    features: np.ndarray
    weights: np.ndarray

    def predict(self, examples: Examples, earlier: Sequence[np.ndarray]) -> np.ndarray:
        """Predict each example's probability, given those of the `earlier` categories."""
        rows, columns, values = examples.matrix(self.features, earlier)
        return _sigmoid(
            np.bincount(rows, self.weights[columns] * values, len(examples.words))
        )


def fit(
    examples: Examples,
    earlier: Sequence[np.ndarray],
    labels: np.ndarray,
    features: np.ndarray,
    train_mask: np.ndarray,
) -> LinearModel:
    """Fit elastic-net logistic regression on `train_mask` rows by accelerated proximal descent."""
    matrix = examples.matrix(features, earlier)
    rows, columns, values = (array[train_mask[matrix[0]]] for array in matrix)
    n_cols = 2 + len(earlier) + len(features)
    row_sums = np.bincount(rows, np.abs(values), len(labels))
    step_size = 1 / (
        np.bincount(columns, np.abs(values) * row_sums[rows], n_cols) / 4 + _L2
    )
    l1_threshold = np.append(0.0, np.full(n_cols - 1, _L1)) * step_size

    weights = lookahead = np.zeros(n_cols)
    for i in range(_STEPS):
        errors = (
            _sigmoid(np.bincount(rows, lookahead[columns] * values, len(labels)))
            - labels
        )
        updated = lookahead - step_size * (
            np.bincount(columns, errors[rows] * values, n_cols) + _L2 * lookahead
        )
        thresholded = updated - updated.clip(-l1_threshold, l1_threshold)
        weights, lookahead = thresholded, thresholded + i / (i + 3) * (
            thresholded - weights
        )
    return LinearModel(features, weights)
