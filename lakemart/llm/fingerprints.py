"""Compact document fingerprints based on one-permutation MinHash. Uses no Python UDFs.

Every shingle is hashed once. The leading bits of its hash select a bin, and each bin keeps its
minimum. Empty bins are filled from non-empty ones by optimal densification (Shrivastava, 2017), and
only the lowest bits of each minimum are stored (Li and König, 2010).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.corpus import WORD

_HASH_BITS = 62
_WORD_BITS = 32
_WORD_DIGITS = _WORD_BITS // 4
_PROBES = 6


def _indexes(count: int) -> Column:
    return F.sequence(F.lit(0), F.lit(count - 1))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of `bins` * `bits` bits from shingles of `width` lower-cased words."""

    bins: int = 256
    bits: int = 4
    width: int = 5

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16) or self.width < 1:
            raise ValueError(
                "A bin holds 1, 2, 4, 8 or 16 bits, and a shingle a word at least."
            )
        if self.bins.bit_count() != 1 or self.bins * self.bits < _WORD_BITS:
            raise ValueError(
                "The bins are a power of two in number, and fill 32 bits at least."
            )

    @property
    def _value_bits(self) -> int:
        return _HASH_BITS - (self.bins.bit_length() - 1)

    def of_documents(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and `fingerprint` for every row, including duplicates and null ids."""
        return documents.select("doc_id", self.of(F.col("text")).alias("fingerprint"))

    def of(self, text: Column) -> Column:
        """Return the fingerprint of `text` as a hex string.

        A text with fewer than `width` words is a single shingle, so null, empty and blank texts
        have the same fingerprint.
        """
        tokens = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), 0
        )
        minima = self._bin_minima(_evaluate_once(tokens, self._shingle_hashes))
        return _evaluate_once(_evaluate_once(minima, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets from their fingerprints.

        Unrelated bins collide with probability 2**-bits. The estimate is corrected for this and
        clamped to [0, 1].
        """
        low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))

        def word_at(fingerprint: Column, index: Column) -> Column:
            hex_digits = F.substring(
                fingerprint, index * _WORD_DIGITS + 1, _WORD_DIGITS
            )
            return F.conv(hex_digits, 16, 10).cast("long")

        def count_nonzero_bins(xor: Column) -> Column:
            folded = reduce(
                Column.bitwiseOR, (F.shiftright(xor, n) for n in range(self.bits))
            )
            return F.bit_count(folded.bitwiseAND(low_bit_mask))

        def count_mismatches(pair: Column) -> Column:
            indices = _indexes(self.bins * self.bits // _WORD_BITS)
            xors = F.transform(
                indices, lambda i: word_at(pair[0], i).bitwiseXOR(word_at(pair[1], i))
            )
            return F.aggregate(
                xors, F.lit(0), lambda acc, xor: acc + count_nonzero_bins(xor)
            )

        match_rate = (
            1 - _evaluate_once(F.array(left, right), count_mismatches) / self.bins
        )
        p_collision = 2.0**-self.bits
        return _evaluate_once(
            (match_rate - p_collision) / (1 - p_collision),
            lambda j: F.when(j < 0, 0.0).otherwise(j),
        )

    def _shingle_hashes(self, tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(tokens) - self.width + 1, F.lit(1))
        )
        return F.transform(
            starts,
            lambda start: F.shiftrightunsigned(
                F.xxhash64(F.slice(tokens, start, self.width)), 64 - _HASH_BITS
            ),
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash in each bin, or null for an empty bin.

        The hashes are sorted together with one sentinel per bin: the largest value it can hold.
        The element after a sentinel is the next bin's minimum, or its sentinel if it is empty.
        """
        value_mask = 2**self._value_bits - 1

        def is_sentinel(value: Column) -> Column:
            return value.bitwiseAND(value_mask) == value_mask

        def get_first_per_bin(values: Column) -> Column:
            return F.filter(
                values, lambda _, i: (i == 0) | is_sentinel(F.get(values, i - 1))
            )

        sentinels = F.sequence(
            F.lit(value_mask), F.lit(2**_HASH_BITS - 1), F.lit(value_mask + 1)
        )
        first_in_bin = _evaluate_once(
            F.sort_array(F.concat(hashes, sentinels)), get_first_per_bin
        )
        return F.transform(
            first_in_bin, lambda value: F.when(~is_sentinel(value), value)
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its own random probe sequence.

        The sequence is the same for all documents: a few hashed probes, then all bins ranked by
        hash, so the search terminates even if only one bin is non-empty. A copied value is
        rehashed with its new bin index so that one low-bit collision does not spread to many bins.
        """
        bin_mask = self.bins - 1

        def get_fill_value(bin_index: Column, non_empty: Column) -> Column:
            probes = [
                F.hash(bin_index, F.lit(attempt)).bitwiseAND(bin_mask)
                for attempt in range(_PROBES)
            ]
            ranks = F.transform(
                non_empty, lambda i: F.xxhash64(bin_index, i).bitwiseAND(~bin_mask) + i
            )
            probes.append(F.array_min(ranks).bitwiseAND(bin_mask).cast("int"))
            return F.xxhash64(
                bin_index, F.coalesce(*(F.get(minima, i) for i in probes))
            )

        def fill_bins(non_empty: Column) -> Column:
            return F.transform(
                minima, lambda x, i: F.coalesce(x, get_fill_value(i, non_empty))
            )

        return _evaluate_once(
            F.filter(_indexes(self.bins), lambda i: F.get(minima, i).isNotNull()),
            fill_bins,
        )

    def _packed(self, minima: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def encode_word(index: Column) -> Column:
            word = F.aggregate(
                F.slice(minima, index * bins_per_word + 1, bins_per_word),
                F.lit(0).cast("long"),
                lambda acc, value: acc * 2**self.bits
                + value.bitwiseAND(2**self.bits - 1),
            )
            return F.lpad(F.hex(word), _WORD_DIGITS, "0")

        return F.lower(
            F.array_join(
                F.transform(_indexes(self.bins // bins_per_word), encode_word), ""
            )
        )
