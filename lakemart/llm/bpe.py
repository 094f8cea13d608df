"""Byte-level BPE encoding and decoding, using longest-match search with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: encoding the pair's bytes alone yields the same two tokens. The encoder therefore
does not need to run merges over the text. It takes the longest token compatible with the previous
one and backtracks if there is none. Each prefix has a unique encoding, so no position is reached
twice and the running time is linear in the text length.
"""

import base64
import os
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from lakemart.llm.arrays import Batches, lengths_to_offsets, slices
from lakemart.llm.corpus import contents

# Pre-tokenization pattern used by GPT-2 style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SLICE_BYTES = 1 << 21
_DECODE_BATCH_ROWS = 256
_REMEMBERED = 1 << 19
_MAX_CACHED_KEY_LENGTH = 64


def read_ranks(name: str, directory: str | None = None) -> dict[bytes, int]:
    """Load token ranks from a `.tiktoken` file; `directory` defaults to $TOKENIZER_DIR."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    )
    pairs = (line.split() for line in lines if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class _BoundedCache(dict):
    """Memoizes a function for short keys. When full, evicts the newer (typically rarer) half."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: Sequence):
        if len(key) > _MAX_CACHED_KEY_LENGTH:
            return self._function(key)
        if len(self) >= _REMEMBERED:
            for _ in range(_REMEMBERED // 2):
                self.popitem()
        result = self[key] = self._function(key)
        return result


class PieceEncoder:
    """Encodes one pre-tokenized piece. Bytes are stored as Latin-1 strings for the automaton."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._reach = max(map(len, self._ranks))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._ranks:
            self._automaton.add_word(token)
        self._merges, self._compatible = _BoundedCache(
            self._merges_within
        ), _BoundedCache(self._stay_apart)

    def _merges_within(self, token: str) -> list[tuple[float, str, str]]:
        """Run BPE on a token and return each merge's rank with the first and last part before it.

        The final entry has an infinite rank and the first and last part after all merges.
        """
        parts, merges = list(token), []
        while True:
            ranks = [self._ranks.get(a + b, inf) for a, b in pairwise(parts)]
            merges.append((min_rank := min(ranks, default=inf), parts[0], parts[-1]))
            if min_rank == inf:
                return merges
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether two adjacent tokens both form with no merge across their boundary.

        The left token is empty at the start of a piece.
        """
        left, right = pair
        if right not in self._ranks or self._merges[right][-1][1] != right:
            return False
        if not left:
            return True
        left_merges = iter(self._merges[left])
        right_merges = iter(self._merges[right])
        (left_rank, _, left_suffix), (right_rank, right_prefix, _) = next(
            left_merges
        ), next(right_merges)
        while True:
            boundary_rank = self._ranks.get(left_suffix + right_prefix, inf)
            # Rank ties are broken in favour of the leftmost merge.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, right_prefix, _ = next(right_merges)
            elif left_rank < inf:
                left_rank, _, left_suffix = next(left_merges)
            else:
                return True

    def encode(self, piece: bytes) -> list[int]:
        """Return the piece's token ids. A piece that is already in the vocabulary is not split."""
        text, ranks = piece.decode("latin-1"), self._ranks
        if text in ranks:
            return [ranks[text]]
        longest_prefix = self._automaton.longest_prefix
        compatible = self._compatible
        max_token_length = self._reach
        tokens = [""]
        start = 0
        end = longest_prefix(text[:max_token_length])
        while start < len(text):
            if end == start:
                start, end = start - len(tokens.pop()), end - 1
            elif compatible[tokens[-1], (token := text[start:end])]:
                tokens.append(token)
                start = end
                end = end + longest_prefix(text[end : end + max_token_length])
            else:
                end -= 1
        return [ranks[token] for token in tokens[1:]]


def _concat_bytes(
    parts: pa.Array, counts: Sequence[int], mask: pa.Array | None = None
) -> pa.Array:
    """Concatenate byte strings in groups sized by `counts`, returning null where `mask` is true."""
    groups = pa.ListArray.from_arrays(
        lengths_to_offsets(counts).astype(np.int32), parts, mask=mask
    )
    return pc.binary_join(groups, b"")


def _encode_texts(
    batches: Batches, shared: Broadcast, pattern: str
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so the encoding cache stored there is reused too.
    state = shared.value
    pretokenize = regex.compile(pattern).findall
    if "packed" not in state:
        encoder = PieceEncoder(state["ranks"])
        state["packed"] = _BoundedCache(
            lambda piece: array("i", encoder.encode(piece)).tobytes()
        )
    cache = state["packed"]
    for batch in slices(batches, _SLICE_BYTES):
        texts = (
            content.decode(errors="replace") for content in batch["content"].to_pylist()
        )
        pieces = [
            pa.array(pretokenize(text, concurrent=False), pa.binary()) for text in texts
        ]
        dict_array = pa.concat_arrays(pieces).dictionary_encode()
        unique_pieces = dict_array.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array([cache[piece] for piece in unique_pieces], pa.binary()).take(
            dict_array.indices
        )
        encoded_texts = _concat_bytes(
            encoded, [len(text_pieces) for text_pieces in pieces]
        ).to_pylist()
        ids = pa.array([np.frombuffer(data, np.int32) for data in encoded_texts])
        yield batch.drop_columns("content").append_column("token_ids", ids)


def _decode_ids(batches: Batches, shared: Broadcast) -> Iterator[pa.RecordBatch]:
    tokens_by_id = {rank: token for token, rank in shared.value["ranks"].items()}
    unknown_id = max(tokens_by_id) + 1
    tokens = pa.array(
        [tokens_by_id.get(rank) for rank in range(unknown_id + 1)], pa.binary()
    )
    for batch in batches:
        for start in range(0, len(batch), _DECODE_BATCH_ROWS):
            chunk = batch.slice(start, _DECODE_BATCH_ROWS)
            id_lists = chunk["token_ids"]
            ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
            token_bytes = tokens.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
            decoded = _concat_bytes(
                token_bytes, id_lists.value_lengths().fill_null(0), id_lists.is_null()
            )
            yield chunk.append_column("decoded", decoded)


def _broadcast_ranks(rows: DataFrame, ranks: dict[bytes, int]) -> Broadcast:
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary has a token for each of the 256 bytes."
        )
    return rows.sparkSession.sparkContext.broadcast({"ranks": ranks})


def encode(
    documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize documents and return `doc_id` and `token_ids` for every row, preserving order.

    Each match of `pattern` is encoded independently, and special tokens are treated as plain text.
    Null or empty text yields no tokens. Duplicate rows and rows with a null id are encoded as usual.
    """
    encode_batches = partial(
        _encode_texts, shared=_broadcast_ranks(documents, ranks), pattern=pattern
    )
    return contents(documents).mapInArrow(
        encode_batches, "doc_id long, token_ids array<int>"
    )


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, null if any id is null or unknown."""
    df = encoded.drop("decoded")
    decode_batches = partial(_decode_ids, shared=_broadcast_ranks(encoded, ranks))
    return df.mapInArrow(decode_batches, f"{df.schema.toDDL()}, decoded binary")


def round_trip(
    documents: DataFrame,
    ranks: dict[bytes, int],
    *extra_columns: Column,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Run `encode` and `decode` in one pass, including `extra_columns` after `doc_id`."""
    df = contents(documents, *extra_columns)
    shared = _broadcast_ranks(documents, ranks)
    return df.mapInArrow(
        lambda batches: _decode_ids(_encode_texts(batches, shared, pattern), shared),
        f"{df.drop('content').schema.toDDL()}, token_ids array<int>, decoded binary",
    )
