"""Task-level n-gram model operations: count n-grams, request and serve count lookups, and score.

Words are 40-bit hashes, and an n-gram's key is the XXH64 of its words. N-grams, keys and counts
are shuffled and stored as compressed blocks, about six bytes per n-gram versus twenty as rows.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from io import BytesIO
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard

from lakemart.llm import arrays
from lakemart.llm.arrays import Batches

# A message is routed to a shard and then to the document block it refers to.
MESSAGE_SCHEMA = "shard int, kind tinyint, block long, payload binary"
COUNTS, QUESTION, WORDS, ANSWER = range(4)
# Per-n-gram statistics: its count and, below the highest order, its successors as a context: their
# total count, how many have a count of 2 and above 2, and by how much their counts exceed 3.
COUNT_FIELDS = ("count", "total", "twice", "more", "excess")
# A shard's n-grams of one order, plus a summary of those with a nonzero count: their number, their
# total count, and the counts of counts from 1 to 4.
SHARD_COUNTS_SCHEMA = "shard int, payload binary, grams long, total long, n1 long, n2 long, n3 long, n4 long"
SCORE_SCHEMA = "doc_id long, n_tokens long, perplexity double"

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "kind": pa.int8(),
        "block": pa.int64(),
        "payload": pa.binary(),
    }
)
_WORD_BITS = 40
_BEGIN, _END = 2**_WORD_BITS, 2**_WORD_BITS + 1
_BLOCK_BYTES = 6 << 20
_MERGED_GRAMS = 1 << 20
# Number of keys hashed at a time, small enough to stay in the CPU cache.
_CACHED_KEYS = 1 << 13
# The five XXH64 primes and the seed that Spark uses.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_SEED = 42


def _xxhash64(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    def rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
        return bits << shift | bits >> (64 - shift)

    p1, p2, p3, p4, p5 = _PRIMES
    hashes = np.empty_like(values)
    for start in range(0, len(values), _CACHED_KEYS):
        chunk = slice(start, start + _CACHED_KEYS)
        state = (seeds[chunk] + (p5 + 8)) ^ (rotate_left(values[chunk] * p2, 31) * p1)
        state = rotate_left(state, 27) * p1 + p4
        state = (state ^ state >> 33) * p2
        state = (state ^ state >> 29) * p3
        hashes[chunk] = state ^ state >> 32
    return hashes


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort the keys in ascending order and return them with their original indices.

    Sorting keys with their index packed into the low bits is several times faster than `argsort`,
    which is then needed only if keys differ solely in those bits.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = np.arange(len(keys), dtype=np.uint64)
    packed |= keys & ~index_mask
    packed.sort()
    packed &= index_mask
    sort_idx = packed.view(np.int64)
    keys = keys[sort_idx]
    if (keys[1:] < keys[:-1]).any():
        fixup_idx = np.argsort(keys, kind="stable")
        return keys[fixup_idx], sort_idx[fixup_idx]
    return keys, sort_idx


def _dense_rank(keys: np.ndarray) -> np.ndarray:
    """Return each key's index among the sorted distinct keys."""
    keys, sort_idx = _sort_with_indices(keys)
    ranks = np.empty_like(sort_idx)
    ranks[sort_idx] = np.cumsum(arrays.run_start_mask(keys)) - 1
    return ranks


def _pack(*columns: np.ndarray) -> bytes:
    """Compress arrays one byte plane at a time, so that sorted or small numbers compress well."""
    packed = BytesIO()
    with zstandard.ZstdCompressor(1).stream_writer(packed, closefd=False) as stream:
        for column in columns:
            stream.write(column.dtype.char.encode() + len(column).to_bytes(4, "little"))
            for plane in (
                np.ascontiguousarray(column)
                .view(np.uint8)
                .reshape(-1, column.itemsize)
                .T
            ):
                stream.write(plane.copy())
                stream.flush()
    return packed.getvalue()


def _unpack(payload: bytes) -> Iterator[np.ndarray]:
    stream = BytesIO(zstandard.ZstdDecompressor().decompressobj().decompress(payload))
    while dtype_code := stream.read(1):
        column = np.empty(int.from_bytes(stream.read(4), "little"), dtype_code.decode())
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T:
            plane[:] = np.frombuffer(stream.read(len(column)), np.uint8)
        yield column


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    return np.diff(sorted_values, prepend=sorted_values.dtype.type(0))


def _dictionary_encode(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary of distinct words and each word's index into it."""
    encoded = pa.array(words).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _encode_first_occurrences(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a bitmap of first occurrences, whose codes are sequential, and the remaining codes."""
    is_first = arrays.run_start_mask(np.maximum.accumulate(codes))
    return np.packbits(is_first), codes[~is_first]


def _decode_first_occurrences(
    bits: np.ndarray, repeats: np.ndarray, vocab_size: int
) -> np.ndarray:
    is_first = np.unpackbits(bits, count=vocab_size + len(repeats))
    codes = np.cumsum(is_first, dtype=repeats.dtype) - 1
    codes[is_first == 0] = repeats
    return codes


def _to_sparse(stats: np.ndarray) -> list[np.ndarray]:
    """Return a one-byte mask of each column's positive values, then those values row by row."""
    present = stats > 0
    bits = sum(row.view(np.uint8) << bit for bit, row in enumerate(present))
    return [bits, *(_downcast(row.compress(mask)) for row, mask in zip(stats, present))]


def _to_dense(bits: np.ndarray, *rows: np.ndarray) -> np.ndarray:
    stats = np.zeros((len(COUNT_FIELDS), len(bits)), np.result_type(*rows))
    for bit, row in enumerate(rows):
        stats[bit, np.flatnonzero(bits & (1 << bit) > 0)] = row
    return stats


def _get_successor_counts(
    context_stats: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return how many successors of each context have a count of 1, 2, and 3 or more."""
    total, n2, n3_plus, excess = context_stats.astype(np.int64, copy=False)
    # N-grams with colliding keys are counted as one, so a count may exceed its context's total.
    return np.maximum(total - 2 * n2 - 3 * n3_plus - excess, 0), n2, n3_plus


def _pack_ngrams(words: np.ndarray, stats: np.ndarray) -> bytes:
    """Serialize n-grams, one per column of `words`, with their `COUNT_FIELDS` statistics."""
    vocabulary, codes = _dictionary_encode(words.ravel())
    codes = _downcast(codes).reshape(words.shape)
    _, sort_idx = _sort_with_indices(codes[0].astype(np.uint64) << 32)
    first, *rest = codes.take(sort_idx, axis=1)
    return _pack(
        vocabulary,
        _delta_encode(first),
        *rest,
        *(_downcast(row)[sort_idx] for row in stats),
    )


def _unpack_ngrams(payload: bytes, order: int) -> tuple[np.ndarray, np.ndarray]:
    vocabulary, deltas, *rest = _unpack(payload)
    codes = np.array([np.cumsum(deltas), *rest[: order - 1]], np.int64)
    return vocabulary[codes], np.array(rest[order - 1 :], np.int64)


def _to_message_batch(rows: Iterable[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*rows)], _MESSAGE_ARROW_SCHEMA
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _group_rows(batches: Batches, key: str) -> Iterator[tuple[int, Iterator[dict]]]:
    return groupby(_iter_rows(batches), itemgetter(key))


def _iter_shard_slices(keys: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """Range-partition sorted keys, yielding each shard's id and slice."""
    shard_ids = (keys >> 32) * shards >> 32
    for start, end in pairwise(
        [*np.flatnonzero(arrays.run_start_mask(shard_ids)), len(keys)]
    ):
        yield int(shard_ids[start]), slice(start, end)


def _tokenise_and_pad(
    block: pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, padded with `order - 1` begin markers and one end marker per text,
    and the number of tokens to predict in each text."""
    chunks = (batch["content"].to_pylist() for batch in arrays.slices([block], 1 << 18))
    hashes, counts = map(np.concatenate, zip(*map(arrays.word_hashes, chunks)))
    words = np.full(len(hashes) + order * len(counts), _BEGIN, np.uint64)
    tokens = np.insert(hashes >> (64 - _WORD_BITS), np.cumsum(counts), _END)
    words[_get_token_positions(counts + 1, order)] = tokens
    return words, counts + 1


def _get_token_positions(n_tokens: np.ndarray, order: int) -> np.ndarray:
    text_numbers = np.repeat(np.arange(1, len(n_tokens) + 1), n_tokens)
    return np.arange(len(text_numbers)) + text_numbers * (order - 1)


def _compute_ngram_keys(
    vocabulary: np.ndarray, codes: np.ndarray, order: int
) -> np.ndarray:
    """Return the vocabulary's unigram keys followed, for each higher order, by the keys of the
    n-grams ending at each position in `codes`."""
    keys = [_xxhash64(vocabulary, np.full(len(vocabulary), _SEED, np.uint64))]
    words = vocabulary[codes]
    ngram_keys = keys[0][codes]
    for _ in range(order - 1):
        ngram_keys = _xxhash64(words, np.append(ngram_keys[0], ngram_keys[:-1]))
        keys.append(ngram_keys)
    return np.concatenate(keys)


def _hash_ngrams(words: np.ndarray) -> np.ndarray:
    seeds = np.full(words.shape[1], _SEED, np.uint64)
    return reduce(lambda acc, word: _xxhash64(word, acc), words, seeds)


def _merge_counts(
    *parts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge partial counts by n-gram, returning the sorted keys, words and summed statistics."""
    words, stats = map(np.hstack, zip(*parts))
    keys, sort_idx = _sort_with_indices(_hash_ngrams(words))
    run_starts = np.flatnonzero(arrays.run_start_mask(keys))
    sums = np.add.reduceat(stats.take(sort_idx, axis=1), run_starts, axis=1)
    return keys[run_starts], words.take(sort_idx[run_starts], axis=1), sums


def _build_shard_messages(
    shards: int, *parts: tuple[np.ndarray, np.ndarray]
) -> pa.RecordBatch:
    keys, words, stats = _merge_counts(*parts)
    return _to_message_batch(
        (
            shard,
            COUNTS,
            None,
            _pack_ngrams(words[:, shard_slice], stats[:, shard_slice]),
        )
        for shard, shard_slice in _iter_shard_slices(keys, shards)
    )


def count_ngrams(batches: Batches, order: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in each block of texts and emit one message per shard."""
    for block in arrays.slices(batches, _BLOCK_BYTES):
        words, n_tokens = _tokenise_and_pad(block, order)
        positions = _get_token_positions(n_tokens, order)
        ngrams = np.stack([words[positions - lag] for lag in reversed(range(order))])
        yield _build_shard_messages(
            shards, (ngrams, np.ones((1, len(positions)), np.int64))
        )


def count_shorter(
    batches: Batches, order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit counts for the next lower order: each counted n-gram updates its suffix and its context.

    One n-gram's suffix is the next one's context, so the suffixes also carry the context totals.
    An n-gram with a count of 1 therefore needs no context update unless it starts a text.
    """
    for row in _iter_rows(batches):
        words, stats = _unpack_ngrams(row["payload"], order)
        words = words[:, stats[0] > 0]
        stats = stats[:, stats[0] > 0]
        counts, context_stats = stats[0], stats[1:]
        if len(counts):
            zeros = np.zeros_like(counts)
            context_totals = (
                sum(_get_successor_counts(context_stats))
                if len(context_stats)
                else counts
            )
            suffixes = words[1:], np.stack(
                [zeros + 1, context_totals * (words[-1] != _END), zeros, zeros, zeros]
            )

            starts_text = words[-2] == _BEGIN
            needs_update = starts_text | (counts > 1)
            counts = counts[needs_update]
            repeat_stats = counts == 2, counts > 2, np.maximum(counts - 3, 0)
            context_updates = np.stack(
                [zeros[needs_update], counts * starts_text[needs_update], *repeat_stats]
            )
            yield _build_shard_messages(
                shards, suffixes, (words[:-1, needs_update], context_updates)
            )


def tally(batches: Batches, order: int) -> Iterator[pa.RecordBatch]:
    """Aggregate each shard's messages incrementally, so memory scales with the distinct n-grams."""
    for shard, messages in _group_rows(batches, "shard"):
        parts, remaining_capacity = [], _MERGED_GRAMS
        for message in messages:
            if remaining_capacity < 0:
                keys, words, stats = _merge_counts(*parts)
                parts = [(words, stats)]
                remaining_capacity = max(len(keys), _MERGED_GRAMS)
            parts.append(_unpack_ngrams(message["payload"], order))
            remaining_capacity -= parts[-1][0].shape[1]
        _, words, stats = _merge_counts(*parts)
        counts = stats[0]
        row = {
            "shard": np.int32(shard),
            "payload": _pack_ngrams(words, stats),
            "grams": np.count_nonzero(counts),
            "total": counts.sum(),
            **{f"n{count}": np.count_nonzero(counts == count) for count in range(1, 5)},
        }
        yield pa.record_batch({name: [value] for name, value in row.items()})


def by_key(batches: Batches, order: int) -> Iterator[pa.RecordBatch]:
    """Convert each shard's aggregated n-grams to sorted keys and `COUNT_FIELDS` statistics."""
    for row in _iter_rows(batches):
        words, stats = _unpack_ngrams(row["payload"], order)
        keys, sort_idx = _sort_with_indices(_hash_ngrams(words))
        payload = _pack(_delta_encode(keys), *_to_sparse(stats.take(sort_idx, axis=1)))
        yield _to_message_batch([(row["shard"], COUNTS, None, payload)])


def ask(batches: Batches, order: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Emit each block's encoded words, plus one lookup request per shard for its distinct n-grams."""
    for block in arrays.slices(batches, _BLOCK_BYTES):
        ids = block["doc_id"].to_numpy()
        block_id = int(ids[0])
        words, n_tokens = _tokenise_and_pad(block, order)
        vocabulary, codes = _dictionary_encode(words)
        payload = _pack(ids, n_tokens, vocabulary, *_encode_first_occurrences(codes))
        yield _to_message_batch(
            [(hash((block_id,)) % shards, WORDS, block_id, payload)]
        )
        keys = arrays.distinct(_compute_ngram_keys(vocabulary, codes, order))
        yield _to_message_batch(
            (shard, QUESTION, block_id, _pack(_delta_encode(keys[shard_slice])))
            for shard, shard_slice in _iter_shard_slices(keys, shards)
        )


def _load_shard(counts: Batches) -> tuple[np.ndarray, np.ndarray]:
    """Load a shard's sorted keys and statistics, ending in a max-key sentinel with zero counts."""
    sentinel = np.array([2**64 - 1], np.uint64), np.zeros(
        (len(COUNT_FIELDS), 1), np.uint8
    )
    unpacked = (_unpack(row["payload"]) for row in _iter_rows(counts))
    parts = ((np.cumsum(deltas), _to_dense(*sparse)) for deltas, *sparse in unpacked)
    keys, stats = map(np.hstack, zip(*parts, sentinel))
    sort_idx = np.argsort(keys, kind="stable")
    return keys[sort_idx], stats.take(sort_idx, axis=1)


def answer(questions: pa.Table, counts: pa.Table) -> pa.Table:
    """Join one shard's lookup requests with its counts. `WORDS` messages pass through unchanged."""
    if not len(questions):
        return _MESSAGE_ARROW_SCHEMA.empty_table()
    keys, stats = _load_shard(counts.to_batches())

    def build_response(
        shard: int, kind: int, block: int, payload: bytes
    ) -> pa.RecordBatch:
        if kind == QUESTION:
            lookup_keys = np.cumsum(*_unpack(payload))
            idx = np.searchsorted(keys, lookup_keys)
            kind = ANSWER
            payload = _pack(
                *_to_sparse(stats.take(idx, axis=1) * (keys[idx] == lookup_keys))
            )
        return _to_message_batch([(shard, kind, block, payload)])

    return pa.Table.from_batches(
        build_response(**row) for row in _iter_rows(questions.to_batches())
    )


def _apply_discounts(counts: np.ndarray, discounts: Sequence[float]) -> np.ndarray:
    return (counts - np.array([0, *discounts])[np.minimum(counts, 3)]).astype(
        np.float32
    )


def _compute_backoff_mass(
    context_stats: np.ndarray, discounts: Sequence[float]
) -> np.ndarray:
    """Return the mass that discounting each context's successors reserves for the lower order."""
    return sum(
        d * n for d, n in zip(discounts, _get_successor_counts(context_stats))
    ).astype(np.float32)


def score(
    batches: Batches,
    discounts: Sequence[Sequence[float]],
    unigram_total: float,
    unseen_chance: float,
) -> Iterator[pa.RecordBatch]:
    """Compute document perplexities from each block's `WORDS` message followed by shard responses.

    `discounts` has one entry per order, starting with unigrams.
    """
    order = len(discounts)
    for _, messages in _group_rows(batches, "block"):
        block, *responses = (message["payload"] for message in messages)
        ids, n_tokens, vocabulary, *packed_codes = _unpack(block)
        codes = _decode_first_occurrences(*packed_codes, len(vocabulary))
        stats = _to_dense(*map(np.concatenate, zip(*map(_unpack, responses))))
        key_ranks = _dense_rank(_compute_ngram_keys(vocabulary, codes, order))
        idx_by_order = [
            key_ranks[codes],
            *key_ranks[len(vocabulary) :].reshape(order - 1, len(codes)),
        ]

        positions = _get_token_positions(n_tokens, order)
        counts = stats[0]
        discounted = _apply_discounts(counts[idx_by_order[0][positions]], discounts[0])
        probs = discounted.astype(float) / unigram_total + unseen_chance
        for (context_idx, ngram_idx), order_discounts in zip(
            pairwise(idx_by_order), discounts[1:]
        ):
            context = stats[1:].take(context_idx[positions - 1], axis=1)
            weighted = (
                _apply_discounts(counts[ngram_idx[positions]], order_discounts)
                + _compute_backoff_mass(context, order_discounts) * probs
            )
            total = context[0].astype(np.float32)
            np.divide(weighted, total, out=probs, where=total > 0)
        entropy = (
            -np.add.reduceat(np.log(probs), arrays.lengths_to_offsets(n_tokens)[:-1])
            / n_tokens
        )
        yield pa.record_batch(
            {"doc_id": ids, "n_tokens": n_tokens, "perplexity": np.exp(entropy)}
        )
