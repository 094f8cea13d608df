"""Test byte-level BPE against tiktoken and verify the encode/decode round trip."""

import hashlib
import random

import pytest
import regex
import tiktoken

from lakemart.llm import bpe
from lakemart.llm.queries import VOCABULARY_FILE, token_round_trip
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    read_sample_rows,
    get_sample_path,
)
from tests.support import make_df, collect_sorted_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoding(ranks: dict) -> tiktoken.Encoding:
    pattern = bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def test_sample_tokens_match_tiktoken(spark):
    reference = make_reference_encoding(bpe.read_ranks(VOCABULARY_FILE))
    actual = collect_by_id(token_round_trip(spark, get_sample_path()))
    for doc_id, row in read_sample_rows("documents").items():
        token_ids = reference.encode_ordinary(row["text"])
        texts = ",".join(map(str, token_ids)), row["text"]
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        assert tuple(actual[doc_id]) == (doc_id, len(token_ids), *digests)


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.tiktoken"])
def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(0)
    ranks = bpe.read_ranks(name)
    alphabet = [
        *"aest  \n\r\t'-=09é日本я🙂\x00\x1c\x1f\x85\xa0\u2028\u0301\ufeff²",
        "'ll",
        "the",
    ]
    texts = ["".join(rng.choices(alphabet, k=200)) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "-" * 1001,
        "".join(rng.choices("acgt", k=50_000)),
    ]
    encoded_df = bpe.encode(corpus(spark, texts), ranks)
    actual = collect_by_id(bpe.decode(encoded_df, ranks))
    reference = make_reference_encoding(ranks)
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].token_ids == reference.encode_ordinary(text or "")
        assert actual[doc_id].decoded == (text or "").encode()


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_ranks_match_tiktoken_regardless_of_cache_size(seed, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED", 2 + seed**2)
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    ranks = BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(tokens)}
    encoder = bpe.PieceEncoder(ranks)
    reference = make_reference_encoding(ranks)
    for length in range(1, 60):
        text = "".join(rng.choices("abc", k=length))
        assert regex.findall(bpe.SPLIT_PATTERN, text) == [text]
        assert encoder.encode(text.encode()) == reference.encode_ordinary(text)


def test_unknown_and_null_ids_decode_to_null(spark):
    token_id_lists = [[104, 105], [], [104, 999], [-1], [None], None]
    decoded_df = bpe.decode(
        make_df(spark, "n int, token_ids array<int>", *enumerate(token_id_lists)),
        BYTE_RANKS,
    )
    assert [row[1] for row in collect_sorted_rows(decoded_df, "n", "decoded")] == [
        b"hi",
        b"",
        *[None] * 4,
    ]


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError):
        bpe.encode(corpus(spark, ["a"]), {b"a": 0})
