"""Small synthetic corpora and pure Python reference implementations of shared operator logic."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ÀB c 日本語 🙂\x00",
    "x" * 3000,
    "ab " * 700,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 9))) for _ in range(num_words)
    )


def corpus(spark, texts, ids=None, **columns) -> DataFrame:
    """Create a documents DataFrame from `texts`, with IDs starting at 0 unless `ids` is given."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    string_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    table = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), **string_columns}
    )
    return spark.createDataFrame(table)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def shingles_of(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row for row in rows}


def get_sample_path(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_sample_rows(table: str, scale: str = "sf0.01") -> dict[int, dict]:
    rows = pq.read_table(f"{get_sample_path(scale)}/{table}.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}
