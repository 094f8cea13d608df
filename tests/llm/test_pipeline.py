"""End-to-end pipeline tests on the sample data, with a test document injected for each stage."""

import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from lakemart.llm.corpus import read_documents
from lakemart.llm.queries import plan_standard_mix
from lakemart.llm.steps import interim_steps, stored
from lakemart.sources.files import Folder
from tests.llm.corpora import (
    collect_by_id,
    generate_text,
    read_sample_rows,
    get_sample_path,
)


def test_every_stage_takes_effect(spark, tmp_path):
    documents = read_sample_rows("documents")
    labels = read_sample_rows("labels")
    english_rows = (row for row in documents.values() if row["lang"] == "en")
    toxic_text = next(
        row["text"]
        for row in english_rows
        if labels.get(row["doc_id"], {}).get("toxic")
    )
    clean_text = generate_text(0, 300)
    whitespace_variant = clean_text.replace(" ", "\n")
    injected_texts = dict(
        enumerate(
            [
                clean_text,
                f"{clean_text} {toxic_text}",
                whitespace_variant,
                clean_text[9:],
            ],
            5000,
        )
    )
    rows = [
        *documents.values(),
        *({"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()),
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    shutil.copyfile(f"{get_sample_path()}/labels.parquet", tmp_path / "labels.parquet")

    documents_df = read_documents(spark, str(tmp_path))
    input_dtypes = documents_df.dtypes
    remaining_ids = set(injected_texts)
    for (name, stage), dropped_id in zip(corpus_pipeline.STAGES, (5001, 5002, 5003)):
        input_count = documents_df.count()
        documents_df = stored(stage(spark, documents_df, str(tmp_path)), name)
        remaining_ids.remove(dropped_id)
        assert (
            collect_by_id(documents_df).keys() & injected_texts.keys() == remaining_ids
        )
        assert (
            documents_df.dtypes == input_dtypes
            and 0.8 * input_count < documents_df.count() < input_count
        )

    usage = plan_standard_mix(documents_df).usage().where("taken > 0").collect()
    tokenized_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in tokenized_rows) == {
        r.doc_id: r.taken // r.size for r in usage
    }
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in tokenized_rows
    )


def test_intermediate_files_are_deleted_and_stored_results_persist(spark):
    with interim_steps(spark) as materialize:
        intermediate_df = materialize(spark.range(3))
        result_df, (directory, _, file_name) = stored(
            intermediate_df, "result"
        ), intermediate_df.inputFiles()[0].rpartition("/")
        assert Folder(spark, directory).has(file_name)
    assert not Folder(spark, directory).has(file_name) and result_df.count() == 3
