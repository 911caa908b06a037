import random
from unittest import mock

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    insulting,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import get_data_dir, rows
from tillcast.llm.__main__ import main
from tillcast.sources.scratch import materialize

FOOTER = "Sent from our office"


def write_corpus(spark, data_dir, texts: list[tuple], labels: list[tuple]) -> str:
    records = [
        (doc_id, text, None, "site" if text else None, text and len(text) or None)
        for doc_id, text in texts
    ]
    with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, records)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a test corpus and return its directory.

    Of the first 300 documents, every fifth is toxic. They are followed by a long text, its near duplicate,
    a duplicate with a footer appended, and edge-case rows.
    """
    rng = random.Random(1)
    bodies = [
        (insulting if doc_id % 5 == 0 else prose)(rng, 80) for doc_id in range(300)
    ]
    texts = [
        f"{body}\n{FOOTER}" if doc_id % 2 else body
        for doc_id, body in enumerate(bodies)
    ]
    long_text = prose(rng, 5000)
    texts += [long_text, f"{long_text} again", f"{bodies[2]}\n{FOOTER}", None, ""]
    records = [*enumerate(texts), (4, texts[4]), (None, texts[6])]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        records,
        [(i, int(i % 5 == 0)) for i in range(250)],
    )


def test_each_stage_transforms_previous_stage_output(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == table(spark, DOCUMENTS_SCHEMA, []).dtypes
        outputs.append(rows(docs.select("doc_id", "text", "n_chars")))
    clean_ids = [doc_id for doc_id in range(300) if doc_id % 5]
    assert (
        [row[0] for row in outputs[0]]
        == [row[0] for row in outputs[1]]
        == [None, *sorted([*clean_ids, 4]), *range(300, 305)]
    )
    assert all(
        text is None or (FOOTER not in text and n_chars == len(text))
        for _, text, n_chars in outputs[1]
    )
    assert [row[0] for row in outputs[2]] == [*clean_ids, 300, 303]

    pieces = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row.doc_id for row in pieces if row.piece == 0) == [
        *clean_ids,
        300,
        303,
    ]
    assert all(
        len(row.ids) == 4 * row.length and row.offset + row.length <= 2048
        for row in pieces
    )


def test_failed_run_resumes_and_new_documents_invalidate_checkpoints(
    spark, tmp_path, monkeypatch
):
    source_dir = write_corpus(spark, tmp_path, [(1, "one text"), (2, "one text")], [])
    work_dir = str(tmp_path / "work")
    stages = {name: mock.Mock(wraps=stage) for name, stage in corpus_pipeline.STAGES}
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(stages.items()))

    def run_and_count_calls() -> tuple[list, list]:
        packed_ids = rows(
            corpus_pipeline.run_with_checkpoints(spark, source_dir, work_dir).select(
                "doc_id"
            )
        )
        return packed_ids, [stage.call_count for stage in stages.values()]

    stages["simhash_near_dedup"].side_effect = lambda _, docs, __: docs.filter(
        "raise_error('stopped') IS NULL"
    )
    with pytest.raises(Exception, match="stopped"):
        run_and_count_calls()
    stages["simhash_near_dedup"].side_effect = None
    assert run_and_count_calls() == run_and_count_calls() == ([(1,)], [1, 1, 2, 1])

    new_docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [(3, "another", None, "site", 7)])
    )
    new_docs.write.parquet(f"{source_dir}/documents.parquet", mode="append")
    assert run_and_count_calls() == ([(1,), (3,)], [2, 2, 3, 2])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_job_runs_from_cli(spark, tmp_path):
    main(
        [
            "training_sequences",
            "--source",
            get_data_dir("sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    sequences = spark.read.parquet(str(tmp_path / "out"))
    documents = spark.read.parquet(f"{get_data_dir('sf0.001')}/documents.parquet")
    assert rows(sequences.selectExpr("explode(doc_ids)").distinct()) == rows(
        documents.select("doc_id")
    )
