import math
import random
import zlib
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    INSULTS,
    EDGE_CASE_TEXTS,
    roc_auc,
    insulting,
    prose,
    read_sample_records,
    table,
    make_texts_df,
)
from tests.support import get_data_dir, rows
from tillcast.llm import jobs
from tillcast.llm.block_max import BlockMaxIndex
from tillcast.llm.toxicity import ToxicityModel, platt_scaling

LABELS_SCHEMA = "doc_id long, toxic int"


def build_block_max_index(dense: np.ndarray, block_rows: int) -> BlockMaxIndex:
    return BlockMaxIndex(
        *np.nonzero(dense), dense[dense > 0], dense.shape[1], block_rows
    )


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_index_returns_exact_top_k_with_ties(block_rows):
    rng = np.random.default_rng(1)
    dense = rng.integers(1, 4, (600, 30)) * (rng.random((600, 30)) < 0.1) / 4
    index = build_block_max_index(dense, block_rows)
    for query in dense[:100]:
        scores = dense @ query
        expected = [
            row for row in np.argsort(-scores, kind="stable")[:10] if scores[row] > 0
        ]
        top_rows, top_scores = index.top(np.flatnonzero(query), query[query > 0], 10)
        assert (
            top_rows.tolist() == expected
            and top_scores.tolist() == scores[expected].tolist()
        )


def test_index_skips_blocks_below_top_k_threshold():
    index = build_block_max_index(np.linspace(0.1, 1, 6400)[:, None], block_rows=64)
    with mock.patch.object(index, "_score", wraps=index._score) as score_spy:
        assert index.top(np.array([0]), np.array([1.0]), 3)[0].tolist() == [
            6399,
            6398,
            6397,
        ]
    assert sum(len(call.args[0]) for call in score_spy.call_args_list) <= 4


def test_platt_scaling_recovers_a_sigmoid():
    rng = np.random.default_rng(2)
    votes = rng.random(50_000)
    is_toxic = rng.random(50_000) < 1 / (1 + np.exp(3 - 8 * votes))
    assert platt_scaling(votes, is_toxic) == pytest.approx((8, -3), abs=0.15)


@pytest.fixture(scope="module")
def corpus():
    """Return document and label records. Every fifth generated document is toxic, and the first 300 are labelled."""
    rng = random.Random(3)
    texts = [
        (insulting if doc_id % 5 == 0 else prose)(rng, rng.randint(20, 200))
        for doc_id in range(400)
    ]
    texts += [insulting(rng, 20_000), *EDGE_CASE_TEXTS]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    return [*enumerate(texts), (5, texts[5]), (None, texts[1])], [
        *labels,
        (0, 0),
        (301, None),
        (None, 1),
        (999, 1),
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return ToxicityModel.fit(
        make_texts_df(spark, corpus[0]), table(spark, LABELS_SCHEMA, corpus[1])
    )


def test_evidence_and_scores_match_brute_force(spark, corpus, model):
    records = corpus[0]
    terms = model.space.terms.to_pylist()
    assert set(INSULTS) <= set(terms)
    term_counts = [Counter((text or "").split()) for _, text in records]
    idf = {
        term: 1
        + math.log(
            (1 + len(term_counts)) / (1 + sum(term in counts for counts in term_counts))
        )
        for term in terms
    }

    def compute_tfidf(counts: Counter) -> np.ndarray:
        weights = [
            (1 + math.log(counts[term])) * idf[term] if term in counts else 0
            for term in terms
        ]
        return np.array(weights) / math.hypot(
            *weights, 1 + math.log(max(counts.total(), 1))
        )

    vectors = {
        doc_id: compute_tfidf(counts)
        for (doc_id, _), counts in zip(records, term_counts)
    }
    result = model.score(make_texts_df(spark, records)).collect()
    assert len(result) == len(records)
    for doc_id, score, evidence in result:
        cosines = [vectors[doc_id] @ vectors[example_id] for example_id in range(300)]
        top_cosines = [
            cosine for cosine in sorted(cosines, reverse=True)[:10] if cosine > 0
        ]
        assert [neighbour.similarity for neighbour in evidence] == pytest.approx(
            top_cosines
        )
        assert [cosines[neighbour.doc_id] for neighbour in evidence] == pytest.approx(
            top_cosines
        )
        assert all(
            neighbour.toxic == (neighbour.doc_id % 5 == 0) for neighbour in evidence
        )
        vote = sum(
            neighbour.similarity**2 for neighbour in evidence if neighbour.toxic
        ) / (1 + sum(c**2 for c in top_cosines))
        assert score == pytest.approx(
            1 / (1 + math.exp(-model.slope * vote - model.intercept))
        )


def test_keep_clean_drops_only_toxic_rows(spark, corpus, model):
    clean_df = model.keep_clean(make_texts_df(spark, corpus[0]))
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    expected_ids = [
        doc_id
        for doc_id in range(401 + len(EDGE_CASE_TEXTS))
        if doc_id % 5 or doc_id > 400
    ]
    assert rows(clean_df.select("doc_id")) == [
        (None,),
        *[(doc_id,) for doc_id in expected_ids],
    ]


def test_duplicate_toxic_texts_do_not_add_benign_terms_to_vocabulary(spark, corpus):
    duplicates = [
        (doc_id, "the harmless teapot belongs to that dolt and dunce")
        for doc_id in range(1000, 1100)
    ]
    labels = table(
        spark, LABELS_SCHEMA, [*corpus[1], *[(doc_id, 1) for doc_id, _ in duplicates]]
    )
    model = ToxicityModel.fit(
        make_texts_df(spark, corpus[0] + duplicates), labels, max_examples=250
    )
    assert (
        "dolt" in model.space.terms.to_pylist()
        and "teapot" not in model.space.terms.to_pylist()
    )
    assert np.count_nonzero(model.example_ids >= 1000) == 1


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 0), (2, 0)], 0.25), ([(1, 1), (2, 1)], 0.75)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs = make_texts_df(spark, [(1, "some words"), (2, None)])
    result_df = ToxicityModel.fit(docs, table(spark, LABELS_SCHEMA, labels)).score(docs)
    assert rows(result_df) == [
        (1, pytest.approx(score), []),
        (2, pytest.approx(score), []),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_texts_df(spark, [])
    assert (
        ToxicityModel.fit(empty_df, table(spark, LABELS_SCHEMA, [(1, 1)]))
        .score(empty_df)
        .collect()
        == []
    )


def test_toxicity_job_is_accurate_and_calibrated_on_held_out_labels(spark):
    result = jobs.toxicity_scores(spark, get_data_dir("sf0.1")).collect()
    held_out_ids = {row.doc_id for row in result if row.held_out}
    assert held_out_ids == {
        row.doc_id for row in result if zlib.crc32(str(row.doc_id).encode()) % 3 == 1
    }
    assert not held_out_ids & {
        neighbour.doc_id for row in result for neighbour in row.evidence
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in result
    )
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_records("labels", "sf0.1")
    }
    toxic_rows, clean_rows = (
        [row for row in result if row.held_out and labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert (
        roc_auc([row.score for row in toxic_rows], [row.score for row in clean_rows])
        > 0.95
    )
    assert (
        np.mean([row.predicted for row in toxic_rows]) > 0.8
        and np.mean([row.predicted for row in clean_rows]) < 0.005
    )
    assert sum(row.score for row in toxic_rows + clean_rows) == pytest.approx(
        len(toxic_rows), rel=0.1
    )
