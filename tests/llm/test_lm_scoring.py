import math
import random
from collections import Counter, defaultdict
from collections.abc import Container

import pytest
import regex

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    roc_auc,
    prose,
    read_sample_records,
    make_texts_df,
)
from tests.support import LARGE_DATA_CONF, get_data_dir, make_isolated_session
from tillcast.llm import jobs
from tillcast.llm.lm_scoring import cross_entropy_difference


def reference_tokenize(text: str | None) -> list[str]:
    return regex.findall(
        r"[\p{L}\p{M}\p{N}]+", "".join(character.lower()[0] for character in text or "")
    )


def expected_scores(
    records: list[tuple], targets: list[str], order: int, members: Container[int] = ()
) -> dict:
    frequencies = Counter(word for text in targets for word in reference_tokenize(text))
    vocabulary = {word for word, count in frequencies.items() if count >= 2}

    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = (
            ["<>"] * (order - 1)
            + [word if word in vocabulary else "?" for word in reference_tokenize(text)]
            + ["<>"]
        )
        return [
            tuple(tokens[start : start + order])
            for start in range(len(tokens) - order + 1)
        ]

    def fit_model(texts: list[str], held_out_count: int):
        next_token_counts = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in extract_ngrams(text)):
            for start in range(order):
                next_token_counts[ngram[start:-1]][ngram[-1]] += 1
        totals = {
            context: counts.total() for context, counts in next_token_counts.items()
        }

        def loss(ngram: tuple) -> float:
            probability = 1 / (len(vocabulary) + 2)
            for context in (ngram[start:-1] for start in reversed(range(order))):
                if total := totals.get(context, 0) - held_out_count:
                    count = next_token_counts[context][ngram[-1]] - held_out_count
                    n_distinct = (
                        len(next_token_counts[context])
                        - (ngram[-1] in next_token_counts[context])
                        + (count > 0)
                    )
                    probability = (
                        max(count - 0.7, 0) + 0.7 * n_distinct * probability
                    ) / total
            return -math.log2(probability)

        return loss

    target_lm = fit_model(targets, 0)
    leave_one_out_lm = fit_model(targets, 1)
    background_lm = fit_model([text for _, text in records], 1)
    ngrams_by_doc = defaultdict(list)
    for doc_id, text in records:
        ngrams_by_doc[doc_id] += extract_ngrams(text)
    scores = {}
    for doc_id, ngrams in ngrams_by_doc.items():
        models = leave_one_out_lm if doc_id in members else target_lm, background_lm
        target_loss, background_loss = (
            sum(map(loss, ngrams)) / len(ngrams) for loss in models
        )
        scores[doc_id] = pytest.approx(
            (len(ngrams), target_loss, background_loss, target_loss - background_loss),
            abs=1e-9,
        )
    return scores


def collect_by_id(df) -> dict:
    return {row[0]: tuple(row[1:]) for row in df.collect()}


@pytest.mark.parametrize("order, frequent_share", [(1, 1e-7), (2, 1e-3), (3, 1.0)])
def test_scores_match_brute_force_for_any_broadcast_threshold(
    spark, order, frequent_share
):
    rng = random.Random(1)
    session = make_isolated_session(spark, LARGE_DATA_CONF)
    targets = [
        *[prose(rng, 80) for _ in range(20)],
        *EDGE_CASE_TEXTS[:-1],
        *EDGE_CASE_TEXTS[:-1],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 20_000),
        *[prose(rng, 50, rng.choice("wx")) for _ in range(30)],
    ]
    records = [*enumerate(texts), (3, texts[3]), (None, "w1 w2")]
    docs = make_texts_df(session, records)
    target_docs = make_texts_df(session, list(enumerate(targets)))
    result = cross_entropy_difference(
        docs, target_docs, order=order, frequent_share=frequent_share
    )
    assert collect_by_id(result) == expected_scores(records, targets, order)


def test_vocabulary_includes_rare_and_long_words_from_large_target(spark):
    rare_text = f"seldom {'long' * 20}"
    targets = ["a b c " * 100_000, rare_text, rare_text, "once"]
    records = [(1, rare_text), (2, "never once"), (3, "a seldom b")]
    result = cross_entropy_difference(
        make_texts_df(spark, records), make_texts_df(spark, list(enumerate(targets)))
    )
    assert collect_by_id(result) == expected_scores(records, targets, 2)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_brute_force_when_vocabulary_exceeds_broadcast_limit(spark, order):
    rng = random.Random(3)
    session = make_isolated_session(spark, LARGE_DATA_CONF)
    targets = [prose(rng, 80) for _ in range(20)]
    records = list(
        enumerate(
            [
                *targets,
                *EDGE_CASE_TEXTS,
                *[prose(rng, 50, rng.choice("wx")) for _ in range(30)],
            ]
        )
    )
    docs = make_texts_df(session, records)
    target_docs = make_texts_df(session, records[:20])
    result = cross_entropy_difference(
        docs,
        target_docs,
        target_docs,
        order=order,
        frequent_share=1e-3,
        broadcast_words=5,
    )
    assert collect_by_id(result) == expected_scores(
        records, targets, order, members=range(20)
    )


def test_job_matches_brute_force(spark):
    records = [
        (row["doc_id"], row["text"])
        for row in read_sample_records("documents", "sf0.001")
    ]
    target_ids = {
        row["doc_id"]
        for row in read_sample_records("labels", "sf0.001")
        if row["quality"] == 1
    }
    expected = expected_scores(
        records,
        [text for doc_id, text in records if doc_id in target_ids],
        order=2,
        members=target_ids,
    )
    assert collect_by_id(jobs.lm_scores(spark, get_data_dir("sf0.001"))) == expected


def test_unseen_in_domain_texts_score_lowest(spark):
    rng = random.Random(2)

    def make_text(stem: str) -> str:
        return f"{prose(rng, 60)} {prose(rng, 30, stem)}"

    docs = make_texts_df(
        spark,
        [
            (doc_id, make_text("law" if doc_id < 30 else "sport"))
            for doc_id in range(120)
        ],
    )
    scores = collect_by_id(
        cross_entropy_difference(
            docs, make_texts_df(spark, [(i, make_text("law")) for i in range(60)])
        )
    )
    assert (
        roc_auc(
            [scores[i][-1] for i in range(30, 120)], [scores[i][-1] for i in range(30)]
        )
        > 0.95
    )


def test_handles_empty_inputs(spark):
    empty_df = make_texts_df(spark, [])
    records = [(1, "a b"), (2, None)]
    assert cross_entropy_difference(empty_df, empty_df).collect() == []
    assert collect_by_id(
        cross_entropy_difference(make_texts_df(spark, records), empty_df)
    ) == expected_scores(records, [], 2)
