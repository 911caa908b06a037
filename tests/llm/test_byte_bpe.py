import random
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_records, table, make_texts_df
from tests.support import get_data_dir, get_physical_plan, rows
from tillcast.llm import jobs
from tillcast.llm.byte_bpe import TreeCodec, Vocabulary, decode, encode
from tillcast.llm.tables import tokenizer_path

FRAGMENTS = [
    "'s",
    "'ll",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "the",
    "ing",
    "a",
    "aa",
    "0",
    "00",
    "=",
    "é",
    "😀",
    "漢",
]


def make_tiktoken_encoder(vocabulary: Vocabulary):
    encoding_kwargs = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **encoding_kwargs).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(tokenizer_path(jobs.BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoder(vocabulary)


@pytest.fixture(scope="module", params=[1, 3, 16])
def codec(request, vocabulary):
    return TreeCodec(vocabulary, leaf_size=request.param)


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(exclude_categories=["Cs", "Cn"])
    ).map("".join)
)
def test_codec_matches_tiktoken_and_round_trips_for_any_leaf_size(
    codec, expected_ids, text
):
    (ids,) = codec.encode([text])
    assert ids.tolist() == expected_ids(text)
    assert codec.decode(ids) == text.encode()


@pytest.mark.parametrize("unit", ["a", "ab", "=", "0", " ", "😀"])
def test_cascading_boundary_merges_match_tiktoken(vocabulary, expected_ids, unit):
    assert TreeCodec(vocabulary).encode([unit * 10_003])[0].tolist() == expected_ids(
        unit * 10_003
    )


def test_very_long_word_matches_tiktoken(vocabulary, expected_ids):
    word = "".join(random.Random(1).choices("etaoinshr", k=50_000))
    assert TreeCodec(vocabulary).encode([word])[0].tolist() == expected_ids(word)


def test_edge_case_rows_round_trip_without_shuffle(spark, vocabulary, expected_ids):
    records = [(None, "nameless"), (0, None), *enumerate(EDGE_CASE_TEXTS)]
    result = decode(encode(make_texts_df(spark, records), vocabulary), vocabulary)
    assert rows(result) == [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in records
    ]
    assert "Exchange" not in get_physical_plan(result)


def test_unknown_ids_decode_to_null(spark, vocabulary):
    records = list(enumerate([None, [None], [64, -1], [50_256], [10**9], [], [64]]))
    result = decode(table(spark, "doc_id long, ids array<int>", records), vocabulary)
    assert [decoded for _, decoded in rows(result.drop("ids"))] == [None] * 5 + [
        b"",
        b"a",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode(encode(make_texts_df(spark, []), vocabulary), vocabulary).collect() == []
    )


def test_job_digests_match_tiktoken(spark, expected_ids, tmp_path):
    def make_expected_row(doc_id: int, text: str) -> tuple:
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = sorted(
        make_expected_row(row["doc_id"], row["text"])
        for row in read_sample_records("documents")
    )
    assert rows(jobs.bpe_round_trip(spark, get_data_dir("sf0.01"))) == expected

    make_texts_df(spark, list(enumerate(EDGE_CASE_TEXTS))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        make_expected_row(doc_id, text or "")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert rows(jobs.bpe_round_trip(spark, str(tmp_path))) == expected
