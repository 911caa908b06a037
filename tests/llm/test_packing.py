import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    prose,
    read_sample_records,
    table,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, get_data_dir, rows, make_isolated_session
from tillcast.llm import jobs
from tillcast.llm.packing import assemble_sequences, pack, plan_slots
from tillcast.llm.pieces import TaskTokenizer, tokenize_into_pieces
from tillcast.llm.tables import tokenizer_path

PIECES_SCHEMA = "doc_id long, piece int, length long"
# Whitespace, and characters that Unicode normalisation composes, decomposes, reorders or expands.
NORMALIZATION_FRAGMENTS = [
    *"   \n\xa0\u2000aaJÉß.,!İ'1\u0301\u0323\u030c\u0344\u0958\u1100\u1161\ufb2c",
    "<|endoftext|>",
]


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_validated_loads(slots: list[tuple[int, int, int]]) -> list[int]:
    """Assert that the ``(sequence_id, offset, length)`` slots are contiguous and return the sorted sequence lengths."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


def expected_pieces(
    records: list[tuple], tokenizer_file: str, max_length: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    pieces = []
    for doc_id, text in records:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(token_ids), max_length):
            piece = token_ids[start : start + max_length]
            pieces.append(
                (doc_id, start // max_length, start, len(piece), piece.tobytes())
            )
    return pieces


@given(st.lists(st.integers(1, 20), max_size=80))
def test_plan_matches_best_fit_decreasing(lengths):
    plan = plan_slots(Counter(lengths), 20)
    ranks = sorted(
        (run.length, run.first_rank + i) for run in plan for i in range(run.pieces)
    )
    assert ranks == sorted(
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    )
    slots = [
        (
            run.first_sequence + i // run.per_sequence,
            run.first_offset + i % run.per_sequence * run.length,
            run.length,
        )
        for run in plan
        for i in range(run.pieces)
    ]
    assert get_validated_loads(slots) == best_fit_loads(lengths, 20)


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(1)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(10**9) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 63,
        "x " * 64,
        "a \u0301b\u00a0 \u00a0 's",
        prose(random.Random(2), 5000),
    ]
    records = [(None, "nameless"), (0, None), *enumerate(texts)]
    result_df = tokenize_into_pieces(
        make_texts_df(spark, records), tokenizer_path(name), length=64
    )
    assert rows(result_df) == expected_pieces(records, name, 64)


@pytest.fixture(scope="module")
def tokenizers():
    tokenizer_json = Path(tokenizer_path(jobs.PACKING_TOKENIZER_FILE)).read_text(
        encoding="utf-8"
    )
    return TaskTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(NORMALIZATION_FRAGMENTS)
        | st.characters(exclude_categories=["Cs"])
    ).map("".join)
)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, text):
    task_tokenizer, reference_tokenizer = tokenizers
    (token_ids,) = task_tokenizer.encode(pa.array([text]))
    assert task_tokenizer.by_words
    assert (
        np.frombuffer(token_ids, "<u4").tolist()
        == reference_tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_packing_is_order_independent_with_skewed_lengths_nulls_and_duplicates(spark):
    rng = random.Random(3)
    records = [(i, 0, 30 if i % 2 else rng.randint(1, 100)) for i in range(400)] + [
        (1, 0, 30),
        (None, None, 100),
    ] * 2
    packed_df = pack(
        with_conflicting_columns(table(spark, PIECES_SCHEMA, records)),
        capacity=100,
        slices=5,
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        *CONFLICTING_COLUMNS,
        "sequence_id",
        "offset",
    ]
    result = rows(packed_df.drop(*CONFLICTING_COLUMNS))
    assert Counter(row[:3] for row in result) == Counter(records)
    assert get_validated_loads(
        [(*row[3:], row[2]) for row in result]
    ) == best_fit_loads([row[2] for row in records], 100)
    assert (
        rows(
            pack(
                table(
                    make_isolated_session(spark, LARGE_DATA_CONF),
                    PIECES_SCHEMA,
                    records[::-1],
                ),
                100,
                slices=5,
            )
        )
        == result
    )


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="length of 1 to 2048"):
        pack(table(spark, PIECES_SCHEMA, [(1, 0, length)]))


def test_sequences_split_back_into_original_pieces(spark):
    records = [(i, prose(random.Random(i), i)) for i in range(40)]
    packed_df = pack(
        tokenize_into_pieces(
            make_texts_df(spark, records),
            tokenizer_path(jobs.PACKING_TOKENIZER_FILE),
            64,
        ),
        64,
    )
    actual = []
    for sequence in assemble_sequences(packed_df).collect():
        pieces = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        actual += [
            (doc_id, piece.tobytes()) for doc_id, piece in zip(sequence.doc_ids, pieces)
        ]
    assert sorted(actual) == sorted(
        (row[0], row[-1])
        for row in expected_pieces(records, jobs.PACKING_TOKENIZER_FILE, 64)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack(
            tokenize_into_pieces(
                make_texts_df(spark, []), tokenizer_path(jobs.PACKING_TOKENIZER_FILE)
            )
        ).collect()
        == []
    )


def test_packing_job_preserves_all_tokens_with_near_optimal_sequence_count(spark):
    records = sorted(
        (row["doc_id"], row["text"]) for row in read_sample_records("documents")
    )
    expected = [
        (*row[:-1], zlib.crc32(row[-1]))
        for row in expected_pieces(records, jobs.PACKING_TOKENIZER_FILE, 2048)
    ]
    result = rows(jobs.packing_layout(spark, get_data_dir("sf0.01")))
    assert [row[:5] for row in result] == expected
    loads = get_validated_loads([(*row[5:], row[3]) for row in result])
    assert max(loads) <= 2048 and len(loads) <= 1.01 * math.ceil(sum(loads) / 2048)
