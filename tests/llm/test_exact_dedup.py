import pytest

from tests.llm.corpus import query_documents, make_texts_df
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_table,
    get_data_dir,
    rows,
    make_isolated_session,
)
from tillcast.llm import jobs
from tillcast.llm.exact_dedup import find_exact_duplicates
from tillcast.llm.statements import EXACT_GROUPS_SQL


def test_job_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert_same_table(
        jobs.exact_groups(spark, data_dir).toArrow(),
        query_documents(data_dir, EXACT_GROUPS_SQL),
    )


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_groups_identical_texts_ignoring_ascii_whitespace(spark, settings):
    long_text = "x" * 300_000
    cases = [
        ((None, "a b c"), (2, 4, False)),
        ((1, "abc"), (2, 4, False)),
        ((2, "a\tb\nc"), (2, 4, True)),
        ((3, "\vabc\f"), (2, 4, False)),
        ((4, "ABC"), (4, 1, True)),
        ((5, "a\u00a0bc"), (5, 1, True)),
        ((6, None), (8, 3, False)),
        ((7, ""), (8, 3, False)),
        ((8, " \r"), (8, 3, True)),
        ((9, f"{long_text}a"), (9, 1, True)),
        ((10, f"{long_text}b"), (10, 2, True)),
        ((11, f"{long_text}b"), (10, 2, False)),
        ((12, "a repeated row"), (12, 1, True)),
        *[
            ((i, "a hot group of copies"), (100, 100, i == 100))
            for i in range(100, 200)
        ],
    ]
    docs = make_texts_df(
        make_isolated_session(spark, settings),
        [*[row for row, _ in cases], (12, "a repeated row")],
    )
    result = find_exact_duplicates(docs, keep=["count"])
    assert rows(result) == [(row[0], *expected, "count") for row, expected in cases]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_texts_df(spark, [])).collect() == []
