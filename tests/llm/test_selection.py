from unittest import mock

import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, table, make_texts_df
from tests.support import rows
from tillcast.llm.selection import filter_by_doc_ids
from tillcast.operators.joins import KeyFilter


@pytest.mark.parametrize("max_words", [KeyFilter.MAX_WORDS, 100])
def test_returns_one_row_per_requested_id_even_with_saturated_bloom_filter(
    spark, max_words
):
    docs = make_texts_df(
        spark, [(doc_id, f"text {doc_id}") for doc_id in [None, 3, 4, *range(5000)]]
    )
    requested_ids = table(
        spark, "doc_id int", [(doc_id,) for doc_id in [None, 0, *range(0, 6000, 3)]]
    )
    with mock.patch.object(KeyFilter, "MAX_WORDS", max_words):
        assert rows(filter_by_doc_ids(docs, requested_ids)) == [
            (doc_id, f"text {doc_id}", *CONFLICTING_COLUMNS)
            for doc_id in range(0, 5000, 3)
        ]
