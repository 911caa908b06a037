import random

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, make_texts_df
from tests.support import rows
from tillcast.llm.jobs import PACKING_TOKENIZER_FILE
from tillcast.llm.pieces import tokenize_into_pieces
from tillcast.llm.tables import tokenizer_path


def test_chunk_size_does_not_change_pieces(spark):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, *[prose(rng, rng.randrange(1, 900)) for _ in range(30)]]
    docs = make_texts_df(spark, list(enumerate(texts))).coalesce(1)
    path = tokenizer_path(PACKING_TOKENIZER_FILE)
    assert rows(tokenize_into_pieces(docs, path, chunk_bytes=500)) == rows(
        tokenize_into_pieces(docs, path)
    )
