"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillcast.llm.arrays import (
    get_bytes_and_offsets,
    map_distinct,
    ranges,
    split_words,
    chunk_text_batches,
    text_chunk_slices,
)

SEQUENCE_LENGTH = 2048

# Token ids are stored as little-endian uint32, so a data loader can memory-map them without parsing.
ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 128

# A plain word consists of Latin-1 letters, optionally followed by these punctuation marks.
_LETTERS = "".join(
    letter for letter in map(chr, [*range(128), *range(192, 256)]) if letter.isalpha()
)
_MARKS = ".,;:!?"
_PROBE_TEXT = f"The year's\n2,048  CAFÉS,\t(again)\r\nend.\v\f{_LETTERS}{_MARKS} x"


class TaskTokenizer:
    """Encodes texts as packed binary token ids.

    If a probe text confirms that the tokenizer is a lowercasing BPE that drops whitespace, each distinct word is
    encoded only once, and plain words bypass the normalizer and the pre-tokenizer regex. Any other tokenizer falls
    back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._full = Tokenizer.from_str(tokenizer_json)
        self._full.no_truncation()
        self._full.no_padding()
        self._bare = Tokenizer(self._full.model)
        self._bare.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.by_words = next(self._from_words(pa.array([_PROBE_TEXT]))) == self._whole(
            _PROBE_TEXT
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        return (
            self._from_words(texts)
            if self.by_words
            else (self._whole(text.as_py() or "") for text in texts)
        )

    def _whole(self, text: str) -> bytes:
        return np.array(
            self._full.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()

    def _from_words(self, texts: pa.Array) -> Iterator[bytes]:
        """Encode each distinct word once across all texts, expanding one chunk at a time to limit memory use."""
        word_chunks = (split_words(texts[span]) for span in text_chunk_slices(texts))
        dict_chunks = [
            (words.dictionary_encode(), bounds) for words, bounds in word_chunks
        ]
        ids = map_distinct(
            self._word_ids,
            pa.concat_arrays([dict_array.dictionary for dict_array, _ in dict_chunks]),
        )
        for dict_array, bounds in dict_chunks:
            data, offsets = get_bytes_and_offsets(ids.take(dict_array.indices))
            yield from (
                data[start:stop] for start, stop in pairwise(offsets[bounds].tolist())
            )
            ids = ids[len(dict_array.dictionary) :]

    def _word_ids(self, words: pa.Array) -> pa.Array:
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        is_plain = pc.equal(pc.ascii_rtrim(suffixes, _MARKS), "")
        stems = pc.if_else(is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _MARKS)), "")
        stem_ids = map_distinct(partial(_encode_packed_ids, self._bare), stems)
        remainder_ids = map_distinct(
            partial(_encode_packed_ids, self._full),
            pc.if_else(is_plain, suffixes, words),
        )
        return pc.binary_join_element_wise(stem_ids, remainder_ids, b"")


def _encode_packed_ids(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    ids, token_counts = [np.empty(0, ID_TYPE)], [[0]]
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = (
            words[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, ID_TYPE))
        token_counts.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    offsets = (ID_TYPE.itemsize * np.cumsum(np.concatenate(token_counts))).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(ids))]
    return pa.Array.from_buffers(pa.binary(), len(words), buffers)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    chunk_bytes: int = 20 << 20,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into pieces if it exceeds ``length``.

    Returns ``(doc_id, piece, start, length, ids)``. ``tokenizer_path`` is a JSON file for the tokenizers library and
    is only read on the driver. Pieces are numbered from 0, all but a document's last have ``length`` tokens, and
    ``start`` is the token offset in the document. ``ids`` is binary, encoded as ``ID_TYPE``. A null or empty text
    yields only ``end_id``. Duplicates and rows with a null id are kept, and other columns are ignored.

    Each task encodes the distinct words of about ``chunk_bytes`` of text at a time. Larger chunks are faster but use
    more memory; the result is the same.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    eos_bytes = np.array(end_id, ID_TYPE).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = TaskTokenizer(tokenizer_json)
        for batch in chunk_text_batches(batches, chunk_bytes):
            encoded = (ids + eos_bytes for ids in tokenizer.encode(batch["text"]))
            for chunk in chunk_text_batches([batch]):
                yield _split_into_pieces(
                    chunk["doc_id"], list(islice(encoded, len(chunk))), length
                )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: list[bytes], length: int
) -> pa.RecordBatch:
    itemsize = ID_TYPE.itemsize
    token_counts = np.array([len(ids) // itemsize for ids in encoded])
    piece_idx, row_idx = ranges(np.zeros_like(token_counts), -(-token_counts // length))
    starts = piece_idx * length
    stops = np.minimum((piece_idx + 1) * length, token_counts[row_idx])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": stops - starts,
            "ids": [
                encoded[i][itemsize * start : itemsize * stop]
                for i, start, stop in zip(row_idx, starts, stops)
            ],
        }
    )
