"""Byte-level BPE as a tree reduction.

Encodings form a monoid: the encoding of a concatenation can be computed from the encodings of its two parts. A text is
therefore split in half recursively, the leaves are encoded, and adjacent results are merged bottom-up.

The merge relies on one property (Berglund and van der Merwe, 2023): a token sequence is a valid encoding if and only if
every adjacent pair is. Only the pair at the boundary can be invalid, so a window around it is re-encoded. If the
window's outermost tokens are unchanged, every adjacent pair is part of some valid encoding and the remaining tokens are
unaffected. Otherwise the window is doubled.
"""

import base64
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tillcast.llm.arrays import get_bytes_and_offsets, map_distinct, chunk_text_batches
from tillcast.llm.merging import BatchMerger, merge_bytes

# GPT-2 pre-tokenization pattern, which splits a text into pieces that are encoded independently.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LEAF_SIZE = 1024
# Larger chunks deduplicate better, since a smaller fraction of their pieces is distinct.
_CHUNK_BYTES = 8 << 20

# Pieces are delimited by a byte that never occurs in UTF-8. Its token never merges and is removed from the output.
_SEPARATOR_BYTE = b"\xff"
_SEPARATOR_ID = -1
_PACKED_SEPARATOR = np.int32(_SEPARATOR_ID).tobytes()


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and their merge ranks, which are also their ids. Each token's bytes must encode to that token."""

    ranks: Mapping[bytes, int]
    pattern: str = GPT2_PATTERN

    @classmethod
    def from_file(cls, path: str, pattern: str = GPT2_PATTERN) -> "Vocabulary":
        """Load a ``.tiktoken`` file with one Base64 token and its rank per line. Only the driver needs the file."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


class TreeCodec:
    """Per-task BPE encoder and decoder. Inputs are split recursively down to at most ``leaf_size`` bytes or ids."""

    def __init__(self, vocabulary: Vocabulary, leaf_size: int = LEAF_SIZE):
        self._pattern = regex.compile(vocabulary.pattern)
        self._ranks = vocabulary.ranks
        self._merger = BatchMerger(vocabulary.ranks)
        self._leaf_size = max(leaf_size, 1)
        self._tokens = np.full(max(vocabulary.ranks.values()) + 2, None, object)
        for token, rank in vocabulary.ranks.items():
            self._tokens[rank] = token
        self._is_id = np.not_equal(self._tokens, None)
        self._tokens[_SEPARATOR_ID] = _SEPARATOR_BYTE

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Return the token ids of each text. The leaves of all texts are encoded in a single batch."""
        separator = _SEPARATOR_BYTE.decode(errors="surrogateescape")
        pretokenized = (self._pattern.findall(text, concurrent=False) for text in texts)
        delimited = [
            separator.join(pieces).encode(errors="surrogateescape")
            for pieces in pretokenized
        ]
        leaves = self._encode_leaves(
            [leaf for data in delimited for leaf in self._halved(data)]
        )
        roots = (self._reduce(len(data), leaves) for data in delimited)
        return [ids[ids != _SEPARATOR_ID] for ids in roots]

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode ``ids`` to bytes. Return None if any id is not in the vocabulary."""
        return (
            self._decode(ids)
            if self._is_id[np.clip(ids, _SEPARATOR_ID, len(self._is_id) - 1)].all()
            else None
        )

    def _halved(self, data: bytes) -> list[bytes]:
        mid = len(data) // 2
        return (
            [data]
            if len(data) <= self._leaf_size
            else self._halved(data[:mid]) + self._halved(data[mid:])
        )

    def _reduce(self, size: int, leaves: Iterator[np.ndarray]) -> np.ndarray:
        """Merge the next ``leaves`` into the encoding of ``size`` bytes, using the same split points as ``_halved``."""
        if size <= self._leaf_size:
            return next(leaves)
        return self._join(
            self._reduce(size // 2, leaves), self._reduce(size - size // 2, leaves)
        )

    def _encode_leaves(self, leaves: list[bytes]) -> Iterator[np.ndarray]:
        pieces = pc.split_pattern(pa.array(leaves, pa.binary()), _SEPARATOR_BYTE)
        merged = pa.ListArray.from_arrays(
            pieces.offsets, map_distinct(self._merger, pieces.values)
        )
        data, offsets = get_bytes_and_offsets(pc.binary_join(merged, _PACKED_SEPARATOR))
        return (
            np.frombuffer(data[start:stop], np.int32)
            for start, stop in pairwise(offsets.tolist())
        )

    def _encode_window(self, data: bytes) -> np.ndarray:
        ids = [
            token
            for piece in data.split(_SEPARATOR_BYTE)
            for token in (*merge_bytes(piece, self._ranks), _SEPARATOR_ID)
        ]
        return np.array(ids[:-1], np.int32)

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        n_left = n_right = 1
        while True:
            window = np.concatenate([left[-n_left:], right[:n_right]])
            reencoded = self._encode_window(self._decode(window))
            left_stable = n_left >= len(left) or reencoded[0] == window[0]
            right_stable = n_right >= len(right) or reencoded[-1] == window[-1]
            if left_stable and right_stable:
                return np.concatenate([left[:-n_left], reencoded, right[n_right:]])
            n_left = n_left if left_stable else 2 * n_left
            n_right = n_right if right_stable else 2 * n_right

    def _decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self._leaf_size:
            return b"".join(self._tokens[ids].tolist())
        mid = len(ids) // 2
        return self._decode(ids[:mid]) + self._decode(ids[mid:])

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches, _CHUNK_BYTES):
            ids = self.encode(text or "" for text in batch["text"].to_pylist())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.list_(pa.int32()))}
            )

    def decode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (row.values for row in batch["ids"])
            decoded = [
                None if ids is None or ids.null_count else self.decode(ids.to_numpy())
                for ids in rows
            ]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))


_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` of each row into ``(doc_id, ids)`` without a shuffle.

    Rows with a duplicate or null ``doc_id`` are kept, and there are no special tokens. A null or empty text produces
    an empty array, and other columns are ignored.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts.mapInArrow(
        lambda batches: TreeCodec(vocabulary).encode_batches(batches), _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode to ``(doc_id, ids, decoded)``. ``decoded`` is null if ``ids`` is null or contains a null or unknown id."""
    ids = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(ids AS array<int>) AS ids"
    )
    return ids.mapInArrow(
        lambda batches: TreeCodec(vocabulary).decode_batches(batches), _DECODED_SCHEMA
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass through the Python worker."""

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(vocabulary)
        return codec.decode_batches(codec.encode_batches(batches))

    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        encode_and_decode, _DECODED_SCHEMA
    )
