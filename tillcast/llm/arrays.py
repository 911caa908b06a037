"""NumPy and Arrow helpers for the work inside a task."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Words take many times the memory of their text, so a batch is worked through in chunks of about this size.
CHUNK_BYTES = 2 << 20


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose ``sizes``, leaving aside the first row of each run, add up to less than ``limit``."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *cuts.tolist(), len(sizes)])
        if stop > start
    )


def ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all ranges ``[start, stop)`` in one array, and for each number the range that it comes from."""
    sizes = stops - starts
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owners)) + (stops - np.cumsum(sizes))[owners], owners


def release_freed_memory() -> None:
    """Hand freed pages back to the system. A worker is reused, and would keep them beside the executor's heap.

    Arrow has an allocator of its own. NumPy and the tokenizers use that of the C library, which only glibc can trim.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(ctypes.c_size_t(0))


def text_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that are small by their column ``text``. No text is cut."""
    for batch in batches:
        for span in text_chunk_slices(batch["text"], chunk_bytes):
            yield batch[span]
        release_freed_memory()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs between ASCII white space of all texts, and bounds: text ``i`` has ``bounds[i]:bounds[i + 1]``."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = lists.flatten()
    present = pc.binary_length(words).to_numpy() > 0
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return words.filter(present), bounds - np.searchsorted(
        np.flatnonzero(~present), bounds
    )


def split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like ``split_words``, for lower-cased runs of letters, marks and digits."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """For each word, the number of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def map_distinct(
    function: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    """The result of an element-wise ``function``, which sees each distinct value only once."""
    coded = values.dictionary_encode()
    release_freed_memory()
    return function(coded.dictionary).take(coded.indices)


def get_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes behind a string or binary array, and the offsets of its values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    return (
        data.to_pybytes(),
        np.frombuffer(offsets, np.int64)[
            values.offset : values.offset + len(values) + 1
        ],
    )


def shingle_hashes(
    words: pa.Array, bounds: np.ndarray, length: int, seed: int = 42
) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every ``length`` consecutive words joined by spaces, with the bounds of each text's hashes.

    A text of fewer words is a single shingle, and a text without words has none.
    """
    nothing = pa.scalar("", words.type)
    space = pa.scalar(" ", words.type)
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(words, nothing, space)
    )
    word_counts = np.diff(bounds)
    counts = np.maximum(word_counts - length + 1, word_counts > 0)
    first, text = ranges(bounds[:-1], bounds[:-1] + counts)
    starts = offsets[first]
    stops = offsets[np.minimum(first + length, bounds[text + 1])] - 1
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(data[start:stop], seed)
        for start, stop in zip(memoryview(starts), memoryview(stops))
    )
    return np.fromiter(hashes, np.uint64, len(starts)), np.append(0, np.cumsum(counts))
