"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Each fingerprint is split into segments. Two fingerprints within the maximum Hamming distance are within a much smaller
radius on at least one segment, so probing the small Hamming ball around each segment finds every matching pair.
Candidate pairs are then verified against the full distance.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    posexplode,
    shiftright,
)

from tillcast.llm.arrays import (
    ranges,
    shingle_hashes,
    chunk_slices,
    split_words,
    chunk_text_batches,
)
from tillcast.llm.components import connected_components, build_spanning_forest
from tillcast.llm.selection import filter_by_doc_ids
from tillcast.operators.joins import join_lookup
from tillcast.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_PAIR_BATCH_SIZE = 1 << 19
# Approximate number of pairs that can be verified in the time it takes to shuffle one lookup.
_PAIRS_PER_LOOKUP = 50


class Segment(NamedTuple):
    """A range of ``bits`` fingerprint bits starting at ``shift``, searched within Hamming distance ``radius``."""

    shift: int
    bits: int
    radius: int

    def ball(self) -> list[int]:
        """Return every mask with at most ``radius`` bits set."""
        flips = (
            flipped
            for count in range(self.radius + 1)
            for flipped in combinations(range(self.bits), count)
        )
        return [sum(1 << bit for bit in flipped) for flipped in flips]

    def cost(self, num_fingerprints: int) -> float:
        lookups = min(num_fingerprints, 2**self.bits)
        pairs = num_fingerprints**2 / 2**self.bits
        return sum(math.comb(self.bits, n) for n in range(self.radius + 1)) * (
            lookups + pairs / _PAIRS_PER_LOOKUP
        )


def split_into_segments(count: int, max_distance: int) -> list[Segment]:
    """Split the 64 fingerprint bits into segments whose radii sum to ``max_distance - count + 1``.

    A pair that exceeds every radius also exceeds ``max_distance``. Segments with a negative radius are omitted.
    """
    radius, remainder = divmod(max_distance, count)
    bit_ranges = pairwise(64 * i // count for i in range(count + 1))
    segments = [
        Segment(low, high - low, radius - (i > remainder))
        for i, (low, high) in enumerate(bit_ranges)
    ]
    return [segment for segment in segments if segment.radius >= 0]


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``(doc_id, fingerprint)``, setting each bit that is set in over half of the text's word shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text that is null or has no words yields 0.
    """

    def compute_simhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            hashes, bounds = shingle_hashes(
                *split_words(pc.ascii_lower(batch["text"])), shingle_words
            )
            nonempty_rows = np.flatnonzero(np.diff(bounds))
            starts = bounds[nonempty_rows]
            counts = np.diff(bounds)[nonempty_rows]
            fingerprints = np.zeros(len(batch), np.uint64)
            for bit in np.arange(64, dtype=np.uint64):
                set_counts = np.add.reduceat((hashes >> bit) & np.uint64(1), starts)
                fingerprints[nonempty_rows] |= (2 * set_counts > counts).astype(
                    np.uint64
                ) << bit
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints.view(np.int64)}
            )

    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        compute_simhash, "doc_id long, fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. Texts without words are matched like any others. Duplicate rows are kept.
    Rows with a null id are matched but never supply a ``component_id``. Other columns are ignored.
    """
    hashed = materialize(compute_fingerprints(docs, shingle_words))
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(find_spanning_edges(fingerprints, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = join_lookup(fingerprints, roots, "fingerprint").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components = join_lookup(
        with_roots, component_ids, "root", spread_by="fingerprint"
    ).select("fingerprint", "component_id")
    return join_lookup(hashed, components, "fingerprint", spread_by="doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. Rows with a null id are dropped."""
    return filter_by_doc_ids(
        docs,
        find_near_duplicates(docs, shingle_words, max_distance).filter(
            "doc_id = component_id"
        ),
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_count: int | None = None,
    block_size: int = 512,
) -> DataFrame:
    """Return edges ``(a, b)`` that give the same connected components as all pairs within ``max_distance``.

    The ``fingerprint`` values must be distinct. ``segment_count`` only affects performance and defaults to the cheapest
    option for the table size. Each bucket is shuffled in blocks of about ``block_size`` fingerprints, so a skewed
    bucket is spread across tasks. Each task emits a spanning forest of its verified edges, never all pairs in a group.
    """
    if not 0 <= max_distance < 64 or not 2 <= (segment_count or 2) <= 64:
        raise ValueError("expected a distance of 0 to 63 bits and 2 to 64 segments")
    num_fingerprints = fingerprints.count()
    segment_counts = (
        [segment_count] if segment_count else range(2, max(max_distance, 2) + 1)
    )
    layouts = [split_into_segments(count, max_distance) for count in segment_counts]
    segments = min(
        layouts,
        key=lambda layout: sum(segment.cost(num_fingerprints) for segment in layout),
    )

    segment_values = [
        shiftright("fingerprint", seg.shift).bitwiseAND(2**seg.bits - 1)
        for seg in segments
    ]
    entries = fingerprints.select(
        "fingerprint", posexplode(array(*segment_values)).alias("segment", "value")
    )
    bucket_keys = ["segment", "value"]
    block_counts = entries.groupBy(*bucket_keys).agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    skewed_buckets = materialize(block_counts.filter("blocks > 1"))
    index = materialize(
        join_lookup(entries, skewed_buckets, bucket_keys, spread_by="fingerprint")
        .groupBy(
            *bucket_keys,
            expr("pmod(xxhash64(fingerprint), coalesce(blocks, 1))").alias("block"),
        )
        .agg(collect_list("fingerprint").alias("members"))
    )

    probe_masks = array(
        *[
            expr(f"array({', '.join(f'{mask}L' for mask in seg.ball())})")
            for seg in segments
        ]
    )
    # Edges are symmetric, so in each pair of buckets only the higher one probes the other.
    probes = (
        index.withColumn("flips", explode(probe_masks[col("segment")]))
        .filter("(value ^ flips) <= value")
        .selectExpr("segment", "value ^ flips AS value", "members AS askers")
    )
    replicated_probes = join_lookup(
        probes, skewed_buckets, bucket_keys, spread_by="askers"
    ).selectExpr(
        *bucket_keys,
        "askers",
        "explode(sequence(0L, coalesce(blocks, 1) - 1)) AS block",
    )
    # Pairs of single-fingerprint blocks, the common case in a sparse index, are verified in the join itself.
    may_match = f"size(askers) + size(members) > 2 OR bit_count(askers[0] ^ members[0]) BETWEEN 1 AND {max_distance}"
    candidates = (
        replicated_probes.join(index, [*bucket_keys, "block"])
        .filter(may_match)
        .select("askers", "members")
    )
    return candidates.mapInArrow(
        partial(_verify_candidates, max_distance), "a long, b long"
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queries = batch["askers"].values.to_numpy()
        members = batch["members"].values.to_numpy()
        query_bounds = batch["askers"].offsets.to_numpy()
        member_bounds = batch["members"].offsets.to_numpy()
        forest = np.empty((2, 0), np.int64)
        for span in chunk_slices(
            np.diff(query_bounds).astype(np.int64) * np.diff(member_bounds),
            _PAIR_BATCH_SIZE,
        ):
            query_idx, row_idx = ranges(query_bounds[:-1][span], query_bounds[1:][span])
            member_idx, pair_query_idx = ranges(
                member_bounds[:-1][span][row_idx], member_bounds[1:][span][row_idx]
            )
            pairs = np.stack([queries[query_idx][pair_query_idx], members[member_idx]])
            distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
            forest = build_spanning_forest(
                np.hstack(
                    [forest, pairs[:, (distances > 0) & (distances <= max_distance)]]
                )
            )
        yield pa.record_batch({"a": forest[0], "b": forest[1]})
