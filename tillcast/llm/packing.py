"""Best-fit-decreasing packing of documents into training sequences (Ding et al., 2024), planned from a histogram.

Pieces of equal length are interchangeable, so planning only needs the count per length, and the plan size depends on
the sequence length rather than the corpus size. Each piece is assigned a slot by its rank among pieces of that length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.pieces import SEQUENCE_LENGTH
from tillcast.operators.joins import join_lookup
from tillcast.operators.ordering import with_global_running_totals
from tillcast.sources.scratch import materialize


class SlotRange(NamedTuple):
    """Assigns pieces of ``length``, starting at ``first_rank``, to consecutive sequences, ``per_sequence`` to each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _OpenSequences(NamedTuple):
    """A group of ``count`` consecutive sequences with the same remaining capacity, ``room``."""

    room: int
    first: int
    count: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Assign pieces, longest first, to the fullest sequence they fit in, handling equal lengths in bulk.

    The best fit for one piece is also the best fit for the next of that length, so it takes as many as it can hold.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length of 1 to {capacity}")
    # Start with one empty sequence per piece, so there are always enough.
    open_groups = [_OpenSequences(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, total in sorted(histogram.items(), reverse=True):
        placed = 0
        while placed < total:
            free, first_id, count = open_groups.pop(bisect_left(open_groups, (length,)))
            per_seq = min(free // length, total - placed)
            filled = min(count, (total - placed) // per_seq)
            plan.append(
                SlotRange(
                    length, placed, filled * per_seq, first_id, per_seq, capacity - free
                )
            )
            placed += filled * per_seq
            for group in _OpenSequences(
                free - per_seq * length, first_id, filled
            ), _OpenSequences(free, first_id + filled, count - filled):
                if group.room and group.count:
                    insort(open_groups, group)
    return plan


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, slices: int = 16_384
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``. Sequences are numbered from 0 and filled without gaps.

    Requires ``doc_id``, ``piece`` and a ``length`` of 1 to ``capacity``. Every row gets its own slot, including
    duplicates and rows with a null id. Other columns pass through unless they collide with an output column. Pieces of
    each length are ranked in up to ``slices`` salt buckets to avoid skew: full-length pieces, or a length shared by a
    third of all pieces, would otherwise land in one task. The result is independent of row order and partitioning.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    # Count all invalid lengths as 0 to keep the histogram bounded.
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = dict(sorted(pieces.groupBy(length_or_zero).count().collect()))
    rank_offsets = dict(zip(histogram, accumulate(histogram.values(), initial=0)))
    plan = [
        {**slot._asdict(), "shorter": rank_offsets[slot.length]}
        for slot in plan_slots(histogram, capacity)
    ]
    schema = pa.schema([(name, pa.int64()) for name in (*SlotRange._fields, "shorter")])
    slots = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(plan, schema))

    salt = pmod(xxhash64("doc_id", "piece"), lit(slices)).alias("part")
    salted = pieces.select("length", salt, struct("*").alias("row"))
    bucket_sizes = materialize(salted.groupBy("length", "part").count())
    bucket_ends = with_global_running_totals(
        bucket_sizes, ["length", "part"], {"through": col("count")}
    )
    bucket_starts = materialize(
        bucket_ends.selectExpr("length", "part", "through - count AS before")
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "part").orderBy("row.doc_id", "row.piece")
    )
    ranked = join_lookup(salted, bucket_starts, ["length", "part"]).withColumn(
        "place", col("before") + local_rank - 1
    )
    return (
        ranked.join(broadcast(slots), "length")
        .withColumn("rank", col("place") - col("shorter"))
        .filter("rank >= first_rank AND rank < first_rank + pieces")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its binary ``ids`` and the ordered ``doc_ids`` and ``lengths`` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )
