"""Exact deduplication by progressive refinement: compare lengths, then prefix hashes, then full-text hashes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tillcast.operators.joins import KeyFilter, join_lookup
from tillcast.sources.scratch import materialize

_SIGNATURE_COLUMNS = ["length", "prefix_hash"]


def remove_whitespace(text: str | Column) -> Column:
    """Remove all ASCII whitespace from a text column, treating null as an empty string."""
    content = coalesce(text, lit(""))
    for char in " \t\n\v\f\r":
        content = replace(content, lit(char))
    return content


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = 64, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept)`` and the ``keep`` columns for every document.

    Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty. Each group retains
    the document with the longest original text, with ties broken by smallest id (nulls last).

    The first scan reduces each text to its length and a hash of its first ``prefix_chars`` characters. Documents with
    a unique length, or a unique prefix for that length, have no duplicates. Only the remaining candidates are
    rescanned and hashed in full with SHA-256. Text is never shuffled, groups use partial aggregation, and joins salt
    the largest groups.

    Rows with the same id and text count as one document. Other input columns are ignored.
    """

    def compute_signatures(df: DataFrame) -> DataFrame:
        raw_length = coalesce(length("text"), lit(0)).alias("written")
        passthrough_cols = [
            col(name).alias(f"carried_{i}") for i, name in enumerate(keep)
        ]
        return df.select(
            "doc_id",
            raw_length,
            remove_whitespace("text").alias("content"),
            *passthrough_cols,
        ).withColumns(
            {
                "length": octet_length("content"),
                "prefix_hash": xxhash64(substring("content", 1, prefix_chars)),
            }
        )

    signatures = materialize(compute_signatures(docs).drop("content"))
    same_length = join_lookup(
        signatures,
        _find_duplicate_keys(signatures, ["length"]),
        "length",
        "left_semi",
        spread_by="doc_id",
    )
    duplicate_keys = _find_duplicate_keys(same_length, _SIGNATURE_COLUMNS)
    unique_docs = join_lookup(
        signatures, duplicate_keys, _SIGNATURE_COLUMNS, "left_anti", spread_by="doc_id"
    )
    same_prefix = join_lookup(
        signatures, duplicate_keys, _SIGNATURE_COLUMNS, "left_semi", spread_by="doc_id"
    )

    rescanned = compute_signatures(
        KeyFilter(materialize(same_prefix.select("doc_id")), ["doc_id"]).passing(docs)
    )
    hashed = materialize(
        rescanned.withColumn("full_hash", unhex(sha2("content", 256)))
        .drop("content")
        .distinct()
    )
    candidates = join_lookup(
        hashed, duplicate_keys, _SIGNATURE_COLUMNS, "left_semi", spread_by="doc_id"
    )
    keep_id = F.min(struct(-col("written"), isnull("doc_id"), "doc_id"))["doc_id"]
    groups = materialize(
        candidates.groupBy("full_hash").agg(
            keep_id.alias("keep_id"), count("*").alias("group_size")
        )
    )

    grouped = join_lookup(candidates, groups, "full_hash", spread_by="doc_id").drop(
        "full_hash"
    )
    singletons = unique_docs.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    return grouped.unionByName(singletons).select(
        "doc_id",
        "keep_id",
        "group_size",
        expr("doc_id <=> keep_id AS kept"),
        *[col(f"carried_{i}").alias(name) for i, name in enumerate(keep)],
    )


def _find_duplicate_keys(signatures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the values of ``keys`` that occur in more than one row."""
    return materialize(
        signatures.groupBy(*keys).count().filter("count > 1").drop("count")
    )
