"""Remove boilerplate lines repeated across many pages of a site. Uses only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    get,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillcast.operators.joins import join_lookup
from tillcast.sources.scratch import materialize

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 3


def drop_boilerplate_lines(
    docs: DataFrame,
    host: str | Column = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove per-``host`` boilerplate lines from ``text``, and add ``n_lines`` and ``lines_removed`` columns.

    A line is boilerplate if the fraction of the host's pages containing it exceeds ``ratio``. It must also appear on
    at least ``min_pages`` pages, otherwise small hosts would lose all their text. Lines are split on ``\\n`` and
    trimmed for comparison. Blank lines are kept, and the remaining lines keep their original order and content.

    Each input row counts as a page and produces one output row, even if it is a duplicate, is empty or has a null
    ``doc_id``. Null text stays null and has zero lines. Null hosts are treated as a single host. Other columns pass
    through unless an output column has the same name.
    """
    pages = docs.select(
        struct("*").alias("page"), xxhash64(host).alias("host"), "doc_id"
    )
    boilerplate = _find_boilerplate_keys(
        docs.select(xxhash64(host).alias("host"), "text"), ratio, min_pages
    )
    filtered = (
        join_lookup(pages, boilerplate, "host", spread_by="doc_id")
        .withColumn("lines", split("page.text", "\n"))
        .withColumn(
            "kept",
            F.filter("lines", lambda line: ~_is_boilerplate_key(_hash_line(line))),
        )
    )
    result_columns = {
        "text": array_join("kept", "\n"),
        "n_lines": coalesce(array_size("lines"), lit(0)),
        "lines_removed": coalesce(array_size("lines") - array_size("kept"), lit(0)),
    }
    columns = {name: col("page")[name] for name in docs.columns} | result_columns
    return filtered.select(*[column.alias(name) for name, column in columns.items()])


def _hash_line(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    trimmed = btrim(line, lit(" \t\r\f\v"))
    return when(trimmed != "", xxhash64(trimmed))


def _find_boilerplate_keys(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """Return each host's sorted boilerplate line hashes (``keys``) and binary search step sizes (``strides``).

    Only hashes are shuffled, after partial aggregation. The number of keys per host is less than its mean lines per
    page divided by ``ratio``, regardless of page count.
    """
    keys = transform(split(coalesce("text", lit("")), "\n"), _hash_line)
    # Add one null sentinel key per page to get the page totals from the same scan.
    keys_with_sentinel = array_union(keys, array(lit(None).cast("long")))
    counts = (
        pages.select("host", explode(keys_with_sentinel).alias("key"))
        .groupBy("host", "key")
        .count()
    )
    repeated = materialize(counts.filter(col("count") >= min_pages))
    page_totals = repeated.filter("key IS NULL").selectExpr("host", "count AS total")
    return materialize(
        join_lookup(
            repeated.filter("key IS NOT NULL"), page_totals, "host", spread_by="key"
        )
        .filter(col("count") / col("total") > ratio)
        .groupBy("host")
        .agg(sort_array(collect_list("key")).alias("keys"))
        .withColumn(
            "strides",
            expr(
                "transform(sequence(int(ceil(log2(size(keys)))), 0), bit -> shiftleft(1, bit))"
            ),
        )
    )


def _is_boilerplate_key(key: Column) -> Column:
    """Check whether ``key`` is in ``keys``. Binary search avoids quadratic time on long, boilerplate-heavy pages."""

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                get("keys", index + stride) <= target, index + stride
            ).otherwise(index)

        return get("keys", aggregate("strides", lit(0), advance)) == target

    return coalesce(exists(array(key), binary_search), lit(False))
