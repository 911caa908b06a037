"""Extract the main text of web pages by comparing each page with its neighbours on the same host.

Pages with similar URL paths share a template, so each page's text lines are aligned with those of its nearest
neighbours (its partners) and the shared lines are removed. Pairing and alignment use line hashes. Large hosts are
partitioned across tasks into runs of consecutive paths. Pages whose local neighbours are near-duplicates go through a
second pass, which expands the search run by run until enough partners are found or the host is exhausted.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import islice
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    least,
    length,
    lit,
    lower,
    reduce,
    regexp_extract,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillcast.llm.alignment import longest_common_subsequence
from tillcast.llm.html_lines import (
    ARTICLE_PROSE,
    FURNITURE,
    IN_ARTICLE,
    extract_text_lines,
)
from tillcast.operators.joins import join_lookup
from tillcast.operators.ordering import with_global_running_totals
from tillcast.sources.scratch import materialize

_URL_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
_LINES_TYPE = pa.list_(pa.struct([("text", pa.string()), ("kind", pa.int8())]))
_CANDIDATES_SCHEMA = pa.schema(
    {"content_key": pa.int64(), "distance": pa.list_(pa.int64()), "shared": pa.string()}
)

# A page containing more than this fraction of another's text is a near-duplicate and cannot reveal its template.
_DUPLICATE_THRESHOLD = 0.9


class _PageSignature(NamedTuple):
    """A distinct page of a host, represented by the hash and weight of each line."""

    rank: int
    content_key: int
    host: str
    path: str
    hashes: list[int]
    weights: list[int]


class _LineWeights:
    """Total weight per distinct line of a page, and the missing-weight tolerance for near-duplicate detection."""

    def __init__(self, hashes: Sequence[int], weights: Sequence[int]):
        self.lines: Counter[int] = Counter()
        for line_hash, weight in zip(hashes, weights):
            if weight:
                self.lines[line_hash] += weight
        self.slack = sum(weights) - _DUPLICATE_THRESHOLD * sum(weights)

    def lacking(self, hashes: Iterable[int]) -> int:
        return sum(self.lines[line_hash] for line_hash in self.lines.keys() - hashes)

    def is_copied_in(self, hashes: Iterable[int]) -> bool:
        return self.lacking(hashes) < self.slack


def extract_main_text(
    pages: DataFrame,
    partners: int = 2,
    reach: int = 8,
    use_markup: bool = True,
    run_pages: int = 256,
) -> DataFrame:
    """Return ``(page_id, url, text, n_chars, shared_lines)`` for every row of ``pages``, parsing its full ``html``.

    A line is removed if it is in the longest common subsequence with each of the ``partners`` nearest pages.
    Neighbours are ranked by longest common path prefix, then by distance in path order, with the earlier page winning
    ties. Pages with identical lines count as one. Near-duplicates, which contain over 90% of the page's text, are
    always skipped; if the host has no other pages, no lines are shared. The first pass searches ``reach`` positions in
    each direction, in runs of ``run_pages`` pages; neither parameter affects the result.

    Diffing misses adverts, menus and comments that vary between pages, and mistakes a sentence common to two articles
    for template text. ``use_markup`` corrects both using the page's own markup: lines marked as boilerplate are
    dropped, and prose in the declared article is retained. If most of the remaining text is inside that article, the
    lines outside it are dropped too.

    The remaining blocks are joined by blank lines. Null or empty html yields empty text. A page with no host, or the
    only page on its host, has no shared lines. Duplicate rows get the same result, and other columns are ignored.
    """
    if not 1 <= partners <= reach <= run_pages:
        raise ValueError("expected 1 <= partners <= reach <= run_pages")
    page_key = xxhash64("page_id", "url", "html")
    lines = arrow_udf(_parse_html, "array<struct<text: string, kind: tinyint>>")("html")
    # Parsing pages twice is cheaper than materializing their text or shuffling their HTML.
    parsed = pages.select(
        "page_id", "url", page_key.alias("page_key"), lines.alias("lines")
    )
    template_masks = _find_shared_lines(
        _build_page_signatures(parsed), partners, reach, run_pages
    )

    def null_if_boilerplate(line: Column, shared_flag: Column) -> Column:
        not_shared = ~shared_flag.eqNullSafe("1")
        return when(
            (
                (not_shared & (line.kind != FURNITURE)) | (line.kind == ARTICLE_PROSE)
                if use_markup
                else not_shared
            ),
            line,
        )

    joined = join_lookup(parsed, template_masks, "page_key").fillna({"shared": ""})
    filtered = joined.withColumn(
        "lines",
        array_compact(zip_with("lines", split("shared", ""), null_if_boilerplate)),
    )
    if use_markup:
        filtered = filtered.withColumn("lines", _filter_article_lines(col("lines")))
    return filtered.withColumn("text", array_join("lines.text", "\n\n")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "length(replace(shared, '0')) AS shared_lines",
    )


def _parse_html(html: pa.Array) -> pa.Array:
    return pa.array(
        (extract_text_lines(page.as_py() or "") for page in html), _LINES_TYPE
    )


def _filter_article_lines(lines: Column) -> Column:
    def add_signed_length(acc: Column, line: Column) -> Column:
        return acc + length(line.text) * when(line.kind >= IN_ARTICLE, 1).otherwise(-1)

    article_lines = F.filter(lines, lambda line: line.kind >= IN_ARTICLE)
    return when(
        aggregate(lines, lit(0), add_signed_length) >= 0, article_lines
    ).otherwise(lines)


def _build_page_signatures(parsed: DataFrame) -> DataFrame:
    """Build signatures for non-empty pages that have a host. A line's weight is its length, or 0 for boilerplate."""
    signatures = parsed.select(
        "page_key",
        lower(regexp_extract("url", _URL_PATTERN, 1)).alias("host"),
        regexp_extract("url", _URL_PATTERN, 2).alias("path"),
        transform("lines", lambda line: xxhash64(line.text)).alias("hashes"),
        transform(
            "lines",
            lambda line: length(line.text) * (line.kind != FURNITURE).cast("int"),
        ).alias("weights"),
    )
    comparable = materialize(signatures).filter("host != '' AND size(hashes) > 0")
    return comparable.withColumn("content_key", xxhash64("host", "hashes", "weights"))


def _find_shared_lines(
    signatures: DataFrame, partners: int, reach: int, run_pages: int
) -> DataFrame:
    """Return ``(page_key, shared)`` for pages with shared lines. ``shared`` is a per-line mask where 1 means shared."""
    deduped = signatures.groupBy("content_key", "host", "hashes", "weights").agg(
        F.min("path").alias("path")
    )
    ranked = with_global_running_totals(
        deduped, ["host", "path", "content_key"], {"rank": lit(1)}
    )
    pages = ranked.select(
        expr(f"rank DIV {run_pages}").alias("run"), *_PageSignature._fields
    )
    local_masks = materialize(_find_local_templates(pages, partners, reach, run_pages))
    masks = local_masks.filter("shared IS NOT NULL")
    unresolved = local_masks.filter("shared IS NULL")
    if not unresolved.isEmpty():
        host_wide_masks = _find_host_wide_templates(
            materialize(pages), unresolved.select("content_key"), partners
        )
        masks = materialize(masks.unionByName(host_wide_masks))
    page_keys = signatures.select("page_key", "content_key").distinct()
    return materialize(
        join_lookup(
            page_keys, masks, "content_key", "inner", spread_by="page_key"
        ).drop("content_key")
    )


def _find_local_templates(
    pages: DataFrame, partners: int, reach: int, run_pages: int
) -> DataFrame:
    """Return ``(content_key, shared)``, with a null mask if one of the page's partners may lie beyond ``reach``."""
    # Replicate pages near a run boundary into the adjacent run so the result does not depend on the partitioning.
    run_ids = expr(
        f"explode(sequence(floor((rank - {reach}) / {run_pages}), floor((rank + {reach}) / {run_pages})))"
    )

    def compute_masks(key: tuple[pa.Scalar, ...], run: pa.Table) -> pa.Table:
        signatures = _to_page_signatures(run)
        content_keys = []
        masks = []
        for i, page in enumerate(signatures):
            if page.rank // run_pages != key[0].as_py() or not any(page.weights):
                continue
            neighbours = [
                other
                for other in signatures[max(i - reach, 0) : i + reach + 1]
                if other.host == page.host
            ]
            nearest = _find_nearest_partners(page, neighbours, partners)
            # Distance increases in both directions, so the window edges give a lower bound for pages outside it.
            edge_distances = [
                _distance(page, other)
                for other in neighbours
                if abs(other.rank - page.rank) == reach
            ]
            if edge_distances and (
                len(nearest) < partners
                or _distance(page, nearest[-1]) > min(edge_distances)
            ):
                content_keys.append(page.content_key)
                masks.append(None)
            elif nearest and "1" in (mask := _compute_template_mask(page, nearest)):
                content_keys.append(page.content_key)
                masks.append(mask)
        return pa.table(
            {
                "content_key": pa.array(content_keys, pa.int64()),
                "shared": pa.array(masks, pa.string()),
            }
        )

    return (
        pages.withColumn("run", run_ids)
        .groupBy("run")
        .applyInArrow(compute_masks, "content_key long, shared string")
    )


def _find_host_wide_templates(
    pages: DataFrame, unresolved: DataFrame, partners: int
) -> DataFrame:
    """Return ``(content_key, shared)`` for the ``unresolved`` pages, searching the whole host for partners.

    Each page searches its own run and a growing number of runs on each side, until that side has yielded enough
    candidates or has no runs left. A task compares two runs at a time.
    """

    def find_candidates(query_run: pa.Table, target_run: pa.Table) -> pa.Table:
        target_pages = _to_page_signatures(target_run)
        rows = [
            (
                page.content_key,
                list(_distance(page, other)),
                _compute_template_mask(page, [other]),
            )
            for page in _to_page_signatures(query_run)
            for other in _find_nearest_partners(page, target_pages, partners)
        ]
        return pa.Table.from_pylist(
            [dict(zip(_CANDIDATES_SCHEMA.names, row)) for row in rows],
            _CANDIDATES_SCHEMA,
        )

    query_pages = materialize(
        join_lookup(pages, unresolved, "content_key", "left_semi")
    )
    candidate_runs = materialize(_find_candidate_runs(pages, query_pages))
    pending = query_pages.withColumn("side", explode(lit([-1, 0, 1])))
    group_keys = ["host", "run", "other_run"]
    candidates = None
    depth = 0
    while True:
        batch_runs = candidate_runs.filter(
            col("turn").between(depth + 1, 2 * depth + 2)
        )
        depth = 2 * depth + 2
        queries = materialize(pending.join(batch_runs, ["host", "run", "side"]))
        targets = (
            queries.select(*group_keys)
            .distinct()
            .join(pages.withColumnRenamed("run", "other_run"), ["host", "other_run"])
        )
        cogrouped = queries.groupBy(*group_keys).cogroup(
            materialize(targets).groupBy(*group_keys)
        )
        new_candidates = materialize(
            cogrouped.applyInArrow(
                find_candidates, "content_key long, distance array<long>, shared string"
            )
        )
        candidates = (
            new_candidates if candidates is None else candidates.union(new_candidates)
        )
        side_counts = candidates.groupBy(
            "content_key", expr("int(sign(distance[2])) AS side")
        ).count()
        pending = pending.join(
            side_counts.filter(col("count") >= partners),
            ["content_key", "side"],
            "left_anti",
        )
        pending = materialize(
            pending.join(
                candidate_runs.filter(col("turn") > depth),
                ["host", "run", "side"],
                "left_semi",
            )
        )
        if pending.isEmpty():
            break

    nearest_masks = F.slice(
        sort_array(collect_list(struct("distance", "shared"))), 1, partners
    )["shared"]
    mask_digits = transform(nearest_masks, lambda mask: split(mask, ""))
    intersection = reduce(
        "digits",
        col("digits")[0],
        lambda acc, mask: zip_with(acc, mask, lambda x, y: least(x, y)),
    )
    templates = candidates.groupBy("content_key").agg(
        mask_digits.cast("array<array<string>>").alias("digits")
    )
    return templates.select(
        "content_key", array_join(intersection, "").alias("shared")
    ).filter("contains(shared, '1')")


def _find_candidate_runs(pages: DataFrame, query_pages: DataFrame) -> DataFrame:
    """Return ``(host, run, other_run, side, turn)`` for the runs that may hold partners for ``query_pages``.

    ``turn`` ranks the runs on each side, nearest first. A run is pruned only if the lines common to all its pages
    prove that each one is a near-duplicate of every query page in ``run``.
    """

    def summarise_runs(signatures: DataFrame) -> DataFrame:
        schema = "host string, run long, hashes array<long>, weights array<long>, slack double"
        return materialize(
            signatures.groupBy("host", "run").applyInArrow(_find_common_lines, schema)
        )

    host_pages = join_lookup(
        pages,
        materialize(query_pages.select("host").distinct()),
        "host",
        "inner",
        spread_by="run",
    )
    target_runs = summarise_runs(host_pages).selectExpr(
        "host", "run AS other_run", "hashes AS offered"
    )
    missing_weights = "zip_with(hashes, weights, (line, weight) -> if(array_contains(offered, line), 0L, weight))"
    distance_window = Window.partitionBy("host", "run", "side").orderBy(
        expr("abs(other_run - run)")
    )
    return (
        summarise_runs(query_pages)
        .join(target_runs, "host")
        .filter(
            f"aggregate({missing_weights}, 0L, (total, weight) -> total + weight) >= slack"
        )
        .selectExpr("host", "run", "other_run", "int(sign(other_run - run)) AS side")
        .withColumn("turn", row_number().over(distance_window))
    )


def _find_common_lines(key: tuple[pa.Scalar, ...], run: pa.Table) -> pa.Table:
    """Return the lines common to all pages of a run, their maximum weights and a near-duplicate tolerance.

    ``slack`` is the smallest tolerance any page has left after subtracting the weight of its other lines.
    """
    signatures = _to_page_signatures(run)
    common_hashes = list(
        set(signatures[0].hashes).intersection(*[page.hashes for page in signatures])
    )
    page_weights = [_LineWeights(page.hashes, page.weights) for page in signatures]
    max_weights = [
        max(page.lines[line_hash] for page in page_weights)
        for line_hash in common_hashes
    ]
    return pa.table(
        {
            "host": [key[0].as_py()],
            "run": [key[1].as_py()],
            "hashes": pa.array([common_hashes], pa.list_(pa.int64())),
            "weights": pa.array([max_weights], pa.list_(pa.int64())),
            "slack": [
                min(page.slack - page.lacking(common_hashes) for page in page_weights)
            ],
        }
    )


def _to_page_signatures(run: pa.Table) -> list[_PageSignature]:
    return [
        _PageSignature(**row)
        for row in run.select(list(_PageSignature._fields)).sort_by("rank").to_pylist()
    ]


def _distance(page: _PageSignature, other: _PageSignature) -> tuple[int, int, int]:
    rank_offset = other.rank - page.rank
    return -len(commonprefix([page.path, other.path])), abs(rank_offset), rank_offset


def _find_nearest_partners(
    page: _PageSignature, candidates: Sequence[_PageSignature], partners: int
) -> list[_PageSignature]:
    """Return up to ``partners`` nearest ``candidates``, excluding near-duplicates of ``page``."""
    line_weights = _LineWeights(page.hashes, page.weights)
    by_distance = sorted(candidates, key=lambda other: _distance(page, other))
    return list(
        islice(
            (
                other
                for other in by_distance
                if not line_weights.is_copied_in(other.hashes)
            ),
            partners,
        )
    )


def _compute_template_mask(
    page: _PageSignature, partners: Sequence[_PageSignature]
) -> str:
    """Return a mask with one digit per line of ``page``: 1 if the line is shared with all ``partners``, else 0."""
    shared_indices = set.intersection(
        *[
            set(longest_common_subsequence(page.hashes, other.hashes))
            for other in partners
        ]
    )
    return "".join("01"[i in shared_indices] for i in range(len(page.hashes)))
