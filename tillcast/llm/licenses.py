"""Detect each file's licence from its own notices, falling back to the nearest ancestor licence file.

Uses only built-in Spark functions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    exists,
    explode,
    explode_outer,
    expr,
    first,
    greatest,
    inline,
    lit,
    log,
    lower,
    map_from_arrays,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tillcast.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tillcast.operators.joins import join_lookup
from tillcast.sources.scratch import materialize

# SPDX value for a licence that could not be identified.
UNIDENTIFIED = "NOASSERTION"
MIN_SIMILARITY = 0.6
# Licence texts often mention other licences, so reporting an additional licence requires this stricter threshold.
HIGH_CONFIDENCE_SIMILARITY = 0.85
# Versions of a licence share text, so a version is reported only if it scores within this margin of the best one.
_VERSION_MARGIN = 0.04

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)?)?(\.(txt|md|rst|lesser))?\z"
)
_COMMENT_OR_BLANK_PATTERN = r"^\s*(#|//|/\*|\*|--|;|%|<!--|\z)"


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return ``(license, text)`` for the standard notices and titles of about thirty common licences."""
    rows = [
        struct(lit(spdx).alias("license"), lit(text).alias("text"))
        for spdx, text in TEMPLATES
    ]
    return spark.range(0, 1, 1, 1).select(inline(array(*rows)))


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licences of each file from its ``text``.

    Returns ``(doc_id, repo, path, license, similarity, found_in, all_licenses, license_path)``.

    Each file is split into passages: the full text for licence files (``LICENSE``, ``COPYING.txt``, etc.), the leading
    comment header, and every paragraph and line. Passages are compared with ``templates`` by TF-IDF cosine similarity,
    skipping those whose upper bound is below the threshold. The best match of at least ``min_similarity`` determines
    the licence, and ``found_in`` records the passage type. Ties are broken by licence name, and a bare "all rights
    reserved" is used only if nothing else matches. Dual licensing and bundled code can put several notices in one
    file, so ``all_licenses`` lists the primary licence plus every other high-confidence match. A line that is only a
    fragment of its paragraph's notice is not counted separately.

    A file without a match inherits from the best-matching licence file in the nearest enclosing directory that has
    one, within the same ``repo``. ``found_in`` is then "ancestor", and ``all_licenses`` covers all licence files in
    that directory. An unrecognised licence file propagates ``NOASSERTION``. If there is nothing to inherit, e.g. for a
    null path, the licence columns are null.

    Null text yields no passages, and null repos are treated as a single repo. Duplicate rows get the same result, and
    other columns are ignored.
    """
    templates = (
        standard_templates(files.sparkSession) if templates is None else templates
    )
    keyed = files.select("doc_id", "repo", "path", "text").withColumns(
        {
            "file": xxhash64("doc_id", "repo", "path"),
            "is_license_file": coalesce(
                col("path").rlike(_LICENSE_FILE_PATTERN), lit(False)
            ),
            "folders": array_remove(
                regexp_extract_all("path", lit("([^/]+)/"), 1), "."
            ),
        }
    )
    index, rare_idf = _build_template_index(templates)
    passages = _extract_passages(
        keyed, _build_match_prefilter(index, rare_idf, min_similarity)
    )
    matches = materialize(_find_best_matches(passages, index, rare_idf, min_similarity))
    unidentified = when(
        col("is_license_file"), _make_finding(lit(UNIDENTIFIED), lit(None), lit("file"))
    )
    direct_finding = coalesce("finding", unidentified).withField(
        "license_path", col("path")
    )
    scanned = materialize(
        join_lookup(keyed.drop("text"), matches, "file").withColumn(
            "finding", direct_finding
        )
    )
    with_dirs = scanned.withColumn(
        "directory", when(col("path").isNotNull(), _directory_key(col("folders")))
    )
    return (
        join_lookup(
            with_dirs,
            _resolve_inherited_licenses(with_dirs),
            "directory",
            spread_by="file",
        )
        .withColumn(
            "finding",
            coalesce(
                "finding", col("inherited").withField("found_in", lit("ancestor"))
            ),
        )
        .select("doc_id", "repo", "path", "finding.*")
    )


def _make_finding(license: Column, similarity: Column, found_in: Column) -> Column:
    return struct(
        license.alias("license"),
        similarity.cast("double").alias("similarity"),
        found_in.alias("found_in"),
        array(license).alias("all_licenses"),
    )


def _best_finding(col_name: str) -> Column:
    """Return an aggregate that selects the best finding, preferring specific licences, then higher similarity."""
    finding = col(col_name)
    fallback_flags = [
        finding.license == UNIDENTIFIED,
        finding.license == ALL_RIGHTS_RESERVED,
    ]
    return min_by(finding, struct(*fallback_flags, -finding.similarity, finding))


def _merged(findings: DataFrame, key: str, is_listed: Column) -> DataFrame:
    """Return the best ``finding`` per ``key``, adding the licences of all findings that satisfy ``is_listed``."""
    listed = findings.withColumn(
        "listed", explode_outer(when(is_listed, col("finding.all_licenses")))
    )
    merged = listed.groupBy(key).agg(
        _best_finding("finding").alias("finding"), collect_set("listed").alias("listed")
    )
    all_licenses = sort_array(array_union("finding.all_licenses", "listed"))
    return merged.select(
        key, col("finding").withField("all_licenses", all_licenses).alias("finding")
    )


def _build_match_prefilter(
    index: DataFrame, rare_idf: Column, min_similarity: float
) -> Callable[[Column], Column]:
    """Build a row-level predicate that accepts every text that could reach ``min_similarity`` with some template.

    Terms absent from all templates have a weight of at least ``rare_idf``. They increase the text's vector norm but
    add nothing to any dot product, so cosine similarity is at most the norm of the known terms over the full norm.
    A cheaper, looser bound is checked first: no IDF exceeds ``rare_idf``, and the norm of the known terms is largest
    when they are all equally frequent.
    """
    idfs = dict(index.select("term", "idf").collect())
    if not idfs:
        return lambda text: lit(False)
    idf_map = map_from_arrays(lit(list(idfs)), lit(list(idfs.values())))
    # Allow for similarities being rounded to nine decimal places before the threshold check.
    threshold = max(min_similarity - 1e-9, 0)

    def can_reach_threshold(terms: Column, known: Column) -> Column:
        def add_squared_weight(acc: Column, term: Column) -> Column:
            tf = 1 + log(size(known) - size(array_remove(known, term)))
            return acc + (tf * idf_map[term] / rare_idf) ** 2

        def check_bounds(n_distinct: Column) -> Column:
            max_sq_norm = (
                n_distinct.known * (1 + log(size(known) / n_distinct.known)) ** 2
            )
            sq_norm = aggregate(array_distinct(known), lit(0.0), add_squared_weight)
            required = threshold**2 * (n_distinct.every - n_distinct.known)
            return (max_sq_norm * (1 - threshold**2) >= required) & (
                sq_norm * (1 - threshold**2) >= required
            )

        n_distinct = struct(
            size(array_distinct(terms)).alias("every"),
            size(array_distinct(known)).alias("known"),
        )
        return (size(known) > 0) & _evaluate_once(n_distinct, check_bounds)

    def may_match(terms: Column) -> Column:
        return _evaluate_once(
            F.filter(terms, lambda t: t.isin(*idfs)),
            lambda known: can_reach_threshold(terms, known),
        )

    return lambda text: _evaluate_once(_extract_terms(text), may_match)


def _evaluate_once(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return ``predicate(value)``, evaluating ``value`` only once even if the predicate references it repeatedly."""
    return exists(array(value), predicate)


def _extract_passages(
    files: DataFrame, may_match: Callable[[Column], Column]
) -> DataFrame:
    """Return ``(file, found_in, text)`` for the lower-cased passages that pass the ``may_match`` prefilter."""
    lines = col("lines")
    is_comment = array_append(
        transform(lines, lambda line: line.rlike(_COMMENT_OR_BLANK_PATTERN)), False
    )
    passages_by_kind = {
        "file": array(when(col("is_license_file"), col("text"))),
        "header": array(
            array_join(
                F.slice(lines, 1, array_position(is_comment, False).cast("int") - 1),
                "\n",
            )
        ),
        "line": lines,
        "paragraph": array_except(split("text", r"\n[^\p{L}\p{N}\n]*\n"), lines),
    }
    candidates = array(
        *[
            array_distinct(F.filter(texts, may_match))
            for texts in passages_by_kind.values()
        ]
    )
    return (
        files.select("file", "is_license_file", lower("text").alias("text"))
        .withColumn("lines", split("text", "\n"))
        .select("file", posexplode(candidates).alias("kind", "texts"))
        .select(
            "file",
            lit(list(passages_by_kind))[col("kind")].alias("found_in"),
            explode("texts").alias("text"),
        )
    )


def _extract_terms(lower_text: Column) -> Column:
    """Tokenize text into words and version numbers, normalizing "2.0" to "2" while keeping "2.1" distinct."""
    normalized = regexp_replace(
        replace(lower_text, lit("licenc"), lit("licens")), r"\.0(?<=\d\.0)(?!\d)", ""
    )
    return regexp_extract_all(normalized, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)


def _term_frequencies(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``term`` with its sublinear frequency ``tf``, keeping the other columns.

    Terms are counted within each row, from the run lengths of a sorted array.
    """
    return (
        texts.withColumn("text", sort_array(_extract_terms(lower("text"))))
        .withColumn(
            "ends",
            expr(
                "array_compact(transform(text, (w, i) -> if(w <=> get(text, i + 1), NULL, i + 1)))"
            ),
        )
        .selectExpr(
            *[name for name in texts.columns if name != "text"],
            "inline(transform(ends, (stop, i) -> named_struct("
            "'term', text[stop - 1], 'tf', 1 + ln(stop - coalesce(get(ends, i - 1), 0)))))",
        )
    )


def _build_template_index(templates: DataFrame) -> tuple[DataFrame, Column]:
    """Return an inverted index ``(term, idf, postings)`` of L2-normalized templates, and the IDF for unseen terms.

    Document frequency counts licences rather than templates, so a term shared by many licences gets a low weight
    regardless of how many templates each licence has.
    """
    with_ids = (
        templates.select("license", "text")
        .dropna()
        .distinct()
        .withColumn("template", xxhash64("text"))
    )
    terms = materialize(_term_frequencies(with_ids))
    n_licenses = terms.select("license").distinct().count()

    def idf(doc_freq: Column) -> Column:
        return log((n_licenses + 1) / (doc_freq + 0.5))

    idfs = terms.groupBy("term").agg(idf(count_distinct("license")).alias("idf"))
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("license", "template")))
    weighted = terms.join(idfs, "term").withColumn("unit_weight", weight / norm)
    postings = collect_list(struct("license", "template", "unit_weight")).alias(
        "postings"
    )
    return materialize(weighted.groupBy("term", "idf").agg(postings)), idf(lit(1))


def _find_best_matches(
    passages: DataFrame, index: DataFrame, rare_idf: Column, min_similarity: float
) -> DataFrame:
    """Return the best match per file as ``(file, finding)``. Passages are deduplicated across files before scoring."""
    passages = materialize(passages.withColumn("passage", xxhash64("text")))
    terms = _term_frequencies(passages.select("passage", "text").distinct())
    weighted = join_lookup(terms, index, "term", spread_by="passage").select(
        "passage", (col("tf") * coalesce("idf", rare_idf)).alias("weight"), "postings"
    )
    passage_window = Window.partitionBy("passage")
    norm = sqrt(F.sum(col("weight") ** 2).over(passage_window))
    cosine = F.round(F.sum(col("weight") * col("unit_weight")), 9)
    is_match = col("similarity") >= min_similarity
    scored = (
        weighted.withColumns(
            {
                "weight": col("weight") / norm,
                "known": count("postings").over(passage_window),
            }
        )
        .select("passage", "weight", "known", inline("postings"))
        .groupBy("passage", "license", "template")
        .agg(cosine.alias("similarity"), expr("count(*) = max(known) AS is_covered"))
        .filter(is_match | col("is_covered"))
        .withColumn(
            "finding", _make_finding(col("license"), col("similarity"), lit(""))
        )
        .withColumn(
            "covering",
            collect_set(when(col("is_covered"), col("license"))).over(passage_window),
        )
        .filter(is_match)
    )
    best = scored.groupBy("passage").agg(
        _best_finding("finding").alias("finding"), first("covering").alias("covering")
    )
    matches = _drop_fragment_matches(
        materialize(
            join_lookup(
                passages, materialize(best), "passage", "inner", spread_by="file"
            )
        )
    )
    findings = matches.withColumn(
        "finding", col("finding").withField("found_in", col("found_in"))
    )
    per_license = findings.groupBy("file", "finding.license").agg(
        _best_finding("finding").alias("finding")
    )
    family_window = Window.partitionBy("file", regexp_replace("license", r"-\d.*", ""))
    threshold = greatest(
        F.max("finding.similarity").over(family_window) - _VERSION_MARGIN,
        lit(HIGH_CONFIDENCE_SIMILARITY),
    )
    is_high_confidence = (col("finding.similarity") >= col("needed")) & (
        col("license") != ALL_RIGHTS_RESERVED
    )
    return _merged(
        per_license.withColumn("needed", threshold), "file", is_high_confidence
    )


def _drop_fragment_matches(matches: DataFrame) -> DataFrame:
    """Drop line matches that only repeat terms of a licence that the enclosing paragraph matches more closely.

    For example, "Version 2, June 1991" resembles the GPL title, but is not a GPL notice when part of the LGPL title.
    """
    is_fragment = expr(
        "part.file = whole.file AND part.found_in = 'line' AND part.finding.similarity < whole.finding.similarity "
        "AND array_contains(part.covering, whole.finding.license) AND contains(whole.text, part.text)"
    )
    return matches.alias("part").join(
        matches.filter("found_in = 'paragraph'").alias("whole"),
        is_fragment,
        "left_anti",
    )


def _directory_key(folders: Column) -> Column:
    return struct(col("repo"), array_join(folders, "/").alias("path"))


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return one ``(directory, inherited)`` row per directory that has a licence file in it or in an ancestor."""
    dir_licenses = files.filter("is_license_file").select(
        col("directory").alias("ancestor"), "finding"
    )
    dir_licenses = materialize(_merged(dir_licenses, "ancestor", lit(True)))
    ancestors = (
        files.filter("path IS NOT NULL")
        .select("directory", "repo", "folders")
        .distinct()
        .withColumn("depth", expr("explode(sequence(0, size(folders)))"))
        .select(
            "directory",
            "depth",
            _directory_key(F.slice("folders", 1, col("depth"))).alias("ancestor"),
        )
    )
    candidates = join_lookup(
        ancestors, dir_licenses, "ancestor", "inner", spread_by="directory"
    )
    return materialize(
        candidates.groupBy("directory").agg(
            max_by("finding", "depth").alias("inherited")
        )
    )
