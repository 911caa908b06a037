"""Read translation dictionaries. Each file is one multi-line JSON object mapping terms to English text."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_json, lit, max_by, regexp_replace

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def read_dictionary_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read one ``(dict_name, json_text)`` row per file, given a mapping of dictionary names to JSON paths."""
    json_dfs = [
        spark.read.text(path, wholetext=True).select(
            lit(name).alias("dict_name"), col("value").alias("json_text")
        )
        for name, path in paths.items()
    ]
    return reduce(
        DataFrame.unionByName,
        json_dfs,
        spark.range(0).selectExpr("'' AS dict_name", "'' AS json_text"),
    )


def parse_dictionary_entries(json_df: DataFrame) -> DataFrame:
    """Parse each JSON document into one ``(dict_name, term, english)`` row per distinct key.

    Duplicate keys resolve to their last value, and a key is kept only if that value is a string. A document that is
    not exactly one valid JSON object produces no rows.
    """
    # from_json coerces every value to a string, so prefix JSON strings with "#" to distinguish them from other types.
    prefixed_json = regexp_replace("json_text", _JSON_STRING_PATTERN, '"#$1"')
    # from_json ignores content after the first value. Wrap the document in an array ending in a sentinel to detect it.
    sentinel_suffix = lit(',{"end":null}]')
    parsed_objects = from_json(
        concat(lit("["), prefixed_json, sentinel_suffix),
        "array<map<string,string>>",
        _STRICT_JSON_OPTIONS,
    )
    return (
        json_df.select("dict_name", parsed_objects.alias("objects"))
        .filter("size(objects) = 2 AND map_contains_key(get(objects, 1), 'end')")
        .selectExpr("dict_name", "posexplode(get(objects, 0))")
        .groupBy("dict_name", "key")
        .agg(max_by("value", "pos").alias("value"))
        .filter("value LIKE '#%'")
        .selectExpr(
            "dict_name", "substr(key, 2) AS term", "substr(value, 2) AS english"
        )
    )
