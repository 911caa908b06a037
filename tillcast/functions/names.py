"""Expressions that extract attributes from category and shop names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace, substring_index, when

# Maps known city misspellings in shop names to the canonical spelling.
CITY_ALIASES = {"!Якутск": "Якутск"}

_OUTER_WHITESPACE_PATTERN = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def _strip_whitespace(text: Column) -> Column:
    """Strip outer whitespace. ``trim`` removes only U+0020, but names also contain tabs and non-breaking spaces."""
    return regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def extract_big_category(name: str = "item_category_name") -> Column:
    """Return the trimmed text before the first hyphen, or the whole name if there is no hyphen."""
    return _strip_whitespace(substring_index(expr(name), "-", 1))


def extract_sub_category(name: str = "item_category_name") -> Column:
    """Return the trimmed second hyphen-delimited segment, or the whole name if there is no hyphen."""
    return _strip_whitespace(
        substring_index(substring_index(expr(name), "-", 2), "-", -1)
    )


def city_of(name: str = "shop_name") -> Column:
    """Return the untrimmed text before the first space. Two-word cities are truncated; a leading space gives ``''``."""
    return substring_index(expr(name), " ", 1)


def normalize_spelling(text: str, aliases: Mapping[str, str] = CITY_ALIASES) -> Column:
    """Replace ``text`` with its canonical spelling if it exactly matches an alias. Replacements are not chained."""
    original = result = expr(text)
    for alias, canonical in aliases.items():
        result = when(original == alias, canonical).otherwise(result)
    return result
