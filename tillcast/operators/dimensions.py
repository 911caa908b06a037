"""Build the item category and shop city lookups and join them to sales, pairs or requests."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from tillcast.functions.names import (
    extract_big_category,
    city_of,
    normalize_spelling,
    extract_sub_category,
)
from tillcast.operators.joins import join_lookup

ATTRIBUTES = ("item_category_id", "big_category", "city")


def translate(
    df: DataFrame, dictionaries: DataFrame, column: str, into: str | None = None
) -> DataFrame:
    """Translate ``column`` using the dictionary of the same name, in place or ``into`` a new column.

    Only exact matches are replaced, and translations are not chained. Unmatched values are left unchanged.
    """
    translations = dictionaries.filter(col("dict_name") == column).select(
        col("term").alias(column), "english"
    )
    joined = join_lookup(df, translations, column).select(*df.columns, "english")
    return joined.withColumn(into or column, coalesce("english", column)).drop(
        "english"
    )


def build_big_category_lookup(
    categories: DataFrame, dictionaries: DataFrame | None = None
) -> DataFrame:
    """Build the ``(item_category_id, big_category)`` lookup, translated if ``dictionaries`` is given."""
    lookup = categories.select(
        "item_category_id", extract_big_category().alias("big_category")
    )
    return (
        lookup
        if dictionaries is None
        else translate(lookup, dictionaries, "big_category")
    )


def build_sub_category_lookup(
    categories: DataFrame, dictionaries: DataFrame
) -> DataFrame:
    """Build the ``(item_category_id, sub_category, sub_category_en)`` lookup."""
    lookup = categories.select(
        "item_category_id", extract_sub_category().alias("sub_category")
    )
    return translate(lookup, dictionaries, "sub_category", into="sub_category_en")


def build_city_lookup(shops: DataFrame) -> DataFrame:
    """Build the ``(shop_id, city)`` lookup, correcting known misspellings. City names are not translated."""
    return shops.select("shop_id", city_of().alias("city")).withColumn(
        "city", normalize_spelling("city")
    )


def join_items_to_categories(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Deduplicate ``items`` by ``item_id`` and inner join them to ``categories``, dropping item and category names."""
    unique_items = items.groupBy("item_id").agg(
        F.max("item_category_id").alias("item_category_id")
    )
    category_attributes = categories.drop("item_category_name")
    joined = join_lookup(
        unique_items,
        category_attributes,
        "item_category_id",
        "inner",
        spread_by="item_id",
    )
    return joined.select("item_id", *category_attributes.columns)


def null_safe_category_key() -> Column:
    """Return the null-safe join key ``category``. Nulls compare equal in a struct, so items without a category match."""
    return struct("item_category_id").alias("category")


@dataclass(frozen=True)
class Dimensions:
    """The item lookup ``(item_id, item_category_id, big_category)`` and the shop lookup ``(shop_id, city)``."""

    items: DataFrame
    cities: DataFrame

    def enrich(self, df: DataFrame, row_id: str | None = None) -> DataFrame:
        """Add the three dimension attributes, null where unmatched, without dropping or duplicating rows.

        Pass ``row_id`` for raw rows, which can be skewed by item; it is not needed for per-pair aggregates.
        """
        with_items = join_lookup(df, self.items, "item_id", spread_by=row_id)
        with_cities = join_lookup(
            with_items, self.cities, "shop_id", spread_by=row_id or "item_id"
        )
        return with_cities.select(*df.columns, *ATTRIBUTES)
