"""Jobs that extract categories and cities from names, translate them and join them to the sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillcast.defaults import LAST_MONTH
from tillcast.functions.names import city_of, normalize_spelling
from tillcast.operators.dimensions import (
    build_big_category_lookup,
    join_items_to_categories,
    build_sub_category_lookup,
    translate,
)
from tillcast.operators.joins import join_lookup
from tillcast.operators.shops import compute_city_totals
from tillcast.plans.retail import Retail
from tillcast.sources.inputs import Source
from tillcast.sources.scratch import resolve_output_folder
from tillcast.sources.tables import Table


def extract_big_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return items in known categories with the untranslated big category extracted from the category name."""
    inputs = Retail(spark, source)
    return join_items_to_categories(
        inputs.items, build_big_category_lookup(inputs.categories)
    )


def translate_big_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return items in known categories with their original and English big category names."""
    inputs = Retail(spark, source)
    category_lookup = translate(
        build_big_category_lookup(inputs.categories),
        inputs.dictionaries,
        "big_category",
        into="big_category_en",
    )
    return join_items_to_categories(inputs.items, category_lookup)


def extract_sub_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return items in known categories with their original and English sub-category names."""
    inputs = Retail(spark, source)
    return join_items_to_categories(
        inputs.items, build_sub_category_lookup(inputs.categories, inputs.dictionaries)
    )


def join_item_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Join items to their category and translated big category, dropping items with no matching category."""
    return Retail(spark, source).item_lookup


def item_dimension(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the items with their category and translated big category as the table ``item_dimension``."""
    table = Table(spark, f"{resolve_output_folder(spark, output)}/item_dimension")
    return table.replace(join_item_categories(spark, source)).read()


def extract_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return each shop in the sales with its row count and the raw city name extracted from the shop name."""
    inputs = Retail(spark, source)
    sale_counts = inputs.sales.groupBy("shop_id").agg(count("*").alias("sale_rows"))
    return join_lookup(
        sale_counts,
        inputs.shops.select("shop_id", city_of().alias("written_city")),
        "shop_id",
    )


def fix_city_alias(spark: SparkSession, source: Source) -> DataFrame:
    """Return each shop in the sales with its city name before and after correcting known misspellings."""
    return extract_city(spark, source).withColumn(
        "city", normalize_spelling("written_city")
    )


def translate_city(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Return the active shop count and units per city and month, with original and English city names."""
    inputs = Retail(spark, source)
    return compute_city_totals(
        inputs.sales, inputs.cities, inputs.dictionaries, last_month
    )


def join_sales_items(spark: SparkSession, source: Source) -> DataFrame:
    """Join each sale to its item's category and big category, which are null for unknown items."""
    inputs = Retail(spark, source)
    joined = join_lookup(
        inputs.numbered_sales, inputs.item_lookup, "item_id", spread_by="row_no"
    )
    return joined.select(
        *inputs.numbered_sales.columns, "item_category_id", "big_category"
    )


def join_sales_shops(spark: SparkSession, source: Source) -> DataFrame:
    """Join each sale to its shop's city, which is null for unknown shops."""
    inputs = Retail(spark, source)
    joined = join_lookup(
        inputs.numbered_sales, inputs.cities, "shop_id", spread_by="row_no"
    )
    return joined.select(*inputs.numbered_sales.columns, "city")


def enrich_sales(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish ``enriched_sales``: every sale with its original columns plus category, big category and city."""
    inputs = Retail(spark, source)
    table = Table(spark, f"{resolve_output_folder(spark, output)}/enriched_sales")
    return table.replace(
        inputs.dimensions.enrich(inputs.numbered_sales, row_id="row_no")
    ).read()
