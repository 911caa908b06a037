"""Maintenance of the item catalog table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillcast.operators.lines import ITEMS_FILE_LAYOUT, accepted, rejected, parse_lines
from tillcast.operators.updates import apply_edits
from tillcast.sources.inputs import Inputs, Source
from tillcast.sources.scratch import cached, resolve_output_folder
from tillcast.sources.tables import Table


def upsert_catalog(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the incoming catalog files into the ``catalog`` table.

    The first run initializes the table from ``catalog_items``. ``outcome`` records this run's effect on each item.
    Malformed lines and lines without an item ID are written to ``catalog_quarantine``.
    """
    inputs = Inputs(spark, source)
    folder = resolve_output_folder(spark, output)
    catalog = Table(spark, f"{folder}/catalog")
    if not catalog.exists:
        catalog.replace(
            inputs.items.distinct().selectExpr(
                "*", "bigint(NULL) AS line_id", "'inserted' AS outcome"
            )
        )
    status = expr("if(status = 'ok' AND item_id IS NULL, 'no_item_id', status)")
    with cached(
        parse_lines(inputs.table("item_csv_lines"), ITEMS_FILE_LAYOUT).withColumn(
            "status", status
        )
    ) as parsed_lines:
        Table(spark, f"{folder}/catalog_quarantine").replace(rejected(parsed_lines))
        catalog.replace(apply_edits(catalog.read(), accepted(parsed_lines)))
    return catalog.read().drop("line_id")
