"""Jobs that ingest raw files and validate the inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.defaults import LAST_MONTH
from tillcast.operators.lines import (
    ITEMS_FILE_LAYOUT,
    SALES_FILE_LAYOUT,
    FileLayout,
    accepted,
    rejected,
    parse_lines,
)
from tillcast.operators.quality import run_input_checks
from tillcast.sources.inputs import Inputs, Source
from tillcast.sources.scratch import cached, resolve_output_folder
from tillcast.sources.tables import Table


def _load_lines(lines: DataFrame, layout: FileLayout, path: str) -> DataFrame:
    """Publish valid rows to ``path`` and quarantine malformed ones, then read both back and return their union."""
    spark = lines.sparkSession
    with cached(parse_lines(lines, layout)) as parsed_lines:
        valid_rows = Table(spark, path).replace(accepted(parsed_lines)).read()
        quarantined_rows = (
            Table(spark, f"{path}_quarantine").replace(rejected(parsed_lines)).read()
        )
    return valid_rows.withColumn("status", lit("ok")).unionByName(
        quarantined_rows, allowMissingColumns=True
    )


def load_sales_csv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse the daily sales files and assign each line a status: ``ok``, ``bad_shape`` or ``bad_value``.

    Publishes ``loaded_sales`` and ``loaded_sales_quarantine``. A rerun overwrites both, so it creates no duplicates.
    """
    lines = Inputs(spark, source).table("sales_csv_lines")
    loaded = _load_lines(
        lines, SALES_FILE_LAYOUT, f"{resolve_output_folder(spark, output)}/loaded_sales"
    )
    return loaded.select(
        "line_id", "file_name", "status", *SALES_FILE_LAYOUT.fields.names
    )


def load_items_csv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse the catalog files, preserving quoted, padded and Cyrillic names exactly as written.

    Publishes ``loaded_items`` and ``loaded_items_quarantine``.
    """
    lines = Inputs(spark, source).table("item_csv_lines")
    loaded = _load_lines(
        lines, ITEMS_FILE_LAYOUT, f"{resolve_output_folder(spark, output)}/loaded_items"
    )
    return loaded.select("line_id", "status", *ITEMS_FILE_LAYOUT.fields.names)


def load_dictionaries(spark: SparkSession, source: Source) -> DataFrame:
    """Load all translation files into one lookup table of dictionary name, term and English text."""
    return Inputs(spark, source).dictionaries


def validate_inputs(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    last_month: int = LAST_MONTH,
) -> DataFrame:
    """Count the rows that fail each data quality check in the five forecast inputs, and publish ``input_report``.

    Raises ``InputError`` before processing if an input column is missing or has the wrong type.
    """
    inputs = Inputs(spark, source)
    report = run_input_checks(
        inputs.numbered_sales,
        inputs.requests,
        inputs.items,
        inputs.categories,
        inputs.shops,
        last_month,
    )
    return (
        Table(spark, f"{resolve_output_folder(spark, output)}/input_report")
        .replace(report)
        .read()
    )
