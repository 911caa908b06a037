"""Append-only streaming jobs for sales enrichment, file ingestion and forecast requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull
from pyspark.sql.types import StructType

from tillcast.defaults import FORECAST_COL, LAST_MONTH, PAIR_KEYS
from tillcast.operators.baselines import recent_mean
from tillcast.operators.dimensions import Dimensions
from tillcast.operators.joins import join_lookup, prefilter_by_keys
from tillcast.operators.lines import SALES_FILE_LAYOUT, accepted, rejected, parse_lines
from tillcast.plans.retail import Retail
from tillcast.sources.csv_files import CSV_OPTIONS, append_csv_batch
from tillcast.sources.file_order import to_numbered_lines, with_file_split
from tillcast.sources.inputs import Source
from tillcast.sources.locations import Location
from tillcast.sources.schemas import TABLE_SCHEMAS
from tillcast.sources.scratch import cached, materialize, resolve_output_folder
from tillcast.sources.tables import Table
from tillcast.streaming.feeds import (
    DEFAULT_BATCHES,
    append_once,
    open_bookings,
    open_feed,
    run_available_batches,
    read_table_or_empty,
    read_file_stream,
)

_LEDGER_SCHEMA = "file_name string, ok_lines bigint, bad_lines bigint, skipped_lines bigint, units double"
_LINE_IDS_PER_BATCH = 10**12


def stream_enrich_sales(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Enrich each booked sale with its category and city, and append it to ``enriched_bookings`` exactly once.

    Sales with a null ``shop_id`` or ``item_id`` are written to ``bookings_quarantine``.
    """
    retail = Retail(spark, source)
    output_dir = resolve_output_folder(spark, output)
    items_df = materialize(retail.item_lookup)
    enriched_table = Table(spark, f"{output_dir}/enriched_bookings")
    quarantine_table = Table(spark, f"{output_dir}/bookings_quarantine")
    has_keys = expr("shop_id IS NOT NULL AND item_id IS NOT NULL")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as sales_df:
            append_once(quarantine_table, sales_df.filter(~has_keys), batch_id)
            dimensions = Dimensions(
                prefilter_by_keys(items_df, sales_df, ["item_id"]), retail.cities
            )
            append_once(
                enriched_table,
                dimensions.enrich(sales_df.filter(has_keys), row_id="sale_no"),
                batch_id,
            )

    run_available_batches(
        open_bookings(retail, output_dir, batches),
        append_batch,
        output_dir,
        "enriched_bookings",
    )
    dimension_fields = [*items_df.drop("item_id").schema, retail.cities.schema["city"]]
    return read_table_or_empty(
        enriched_table, StructType([*TABLE_SCHEMAS["new_sales"], *dimension_fields])
    )


def _count_lines_by_file(typed: DataFrame) -> DataFrame:
    return typed.groupBy("file_name").agg(
        expr("count_if(status = 'ok') AS ok_lines"),
        expr("count_if(status NOT IN ('ok', 'skipped')) AS bad_lines"),
        expr("count_if(status = 'skipped') AS skipped_lines"),
        expr("coalesce(sum(item_cnt_day), 0d) AS units"),
    )


def stream_sales_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Ingest sales files as they arrive, and return line counts and total units per file.

    ``sales_csv_lines`` is either a path to raw files ending in ``.csv`` or a Parquet source of their lines. Valid lines
    are appended to ``landed_sales``, malformed lines to ``landed_sales_quarantine``, and per-batch counts to
    ``landed_files``.
    """
    retail = Retail(spark, source)
    output_dir = resolve_output_folder(spark, output)
    transforms = {
        "landed_sales": accepted,
        "landed_sales_quarantine": rejected,
        "landed_files": _count_lines_by_file,
    }
    tables = {name: Table(spark, f"{output_dir}/{name}") for name in transforms}
    if is_raw_csv := retail.is_csv("sales_csv_lines"):
        stream_df = with_file_split(
            read_file_stream(
                spark, retail.path("sales_csv_lines"), "text", "value string", batches
            )
        )
    else:
        stream_df = open_feed(retail, "sales_csv_lines", output_dir, batches)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = (
            to_numbered_lines(batch_df, first_id=batch_id * _LINE_IDS_PER_BATCH)
            if is_raw_csv
            else batch_df
        )
        with cached(parse_lines(lines_df, SALES_FILE_LAYOUT)) as parsed_df:
            for name, transform in transforms.items():
                append_once(tables[name], transform(parsed_df), batch_id)

    run_available_batches(stream_df, append_batch, output_dir, "landed_sales")
    file_stats_df = read_table_or_empty(tables["landed_files"], _LEDGER_SCHEMA)
    return file_stats_df.groupBy("file_name").agg(
        *[F.sum(name).alias(name) for name in file_stats_df.columns[1:]]
    )


def stream_answer_requests(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    last_month: int = LAST_MONTH,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Look up the forecast for each incoming request and append the results to ``answers`` as CSV files.

    Forecasts are three-month means per shop-item pair, computed once in ``pair_forecasts``. Unseen pairs default to 0.
    """
    retail = Retail(spark, source)
    output_dir = resolve_output_folder(spark, output)
    forecasts_table = Table(spark, f"{output_dir}/pair_forecasts")
    if not forecasts_table.exists:
        forecasts_table.replace(recent_mean(retail.sales, 3, last_month))
    responses_dir = Location(spark, f"{output_dir}/answers")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        joined_df = join_lookup(
            batch_df,
            prefilter_by_keys(forecasts_table.read(), batch_df, PAIR_KEYS),
            PAIR_KEYS,
            spread_by="id",
        )
        responses_df = joined_df.select(
            "id", isnotnull(FORECAST_COL).alias("is_seen"), FORECAST_COL
        ).fillna({FORECAST_COL: 0.0})
        append_csv_batch(responses_df, responses_dir.path, batch_id)

    run_available_batches(
        open_feed(retail, "forecast_requests", output_dir, batches),
        append_batch,
        output_dir,
        "answers",
    )
    reader = spark.read.options(**CSV_OPTIONS).schema(
        f"id bigint, is_seen boolean, {FORECAST_COL} double"
    )
    return reader.csv([responses_dir.path] if responses_dir.exists() else []).drop(
        "batch"
    )
