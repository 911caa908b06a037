"""Read typed inputs and write submissions as UTF-8 CSV files with a header row."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    upper,
    when,
)
from pyspark.sql.types import StructField, StructType

from tillcast.defaults import FORECAST_COL
from tillcast.sources.file_order import with_row_positions, with_file_split
from tillcast.sources.locations import Location

# Unlike Spark's default, quotes inside a field are escaped by doubling and backslashes are literal.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Fail on malformed lines and on headers that differ from the first file's.
STRICT_CSV_OPTIONS = {**CSV_OPTIONS, "mode": "FAILFAST", "enforceSchema": False}

# Maps header names used in exports to canonical column names.
HEADER_ALIASES = {"date": "sale_date", "ID": "id"}

# Case-insensitive tokens for a missing numeric value.
NULL_TOKENS = ("NA", "N/A", "NAN", "NULL", "NONE")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    position_col: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or folder and cast it to ``schema``. Columns are matched by header name, in any order.

    A malformed line fails the job; use ``tillcast.operators.lines`` for files known to be corrupt. If
    ``position_col`` is given but absent from the files, it is added as a zero-based row index in file order. Line
    breaks in quoted fields require ``multi_line``, which disables splitting so that each file is read by one task.
    """
    header_schema = read_csv_header(spark, path)
    raw_df = (
        spark.read.options(**STRICT_CSV_OPTIONS)
        .schema(header_schema)
        .csv(path, multiLine=multi_line)
    )
    if position_col and position_col not in header_schema.names:
        raw_df = with_row_positions(with_file_split(raw_df)).withColumnRenamed(
            "_position", position_col
        )
    return cast_to_schema(raw_df, schema)


def read_csv_header(spark: SparkSession, path: str) -> StructType:
    """Return an all-string schema from the first header row under ``path``."""
    return spark.read.options(**CSV_OPTIONS).csv(path).schema


def cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Select the ``schema`` columns present in a batch or streaming CSV scan and cast them to their declared types."""
    renamed_df = raw_df.withColumnsRenamed(HEADER_ALIASES)
    return renamed_df.select(
        *[
            _cast_column(field, renamed_df.schema[field.name])
            for field in schema
            if field.name in renamed_df.columns
        ]
    )


def _cast_column(target_field: StructField, source_field: StructField) -> Column:
    """Cast a column to its declared type, accepting the null tokens and ids like ``5.0`` found in DataFrame exports."""
    raw_col = col(source_field.name)
    if source_field.dataType == target_field.dataType:
        return raw_col
    return coalesce(
        raw_col.try_cast(target_field.dataType),
        regexp_replace(raw_col, r"\.0+\z", "").try_cast(target_field.dataType),
        when(
            ~upper(raw_col).isin(*NULL_TOKENS),
            raise_error(concat(lit(f"invalid {source_field.name}: "), raw_col)),
        ),
    ).alias(source_field.name)


def append_csv_batch(batch_df: DataFrame, folder: str, batch_id: int) -> None:
    """Write ``batch_df`` to ``folder/batch=<id>`` atomically. Idempotent: an existing batch is skipped."""
    target = Location(batch_df.sparkSession, f"{folder}/batch={batch_id}")
    if not target.exists():
        staging = Location(batch_df.sparkSession, f"{folder}/_draft-{uuid.uuid4().hex}")
        batch_df.write.options(**CSV_OPTIONS).csv(staging.path)
        staging.move_to(target)


def write_submission(
    forecasts_df: DataFrame, output: str, name: str = "submission"
) -> DataFrame:
    """Write ``id,item_cnt_month`` to the folder ``output/name`` and return the rows as read back.

    The part files, taken by name, are in id order. An earlier submission stays in place until the new one is
    complete and is then kept under ``output/earlier``.
    """
    spark = forecasts_df.sparkSession
    sorted_df = forecasts_df.select("id", FORECAST_COL).orderBy("id")
    path = Location(spark, output).publish(
        name, sorted_df.write.options(**CSV_OPTIONS).csv
    )
    return (
        spark.read.options(**CSV_OPTIONS)
        .schema(f"id bigint, {FORECAST_COL} double")
        .csv(path)
    )
