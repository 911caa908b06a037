"""Record each row's position in its source text files as a column, since Spark does not preserve row order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from tillcast.sources.scratch import materialize

_SPLIT_COLUMNS = ["_file", "_start"]


def with_file_split(scan_df: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each row of a batch or streaming file scan."""
    return scan_df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.file_block_start AS _start"
    )


def with_row_positions(scan_df: DataFrame) -> DataFrame:
    """Add zero-based row indexes: ``_position`` across all files in name order and ``_file_position`` per file.

    Expects the output of ``with_file_split``. Rows are consecutive within a split, so only one summary row per split
    is sorted, which avoids a full sort.
    """
    indexed_df = materialize(
        scan_df.withColumn("_serial", monotonically_increasing_id())
    )
    split_stats_df = indexed_df.groupBy(*_SPLIT_COLUMNS).agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    offsets_df = split_stats_df.select(
        *_SPLIT_COLUMNS,
        (F.sum("_rows").over(Window.orderBy(*_SPLIT_COLUMNS)) - 1 - col("_last")).alias(
            "_shift"
        ),
        (
            F.sum("_rows").over(Window.partitionBy("_file").orderBy("_start"))
            - 1
            - col("_last")
        ).alias("_file_shift"),
    )
    return indexed_df.join(materialize(offsets_df), _SPLIT_COLUMNS).withColumns(
        {
            "_position": expr("_serial + _shift"),
            "_file_position": expr("_serial + _file_shift"),
        }
    )


def to_numbered_lines(text_df: DataFrame, first_id: int = 0) -> DataFrame:
    """Return ``(line_id, file_name, line_no, line_text)`` rows from a text scan annotated by ``with_file_split``."""
    return with_row_positions(text_df).selectExpr(
        f"{first_id} + _position AS line_id",
        "url_decode(replace(substring_index(_file, '/', -1), '+', '%2B')) AS file_name",
        "int(_file_position + 1) AS line_no",
        "value AS line_text",
    )
