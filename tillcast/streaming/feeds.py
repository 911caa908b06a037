"""Helpers for reading file streams and writing them to versioned tables with exactly-once semantics."""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.operators.history import deduplicate_bookings
from tillcast.operators.sizing import get_source_bytes, estimate_partition_count
from tillcast.sources.csv_files import (
    STRICT_CSV_OPTIONS,
    read_csv_header,
    cast_to_schema,
)
from tillcast.sources.inputs import Inputs
from tillcast.sources.locations import Location
from tillcast.sources.schemas import TABLE_SCHEMAS, InputError, conform_to_schema
from tillcast.sources.scratch import is_local
from tillcast.sources.tables import Table

# Target number of micro-batches for processing a backlog of files.
DEFAULT_BATCHES = 3

# Approximate input size per staged file, so that each micro-batch is read by multiple tasks.
_STAGED_FILE_BYTES = 1 << 20

# Bookings can arrive arbitrarily late, so state never expires. RocksDB keeps it off-heap, and changelog
# checkpointing makes checkpoint cost scale with batch size rather than state size.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def open_feed(
    inputs: Inputs, table_name: str, output_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Read the input ``table_name`` as a stream with its declared schema.

    A directory or glob of Parquet or CSV files is monitored in place for new files. A single file cannot be split
    across micro-batches, so it is staged once as multiple files under ``output_dir`` and must not change afterwards.
    """
    spark = inputs.spark
    path = inputs.path(table_name)
    schema = TABLE_SCHEMAS[table_name]
    if Location(spark, path).is_file():
        return read_file_stream(
            spark,
            _stage_single_file(inputs, table_name, output_dir, batches),
            "parquet",
            schema,
            batches,
        )
    has_files = bool(spark.read.text(path).inputFiles())
    if inputs.is_csv(table_name):
        csv_schema = read_csv_header(spark, path) if has_files else schema
        raw_df = read_file_stream(
            spark,
            path,
            "csv",
            csv_schema,
            batches,
            multiLine=inputs.is_multi_line(table_name),
            **STRICT_CSV_OPTIONS,
        )
        return conform_to_schema(cast_to_schema(raw_df, schema), table_name)
    if has_files:
        # Validate the file schema first, since the declared schema would silently read missing columns as nulls.
        conform_to_schema(spark.read.parquet(path), table_name)
    return read_file_stream(spark, path, "parquet", schema, batches)


def _stage_single_file(
    inputs: Inputs, table_name: str, output_dir: str, batches: int
) -> str:
    """Repartition a single input file into a staging directory and return that directory's path.

    Raise ``InputError`` if the file has changed since staging, because the stream cannot identify the new rows.
    """
    staging_table = Table(inputs.spark, f"{output_dir}/feeds/{table_name}")
    file_metadata = Location(inputs.spark, inputs.path(table_name)).size_and_time()
    if not staging_table.exists:
        rows = inputs.table(table_name)
        files_per_batch = min(
            1 + get_source_bytes(rows) // (batches * _STAGED_FILE_BYTES),
            estimate_partition_count(rows),
        )
        staging_table.replace(
            rows.repartition(batches * files_per_batch), source_file=file_metadata
        )
    elif staging_table.notes.get("source_file") != file_metadata:
        raise InputError(
            f"{table_name}: the file has changed since this stream read it; deliver new files into a folder"
        )
    return staging_table.folders[0]


def read_file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    batches: int,
    **options: object,
) -> DataFrame:
    """Stream the files under ``path``, processing the current backlog in at most ``batches`` micro-batches."""
    files_per_batch = max(
        1, math.ceil(len(spark.read.text(path).inputFiles()) / batches)
    )
    return spark.readStream.load(
        path, file_format, schema, maxFilesPerTrigger=files_per_batch, **options
    )


def open_bookings(
    inputs: Inputs, output_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Read the ``new_sales`` stream, deduplicated by ``sale_no`` across all micro-batches.

    Streaming deduplication has no partial aggregation step, so each Arrow batch is deduplicated before the shuffle.
    Otherwise, a heavily redelivered sale would cause skew and overload one task.
    """
    sales_df = open_feed(inputs, "new_sales", output_dir, batches)
    return deduplicate_bookings(
        sales_df.mapInArrow(_deduplicate_chunks, sales_df.schema)
    )


def _deduplicate_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        _, first_indices = np.unique(
            chunk.column("sale_no").to_numpy(), return_index=True
        )
        yield chunk.take(first_indices)


def run_available_batches(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    checkpoint_name: str,
) -> None:
    """Process all available data from the last checkpoint, passing new or updated rows to ``handle_batch``."""
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
    )
    spark = stream_df.sparkSession
    settings = dict(_STATE_STORE_SETTINGS)
    if is_local(spark):
        # Each batch commits one state store per shuffle partition, so the default of 200 is excessive in local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _use_default_settings(spark, settings):
        query = writer.option(
            "checkpointLocation", f"{output_dir}/checkpoints/{checkpoint_name}"
        ).start()
    query.awaitTermination()


def append_once(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Idempotently append a micro-batch's ``rows`` to ``table``.

    Spark replays a batch if the query stopped before committing it. The batch ID is committed with the rows to detect
    replays. A replayed batch is still written to a no-op sink, because streaming state only advances when it is read.
    """
    if table.notes.get("batch_id") == batch_id:
        rows.write.format("noop").mode("append").save()
    else:
        table.append(rows, batch_id=batch_id)


def read_table_or_empty(table: Table, schema: StructType | str) -> DataFrame:
    """Read the table, or return an empty DataFrame with ``schema`` if no batch has been written yet."""
    return table.read() if table.exists else table.spark.read.schema(schema).parquet()


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` not already set on the session. A stream retains the config it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
