"""Input readers and path helpers for the corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.sizing import get_source_bytes
from tillcast.sources.schemas import InputError

# Text is expensive to process per byte, so repartitioning pays off when a table has fewer bytes per core than this.
_SMALL_BYTES_PER_CORE = 4 << 20
_MIN_TASK_BYTES = 1 << 20


def _table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet`` from any file system that Spark supports."""
    return spark.read.parquet(_table_path(folder, name))


def read_texts(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a text table, repartitioning it if it is too small for Spark to split across the cores."""
    df = read_table(spark, folder, name)
    num_cores = spark.sparkContext.defaultParallelism
    source_bytes = get_source_bytes(df)
    partitions = min(num_cores, source_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(partitions)
        if partitions > 1 and source_bytes < num_cores * _SMALL_BYTES_PER_CORE
        else df
    )


def files_digest(spark: SparkSession, folder: str, *names: str) -> int | None:
    """Hash the tables' file metadata to detect added, removed or rewritten files. File contents are not read."""
    paths = [_table_path(folder, name) for name in names]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(
            f"{name}: pass the folder of the tokenizers, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)
