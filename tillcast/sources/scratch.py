"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.locations import Location


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_folder = spark.conf.get("spark.checkpoint.dir", None)
        if configured_folder:
            sc.setCheckpointDir(configured_folder)
        elif is_local(spark):
            temp_folder = Location(
                spark, f"file://{tempfile.gettempdir()}"
            ).new_temporary_folder("tillcast")
            sc.setCheckpointDir(temp_folder.path)
        else:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if given, otherwise a new scratch folder that is deleted when the application exits."""
    if output is not None:
        return str(output).rstrip("/")
    return (
        Location(spark, get_shared_folder(spark)).new_temporary_folder("scratch").path
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, giving downstream plans column pruning and accurate size stats."""
    spark = frame.sparkSession
    path = f"{resolve_output_folder(spark)}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Truncate the lineage of ``frame`` with a reliable checkpoint, preserving its partitions and their row order."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` on the executors for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
