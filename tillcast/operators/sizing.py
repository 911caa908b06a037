"""Size and skew estimates for choosing an execution plan: broadcast eligibility and hot key detection.

They affect only how a result is computed, never the result itself.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, when, xxhash64
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tillcast.sources.scratch import materialize

# Assumed maximum ratio of in-memory size to compressed file size.
_COMPRESSION_RATIO = 10
# Minimum on-disk input size that justifies a separate task.
_MIN_TASK_BYTES = 8 << 20

# On-disk input size per aggregation task. The aggregation state needs tens of times as much memory.
GROUPING_BYTES_SETTING = "spark.tillcast.groupingTaskBytes"
GROUPING_BYTES = 4 << 20
# Sentinel that Spark reports for a source of unknown size.
_UNKNOWN_BYTES = 2**63 - 1

# A key with more rows than this session setting is split across several tasks.
HOT_KEY_ROWS_SETTING = "spark.tillcast.hotKeyRows"
HOT_KEY_ROWS = 200_000

# A key outside the 1,024 most frequent holds under 0.1% of the rows and gets no skew handling.
_MAX_HOT_KEYS = 1024
_SAMPLED_ROWS_PER_HOT_KEY = 100
# Hot key detection is skipped for inputs too small to contain a hot key at this row size.
_MIN_BYTES_PER_ROW = 8


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_source_bytes(df: DataFrame) -> int:
    """Return the total on-disk size of the sources of ``df``, using file listings without running a job."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Return a partition count for stages that AQE cannot size: the session setting, or fewer for small inputs."""
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        get_source_bytes(df) // _MIN_TASK_BYTES,
    )
    return min(num_partitions, get_shuffle_partitions(df))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_tiny(df: DataFrame) -> bool:
    return get_source_bytes(df) * _COMPRESSION_RATIO <= _get_broadcast_threshold(df)


def fits_broadcast(df: DataFrame, saves_shuffling: DataFrame | None = None) -> bool:
    """Whether ``table``, which has no more rows than its sources, fits ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's own estimate errs both ways: it takes compressed file sizes at face value, and it multiplies the sizes of
    joined tables. So unless its sources are tiny, the table's rows are counted. It is taken to be too large if that
    would mean reading a lot, or nearly as much as the other side of the join.
    """
    if _is_tiny(df):
        return True
    source_bytes = get_source_bytes(df)
    threshold = _get_broadcast_threshold(df)
    if source_bytes > threshold * _COMPRESSION_RATIO or (
        saves_shuffling is not None
        and 2 * source_bytes > get_source_bytes(saves_shuffling)
    ):
        return False
    return (df.selectExpr(f"sum({_row_size_sql(df)})").first()[0] or 0) <= threshold


def _row_size_sql(df: DataFrame) -> str:
    """Return a SQL expression that estimates the in-memory size of a row in bytes."""
    size_exprs = [f"{8 + 8 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return " + ".join(size_exprs)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize an aggregate of large inputs, so it is computed once and joins are planned on its actual size."""
    return df if _is_tiny(df) else materialize(df)


@dataclass(frozen=True)
class HotKeys:
    """Values of ``keys`` that are too frequent for one task. ``slices`` maps each key hash to its slice count."""

    keys: tuple[str, ...]
    slices: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.slices)

    @property
    def key_hash(self) -> Column:
        return xxhash64(*self.keys)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        is_hot = self.key_hash.isin(list(self.slices))
        return df.filter(~is_hot), df.filter(is_hot)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys by sampling the key columns in a single scan. Null counts as a key."""
    threshold = int(df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))
    if get_source_bytes(df) < threshold * _MIN_BYTES_PER_ROW:
        return HotKeys(tuple(keys), {})
    max_slices = 4 * get_shuffle_partitions(df)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_counts = (
        df.select(*keys).sample(fraction, seed=0).groupBy(xxhash64(*keys)).count()
    )
    top_keys = (
        key_counts.filter(col("count") > threshold * fraction)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    slices = {
        key_hash: min(max_slices, math.ceil(4 * count / (threshold * fraction)))
        for key_hash, count in top_keys
    }
    return HotKeys(tuple(keys), slices)


def estimate_grouping_tasks(df: DataFrame) -> int:
    """Return the number of fixed-size tasks for ``df``, or 0 to defer to Spark if its size is small or unknown."""
    source_bytes = _UNKNOWN_BYTES if df.isStreaming else get_source_bytes(df)
    num_tasks = math.ceil(
        source_bytes
        / int(df.sparkSession.conf.get(GROUPING_BYTES_SETTING, str(GROUPING_BYTES)))
    )
    if (
        source_bytes >= _UNKNOWN_BYTES
        or num_tasks <= df.sparkSession.sparkContext.defaultParallelism
    ):
        return 0
    # Use at least the session's partition count, because Spark reshuffles the join side with fewer partitions.
    return max(num_tasks, get_shuffle_partitions(df))


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a large ``df`` by ``keys`` into fixed-size tasks for high-cardinality aggregations.

    By default, Spark sizes these tasks by compressed bytes and core count, leaving millions of groups in each.
    Aggregations and windows whose keys include ``keys`` need no further shuffle unless there are hot keys. Those are
    salted across all tasks, and Spark merges the partial results.
    """
    if not (num_tasks := estimate_grouping_tasks(df)):
        return df
    hot_keys = find_hot_keys(df, keys)
    salt = (
        [when(hot_keys.key_hash.isin(list(hot_keys.slices)), xxhash64(*df.columns))]
        if hot_keys
        else []
    )
    return df.repartition(num_tasks, *keys, *salt)


def apply_sized_grouping(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``agg_fn``, which must group by at least ``keys``, in fixed-size tasks.

    A large result is partitioned by ``keys``. Unlike with ``spread``, this holds even if there are hot keys. Their
    rows are aggregated separately, starting map-side, so the other groups never go through a shuffle sized by the
    session settings.
    """
    if not (num_tasks := estimate_grouping_tasks(df)):
        return agg_fn(df)
    if not (hot_keys := find_hot_keys(df, keys)):
        return agg_fn(df.repartition(num_tasks, *keys))
    regular_rows, hot_rows = hot_keys.split(df)
    return (
        agg_fn(regular_rows.repartition(num_tasks, *keys))
        .unionByName(agg_fn(hot_rows))
        .repartition(num_tasks, *keys)
    )
