"""Jobs that backfill the monthly totals and incrementally merge newly booked sales into them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds

from tillcast.defaults import LAST_MONTH, MONTH_COL, PAIR_KEYS
from tillcast.functions.measures import total_revenue
from tillcast.operators.history import (
    filter_sales_history,
    monthly_totals,
    months_through,
    deduplicate_bookings,
    outside_history,
)
from tillcast.operators.joins import KeyFilter
from tillcast.operators.updates import (
    merge_totals,
    compute_additive_totals,
    filter_new_bookings,
    with_origin,
)
from tillcast.sources.inputs import Inputs, Source
from tillcast.sources.scratch import resolve_output_folder
from tillcast.sources.tables import Table


def backfill_monthly_totals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    last_month: int = LAST_MONTH,
    redo: Sequence[int] = (),
    months_per_step: int = 12,
) -> DataFrame:
    """Publish ``monthly_totals``, partitioned by month, with the row count, units and revenue of each pair.

    Each step commits a batch of months along with the list of finished months, so a restart skips those unless they
    are in ``redo``. Sales excluded from history are written to ``outside_history`` with their ``row_no`` and reason.
    """
    sales = Inputs(spark, source).numbered_sales
    folder = resolve_output_folder(spark, output)
    table = Table(spark, f"{folder}/monthly_totals", partition_by=MONTH_COL)
    finished_months = set(table.notes.get("finished_months", ()))
    pending_months = [
        month
        for month in months_through(last_month)
        if month not in finished_months or month in redo
    ]
    if pending_months:
        Table(spark, f"{folder}/outside_history").replace(
            outside_history(sales, last_month)
        )
    for start in range(0, len(pending_months), months_per_step):
        batch_months = pending_months[start : start + months_per_step]
        batch_sales = filter_sales_history(
            sales, batch_months[-1], batch_months[0]
        ).filter(col(MONTH_COL).isin(batch_months))
        totals = monthly_totals(
            batch_sales, count("*").alias("sale_rows"), total_revenue().alias("revenue")
        )
        finished_months.update(batch_months)
        table.replace_partitions(
            _rebalance_by_month(
                totals.select(
                    *PAIR_KEYS,
                    MONTH_COL,
                    "sale_rows",
                    "units",
                    "clipped_units",
                    "revenue",
                )
            ),
            batch_months,
            finished_months=sorted(finished_months),
        )
    return table.read()


def _rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month to avoid small files. Unlike ``repartition``, this splits oversized partitions."""
    return df.hint("rebalance", MONTH_COL)


class MergedTotals:
    """Monthly totals and a ledger of the booked sales that have been merged into them.

    Each batch is deduplicated against the ledger, appended to it and then merged into the totals, which record the
    last ledger version applied. Both steps are idempotent and safe to interrupt.
    """

    def __init__(
        self, spark: SparkSession, folder: str, open_month: int = LAST_MONTH + 1
    ):
        self.open_month = open_month
        self.totals = Table(spark, f"{folder}/merged_totals", partition_by=MONTH_COL)
        self.ledger = Table(spark, f"{folder}/merged_sales")

    def start(self, sales: DataFrame) -> None:
        """Initialize the totals table from the exported sales if it does not exist."""
        if not self.totals.exists:
            totals = compute_additive_totals(
                filter_sales_history(sales, self.open_month), from_feed=False
            )
            self.totals.replace(_rebalance_by_month(totals), ledger_version=0)

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch from the feed, rewriting only the affected month partitions."""
        self.record(batch)
        self.fold()

    def record(self, batch: DataFrame) -> None:
        bookings = deduplicate_bookings(
            filter_sales_history(batch, self.open_month).select(
                "sale_no", *PAIR_KEYS, MONTH_COL, "units"
            )
        )
        self.ledger.append(
            filter_new_bookings(bookings, self.ledger.read())
            if self.ledger.exists
            else bookings
        )

    def fold(self) -> None:
        """Merge pending sales into the totals. Other rows in the affected partitions are copied without a shuffle."""
        pending_sales = self.ledger.read(
            after_version=self.totals.notes["ledger_version"]
        )
        affected_months = [
            month for (month,) in pending_sales.select(MONTH_COL).distinct().collect()
        ]
        if affected_months:
            existing_totals = self.totals.read().filter(
                col(MONTH_COL).isin(affected_months)
            )
            bloom_filter = KeyFilter(pending_sales, [*PAIR_KEYS, MONTH_COL])
            updated_totals = merge_totals(
                bloom_filter.passing(existing_totals),
                compute_additive_totals(pending_sales, from_feed=True),
            )
            merged_totals = bloom_filter.others(existing_totals).unionByName(
                _rebalance_by_month(updated_totals)
            )
            self.totals.replace_partitions(
                merged_totals, affected_months, ledger_version=self.ledger.version
            )


def merge_new_sales(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    last_month: int = LAST_MONTH,
    batches: int = 2,
) -> DataFrame:
    """Merge the new sales feed into ``merged_totals``, in ``batches`` that cover equal intervals of booking time.

    Each total is labelled ``kept``, ``inserted`` or ``updated``. Each sale is counted exactly once, even if it is
    redelivered within or across batches or runs.
    """
    inputs = Inputs(spark, source)
    store = MergedTotals(spark, resolve_output_folder(spark, output), last_month + 1)
    store.start(inputs.sales)
    booked_ts = unix_seconds("booked_at")
    min_ts, max_ts = inputs.new_sales.agg(F.min(booked_ts), F.max(booked_ts)).first()
    if min_ts is not None:
        boundaries = [
            f"timestamp_seconds({min_ts + (max_ts + 1 - min_ts) * i // batches})"
            for i in range(batches + 1)
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            store.merge(
                inputs.new_sales.filter(f"booked_at >= {start} AND booked_at < {end}")
            )
    return with_origin(store.totals.read())
