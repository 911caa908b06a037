"""Test that table maintenance jobs are idempotent and recover from interrupted runs."""

from datetime import datetime, timezone

import pytest

from tests.support import (
    assert_matches_sql,
    run_query,
    rows,
    stop_at_publish,
    write_inputs,
)
from tillcast.operators.updates import with_origin
from tillcast.plans.maintain.catalog import upsert_catalog
from tillcast.plans.maintain.month_end import roll_window_forward
from tillcast.plans.maintain.totals import (
    MergedTotals,
    backfill_monthly_totals,
    merge_new_sales,
)
from tillcast.plans.prepare.loading import load_sales_csv
from tillcast.sources.inputs import Inputs
from tillcast.sources.schemas import InputError
from tillcast.sources.tables import Table

BOOKED_AT = datetime(2023, 11, 5, tzinfo=timezone.utc)


def months_written_after(table, version):
    return [
        month
        for (month,) in rows(
            table.read(after_version=version).select("date_block_num").distinct()
        )
    ]


def test_backfill_resumes_after_completed_months_and_reprocesses_requested_month(
    spark, messy, tmp_path
):
    with stop_at_publish("monthly_totals", after=1):
        backfill_monthly_totals(spark, messy, str(tmp_path))
    result = backfill_monthly_totals(spark, messy, str(tmp_path), redo=[7])
    assert_matches_sql(result, messy, "backfill_monthly_totals")
    assert months_written_after(Table(spark, f"{tmp_path}/monthly_totals"), 1) == [
        7,
        *range(12, 34),
    ]

    rejected = Table(spark, f"{tmp_path}/outside_history").read().toPandas()
    assert set(rejected.reason) == {"null_key", "null_month", "month_out_of_range"}
    expected = run_query(
        messy, "SELECT row_no FROM sales_train EXCEPT SELECT row_no FROM history"
    )
    assert sorted(rejected.row_no) == sorted(expected.row_no)


def test_merge_interrupted_between_ledger_and_totals_applies_sales_exactly_once(
    spark, messy, tmp_path
):
    with stop_at_publish("merged_totals", after=1):
        merge_new_sales(spark, messy, str(tmp_path), batches=3)
    assert_matches_sql(
        merge_new_sales(spark, messy, str(tmp_path)), messy, "merge_new_sales"
    )


def test_overlapping_batches_are_deduplicated_and_rewrite_only_affected_months(
    spark, messy, tmp_path
):
    data = Inputs(spark, messy)
    store = MergedTotals(spark, str(tmp_path))
    store.start(data.sales)
    for batch_filter in ("sale_no >= 100", "sale_no < 200", "sale_no >= 100"):
        store.merge(data.new_sales.where(batch_filter))
    assert_matches_sql(with_origin(store.totals.read()), messy, "merge_new_sales")
    assert months_written_after(store.totals, 1) == [20, 33, 34]


def test_window_advances_once_per_month_and_adds_late_sales_before_clipping(
    spark, tmp_path
):
    new_sales = [
        (1, None, 33, 1, 1, 1.0, -3.0, BOOKED_AT),
        (2, None, 34, 2, 2, 1.0, 4.0, BOOKED_AT),
    ]
    november_dir = write_inputs(
        tmp_path / "november",
        sales_train=[(0, None, 33, 1, 1, 1.0, 25.0)],
        new_sales=new_sales,
    )
    new_sales += [
        (3, None, 33, 1, 1, 1.0, -4.0, BOOKED_AT),
        (4, None, 35, 3, 3, 1.0, 1.0, BOOKED_AT),
    ]
    december_dir = write_inputs(tmp_path / "december", new_sales=new_sales)
    output_dir = str(tmp_path / "out")
    columns = ["shop_id", "is_new", "lag_2", "lag_1", "label"]

    expected_november = [(1, False, 0, 20, 0), (2, True, 0, 0, 4)]
    assert (
        rows(roll_window_forward(spark, november_dir, output_dir).select(columns))
        == expected_november
    )
    assert (
        rows(roll_window_forward(spark, november_dir, output_dir).select(columns))
        == expected_november
    )
    with stop_at_publish("rolled_window"):
        roll_window_forward(spark, december_dir, output_dir, closing_month=35)
    assert (
        rows(Table(spark, f"{output_dir}/rolled_window").read().select(columns))
        == expected_november
    )
    december_df = roll_window_forward(spark, december_dir, output_dir, closing_month=35)
    assert rows(december_df.select(columns)) == [
        (1, False, 18, 0, 0),
        (2, False, 0, 4, 0),
        (3, True, 0, 0, 1),
    ]
    with pytest.raises(ValueError, match="ends with month 35"):
        roll_window_forward(spark, december_dir, output_dir, closing_month=37)


def test_rerunning_month_close_includes_late_data_and_matches_full_rebuild(
    spark, tmp_path
):
    sales = [(10, None, 33, 1, 1, 1.0, 25.0)]
    new_sales = [(1, None, 34, 1, 1, 1.0, 2.0, BOOKED_AT)]
    output_dir = str(tmp_path / "out")
    roll_window_forward(
        spark,
        write_inputs(tmp_path / "first", sales_train=sales, new_sales=new_sales),
        output_dir,
    )
    new_sales += [
        (2, None, 34, 1, 1, 1.0, 4.0, BOOKED_AT),
        (3, None, 33, 1, 1, 1.0, -7.0, BOOKED_AT),
    ]
    new_sales += [(4, None, 34, 2, 2, 1.0, 1.0, BOOKED_AT)]
    sales += [(11, None, 32, 3, 3, 1.0, 5.0), (12, None, 34, 4, 4, 1.0, 3.0)]
    updated_dir = write_inputs(
        tmp_path / "later", sales_train=sales, new_sales=new_sales
    )
    result = roll_window_forward(spark, updated_dir, output_dir)
    expected = [
        (1, False, 0, 18, 6),
        (2, True, 0, 0, 1),
        (3, False, 5, 0, 0),
        (4, True, 0, 0, 3),
    ]
    assert (
        rows(result.select("shop_id", "is_new", "lag_2", "lag_1", "label")) == expected
    )
    assert_matches_sql(
        roll_window_forward(spark, updated_dir, output_dir),
        updated_dir,
        "roll_window_forward",
    )
    assert Table(spark, f"{output_dir}/rolled_window").version == 2

    out_of_order_dir = write_inputs(
        tmp_path / "slipped", sales_train=[*sales, (5, None, 30, 1, 1, 1.0, 1.0)]
    )
    with pytest.raises(InputError, match="not numbered after 12"):
        roll_window_forward(spark, out_of_order_dir, output_dir)


def test_catalog_upsert_ignores_replayed_and_stale_files(spark, messy, tmp_path):
    output_dir = str(tmp_path / "out")
    initial_rows = rows(upsert_catalog(spark, messy, output_dir).drop("outcome"))
    quarantine_df = Table(spark, f"{output_dir}/catalog_quarantine").read()
    assert rows(quarantine_df.select("status")) == [
        ("bad_shape",),
        ("bad_value",),
        ("no_item_id",),
    ]
    stale_dir = write_inputs(
        tmp_path / "stale", item_csv_lines=[(-1, "old.csv", 1, "Устаревшее,3,1")]
    )
    for source in (messy, stale_dir):
        assert rows(upsert_catalog(spark, source, output_dir)) == [
            (*item, "unchanged") for item in initial_rows
        ]


def test_csv_load_is_idempotent_and_quarantines_raw_lines(spark, messy, tmp_path):
    load_sales_csv(spark, messy, str(tmp_path))
    assert_matches_sql(
        load_sales_csv(spark, messy, str(tmp_path)), messy, "load_sales_csv"
    )
    quarantined = rows(Table(spark, f"{tmp_path}/loaded_sales_quarantine").read())
    assert quarantined[0] == (27, "file_1.csv", 1, "d;25;1;7;1;1", "bad_shape")
