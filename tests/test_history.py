"""Property-based tests for the monthly sales history."""

import math
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import make_input_df, rows
from tillcast.operators.history import (
    clip_months,
    get_first_sales_with_history,
    filter_sales_history,
    pivot_months,
)
from tillcast.operators.windows import build_lag_window

LAST_TEST_MONTH = 3
KEY_STRATEGY = st.sampled_from([1, 1, 2, 2**40, None])
SALES_STRATEGY = st.lists(
    st.tuples(
        st.none() | st.integers(-1, LAST_TEST_MONTH + 1),
        KEY_STRATEGY,
        KEY_STRATEGY,
        st.integers(-30, 30).map(float)
        | st.sampled_from([None, math.nan, math.inf, 0.5]),
    ),
    min_size=25,
)
hypothesis_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def make_sales_df(spark, sales):
    records = [
        (-n, f"sale {n}", month, shop, item, 1.0, units)
        for n, (month, shop, item, units) in enumerate(sales)
    ]
    return make_input_df(spark, "sales_train", records)


@hypothesis_settings
@given(SALES_STRATEGY, st.integers(1, 5))
def test_totals_and_first_sales_match_reference_for_any_partitioning(
    spark, sales, num_partitions
):
    totals = defaultdict(lambda: [0.0] * (LAST_TEST_MONTH + 1))
    first_sales = {}
    for n, (month, *pair, units) in enumerate(sales):
        if None not in pair and month in range(LAST_TEST_MONTH + 1):
            totals[tuple(pair)][month] += (
                units if units is not None and math.isfinite(units) else 0
            )
            first_sales[tuple(pair)] = f"sale {n}"
    result = get_first_sales_with_history(
        make_sales_df(spark, sales).repartition(num_partitions), LAST_TEST_MONTH
    )
    expected = sorted(
        (first_sales[pair], *pair, *monthly_totals)
        for pair, monthly_totals in totals.items()
    )
    assert rows(result.drop("date_block_num", "item_price", "item_cnt_day")) == expected


@hypothesis_settings
@given(SALES_STRATEGY)
def test_scoring_lags_shift_training_lags_by_one_month_and_clipping_is_idempotent(
    spark, sales
):
    wide_df = pivot_months(
        filter_sales_history(make_sales_df(spark, sales), LAST_TEST_MONTH),
        range(LAST_TEST_MONTH + 1),
    )
    training_df = build_lag_window(
        wide_df, LAST_TEST_MONTH, LAST_TEST_MONTH, labelled=True, keep=[]
    )
    scoring_df = build_lag_window(
        clip_months(wide_df, range(LAST_TEST_MONTH + 1)),
        LAST_TEST_MONTH + 1,
        LAST_TEST_MONTH,
        labelled=False,
        keep=[],
    )
    assert scoring_df.columns == training_df.columns[:-1]
    assert rows(scoring_df) == rows(training_df.drop(f"lag_{LAST_TEST_MONTH}"))
