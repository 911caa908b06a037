"""Test that sketch estimates stay within their error bounds, including on inputs too large for exact mode."""

import numpy as np
import pytest

from tests.support import (
    LARGE_DATA_CONF,
    run_query,
    make_isolated_session,
    write_inputs,
)
from tillcast.plans.report.estimates import (
    approx_assortment,
    approx_assortment_overlap,
    approx_sales_quantiles,
)


@pytest.fixture(scope="module")
def wide_ranges(tmp_path_factory):
    items_by_shop = {
        1: range(40_000),
        2: range(20_000, 70_000),
        3: range(500),
        4: range(100_000, 100_003),
        5: range(40_000),
    }
    pairs = [(shop, item) for shop, items in items_by_shop.items() for item in items]
    sales = [
        (n, None, item // 30_000 * 3, shop, item, 1 + item / 100, 1.0)
        for n, (shop, item) in enumerate(pairs)
    ]
    return write_inputs(tmp_path_factory.mktemp("ranges"), sales_train=sales)


@pytest.fixture(params=["messy", "wide_ranges", "empty"])
def case(request, spark):
    return make_isolated_session(
        spark, LARGE_DATA_CONF if request.param == "messy" else {}
    ), request.getfixturevalue(request.param)


def join_with_exact(estimates, exact, keys):
    estimates = estimates.toPandas()
    joined = estimates.merge(exact, on=keys, validate="1:1")
    assert len(joined) == len(estimates) == len(exact)
    return joined


def test_approx_distinct_item_count_is_within_five_percent(case):
    exact = run_query(
        case[1],
        """SELECT shop_id, date_block_num // 3 AS quarter_no, count(*) AS n, count(DISTINCT item_id) AS sold
           FROM history WHERE units > 0 GROUP BY CUBE (shop_id, quarter_no) HAVING n > 0""",
    )
    joined = join_with_exact(approx_assortment(*case), exact, ["shop_id", "quarter_no"])
    assert (joined.sale_rows == joined.n).all()
    assert (
        (joined.item_estimate - joined.sold).abs() <= np.maximum(0.05 * joined.sold, 2)
    ).all()


def test_approx_shop_overlap_is_within_five_points_of_exact_jaccard(case):
    exact = run_query(
        case[1],
        """WITH ranges AS (SELECT shop_id, list(DISTINCT item_id) AS sold FROM history WHERE units > 0 GROUP BY ALL)
           SELECT a.shop_id, b.shop_id AS other_shop_id,
                  len(list_intersect(a.sold, b.sold)) / list_unique(a.sold || b.sold) AS jaccard
           FROM ranges a JOIN ranges b ON a.shop_id < b.shop_id""",
    )
    joined = join_with_exact(
        approx_assortment_overlap(*case), exact, ["shop_id", "other_shop_id"]
    )
    assert joined.overlap.between(0, 1).all()
    assert ((joined.overlap - joined.jaccard).abs() <= 0.05).all()


def test_approx_percentiles_are_observed_values_within_rank_error_bound(case):
    exact = run_query(
        case[1],
        """SELECT item_category_id, measure, list(x) AS xs, unnest([1, 25, 50, 75, 95, 99]) AS pct
           FROM (SELECT item_id, 'price' AS measure, item_price AS x FROM history WHERE has_price
                 UNION ALL SELECT item_id, 'monthly_units', units FROM cells)
           LEFT JOIN item_lookup USING (item_id) GROUP BY item_category_id, measure""",
    )
    joined = join_with_exact(
        approx_sales_quantiles(*case), exact, ["item_category_id", "measure", "pct"]
    )
    for row in joined.itertuples():
        assert row.value_count == len(row.xs)
        assert row.estimate in row.xs
        assert 100 * np.mean(row.xs < row.estimate) <= row.pct + 0.5
        assert 100 * np.mean(row.xs <= row.estimate) >= row.pct - 0.5
    grouped_estimates = (
        joined.sort_values("pct")
        .groupby(["item_category_id", "measure"], dropna=False)
        .estimate
    )
    assert grouped_estimates.is_monotonic_increasing.all()
