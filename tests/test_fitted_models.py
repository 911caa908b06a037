"""Compare the linear, matrix factorization and clustering models with NumPy references on the same data."""

import numpy as np
import pytest

from tests.support import (
    LARGE_DATA_CONF,
    run_query,
    rows,
    make_isolated_session,
    write_inputs,
)
from tillcast.models.alternating import unseen_pair_affinity
from tillcast.models.linear import category_regressions
from tillcast.plans.forecast import fitted
from tillcast.plans.forecast.rules import intermittent_forecast
from tillcast.plans.retail import Retail

PAIR_KEYS = ["shop_id", "item_id"]


@pytest.fixture(scope="module")
def pairs(messy):
    return run_query(
        messy,
        """SELECT shop_id, item_id, item_category_id, first_month, list(clipped_units ORDER BY date_block_num) AS totals
           FROM series LEFT JOIN item_lookup USING (item_id) GROUP BY ALL""",
    )


def fit_reference_ridge(features, labels, penalty):
    """Fit ridge regression by augmented least squares, adding one penalty row per non-intercept weight."""
    design = np.column_stack([np.ones(len(labels)), features])
    penalty_rows = np.sqrt(penalty) * np.eye(design.shape[1])[1:]
    return np.linalg.lstsq(
        np.vstack([design, penalty_rows]),
        np.concatenate([labels, np.zeros(len(penalty_rows))]),
    )[0]


def test_lag_model_matches_reference_ridge(spark, messy, pairs):
    targets = [
        (pair.totals, t)
        for pair in pairs.itertuples()
        for t in range(12, 34)
        if t > pair.first_month
    ]
    examples = np.array([totals[t - 12 : t + 1][::-1] for totals, t in targets])
    result = fitted.linear_lag_model(spark, messy).toPandas()
    assert result.term.tolist() == [
        "intercept",
        *[f"lag_{lag}" for lag in range(1, 13)],
    ]
    assert set(result.examples) == {len(examples)}
    np.testing.assert_allclose(
        result.coefficient,
        fit_reference_ridge(examples[:, 1:], examples[:, 0], 1.0),
        atol=1e-9,
    )


def test_category_forecast_uses_regression_or_falls_back_to_mean(spark, messy, pairs):
    data = Retail(make_isolated_session(spark, LARGE_DATA_CONF), messy)
    result = category_regressions(
        data.sales, data.categorised_items, min_pairs=17, penalty=3.0
    ).toPandas()
    joined = pairs.merge(result, on=[*PAIR_KEYS, "item_category_id"], validate="1:1")
    assert len(joined) == len(pairs) == len(result)
    assert joined.category_pairs.min() < 17 <= joined.category_pairs.max()
    for _, category in joined.groupby("item_category_id", dropna=False):
        totals = np.stack(category.totals)
        weights = fit_reference_ridge(totals[:, :33], totals[:, 33], 3.0)
        expected = (
            weights[0] + totals[:, 1:] @ weights[1:]
            if len(totals) >= 17
            else totals[:, 33].mean()
        )
        assert set(category.category_pairs) == {len(totals)}
        np.testing.assert_allclose(
            category.item_cnt_month, np.clip(expected, 0, 20), atol=1e-8
        )


def test_intermittent_forecast_matches_reference_recurrence(spark, messy, pairs):
    result = intermittent_forecast(spark, messy).toPandas().merge(pairs, on=PAIR_KEYS)
    for pair in result.itertuples():
        size, *later_totals = np.trim_zeros(pair.totals, "f")
        probability = 1.0
        for units in later_totals:
            size, probability = (
                (0.9 * size + 0.1 * units, 0.8 * probability + 0.2)
                if units > 0
                else (size, 0.8 * probability)
            )
        assert (pair.sale_size, pair.sale_chance) == pytest.approx((size, probability))


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_affinity_matches_truncated_svd_of_demand_matrix(spark, messy, settings):
    demand = run_query(
        messy,
        "SELECT shop_id, item_id, ln(1 + sum(clipped_units)) AS demand FROM cells GROUP BY ALL",
    )
    matrix = demand.pivot(index="shop_id", columns="item_id", values="demand").fillna(0)
    left, singular_values, right = np.linalg.svd(matrix)
    matrix[:] = singular_values[0] * np.outer(left[:, 0], right[0])
    unseen = run_query(
        messy,
        """FROM forecast_requests ANTI JOIN history USING (shop_id, item_id)
           WHERE shop_id IN (SELECT shop_id FROM history) AND item_id IN (SELECT item_id FROM history)""",
    )
    data = Retail(make_isolated_session(spark, settings), messy)
    result = unseen_pair_affinity(
        data.requests, data.sales, factors=1, decay=1.0
    ).toPandas()
    assert sorted(result.id) == sorted(unseen.id)
    np.testing.assert_allclose(
        result.score,
        [matrix.at[shop, item] for shop, item in result[PAIR_KEYS].values],
        atol=1e-3,
    )


def test_demand_clustering_is_scale_invariant(spark, tmp_path):
    item_sales = [
        (5, 0, 1.0),
        (2**40, 0, 900.0),
        (-3, 7, 2.0),
        (-3, 8, 2.0),
        (9, 7, 1.0),
        (9, 8, 1.0),
        (4, 1, -1.0),
    ]
    sales = [
        (n, None, month, 1, item, None, units)
        for n, (item, month, units) in enumerate([*item_sales, (None, 1, 1.0)])
    ]
    result = fitted.item_demand_clusters(
        spark, write_inputs(tmp_path, sales_train=sales)
    )
    assert rows(result) == [
        (-3, 4, -3, 0),
        (5, 1, 5, 0),
        (9, 2, -3, 0),
        (2**40, 20, 5, 0),
    ]


@pytest.mark.parametrize(
    "job",
    [
        fitted.linear_lag_model,
        fitted.forecast_per_category,
        fitted.unseen_pair_scores,
        fitted.item_demand_clusters,
    ],
)
def test_empty_history_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
