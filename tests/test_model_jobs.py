"""Test the tree model jobs on inputs with a known synthetic signal and on inputs with no history."""

from unittest import mock

import numpy as np
import pytest

from tests.chains import synthetic_units
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_table,
    rows,
    run_sql,
    make_isolated_session,
    stop_at_publish,
)
from tillcast.models.boosting import TreeSettings
from tillcast.models.demand import DemandRegressor
from tillcast.models.pooled import build_pooled_examples
from tillcast.plans.maintain.month_end import monthly_retrain
from tillcast.plans.retail import Retail
from tillcast.sources.tables import Table
from tillcast.sqlspec import with_shared_ctes

FAST_TREE_SETTINGS = TreeSettings(
    trees=4, learning_rate=0.5, max_leaves=8, feature_fraction=1.0, min_leaf_rows=2
)
PAIRS = [(shop, item) for shop in range(6) for item in range(30)]
EXPECTED_FORECASTS = [synthetic_units(*pair, 34) for pair in PAIRS] + [0.0] * 3


def forbid_training():
    return mock.patch.object(
        DemandRegressor, "fit", side_effect=AssertionError("trained again")
    )


def test_pooled_features_average_requested_pairs_over_prior_months_only(spark, messy):
    keys_by_level = {
        "pair": "shop_id, item_id",
        "item": "item_id",
        "shop": "shop_id",
        "category": "item_category_id",
    }
    mean_exprs = [
        f"if({keys.split(',')[0]} IS NULL, 0, avg(list_avg(totals[t - {span - 1}:t])) OVER (PARTITION BY t, {keys}))"
        f" AS {level}_mean_{span}"
        for level, keys in keys_by_level.items()
        for span in (1, 3, 12)
    ]
    expected_sql = f"""
        WITH pairs AS (
            SELECT shop_id, item_id, list(clipped_units ORDER BY date_block_num) AS sold FROM series GROUP BY ALL
        )
        SELECT shop_id, item_id, t AS target_month, {", ".join(mean_exprs)},
               if(launch < t, t - launch, NULL) AS item_age, totals[t + 1] AS label
        FROM (
            SELECT *, coalesce(sold, repeat([0.0], 34)) AS totals, unnest([31, 32, 33, 34]) AS t
            FROM (SELECT DISTINCT shop_id, item_id FROM forecast_requests WHERE shop_id + item_id IS NOT NULL)
            LEFT JOIN pairs USING (shop_id, item_id) LEFT JOIN item_lookup USING (item_id)
            LEFT JOIN (SELECT item_id, min(date_block_num) AS launch FROM history GROUP BY ALL) USING (item_id)
        )"""
    data = Retail(make_isolated_session(spark, LARGE_DATA_CONF), messy)
    examples_df = build_pooled_examples(
        data.requests, data.sales, data.categorised_items
    )
    assert_same_table(
        examples_df.toArrow(), run_sql(messy, with_shared_ctes(expected_sql))
    )


def test_retraining_resumes_from_incomplete_stage_and_preserves_earlier_months(
    spark, planted, tmp_path
):
    previous_df = monthly_retrain(
        spark, planted, str(tmp_path), closing_month=33, settings=FAST_TREE_SETTINGS
    )
    with stop_at_publish("forecasts"):
        monthly_retrain(spark, planted, str(tmp_path), settings=FAST_TREE_SETTINGS)
    assert not Table(spark, f"{tmp_path}/target_month_35/forecasts").exists
    with forbid_training():
        resumed_df = monthly_retrain(spark, {}, str(tmp_path))
    for result, month in ((previous_df, 34), (resumed_df, 35)):
        expected = [
            (
                *pair,
                month,
                synthetic_units(*pair, month - 1),
                synthetic_units(*pair, month),
            )
            for pair in PAIRS
        ]
        np.testing.assert_allclose(rows(result), expected)
