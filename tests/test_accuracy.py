"""Check that models with default settings beat simple baselines on the held-out month of the sample retail data."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from tests.support import get_data_dir, run_query, rmse
from tillcast.plans.forecast import fitted
from tillcast.plans.maintain.month_end import monthly_retrain

PAIR_KEYS = ["shop_id", "item_id"]


def parametrize_job(job):
    return pytest.mark.parametrize("result", [job], indirect=True, ids=[job.__name__])


@pytest.fixture(scope="module")
def sample():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def running_fits(request, spark, sample):
    """Run the selected jobs concurrently, because training on a small dataset leaves most cores idle."""
    selected_jobs = [
        item.callspec.params["result"]
        for item in request.session.items
        if "running_fits" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        job: pool.submit(lambda job: job(spark, sample).toPandas(), job)
        for job in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_fits):
    return running_fits[request.param].result()


@pytest.fixture(scope="module")
def pairs(sample):
    return run_query(
        sample,
        """SELECT shop_id, item_id, last_month AS label, coalesce(actual, 0) AS actual
           FROM levels LEFT JOIN actuals USING (shop_id, item_id)""",
    )


@pytest.fixture(scope="module")
def requests(sample):
    return run_query(
        sample,
        """SELECT id, last_month IS NOT NULL AS is_seen, coalesce(actual, 0) AS actual, coalesce(mean_3, 0) AS mean_3
           FROM forecast_requests LEFT JOIN levels USING (shop_id, item_id)
           LEFT JOIN actuals USING (shop_id, item_id)""",
    )


def merge_one_to_one(left_df, right_df, join_keys):
    merged_df = left_df.merge(right_df, on=join_keys, validate="1:1")
    assert len(merged_df) == len(left_df) == len(right_df)
    return merged_df


@parametrize_job(monthly_retrain)
def test_retrained_forecasts_correlate_with_last_closed_month(result):
    assert result.item_cnt_month.corr(result.lag_1) > 0.4
    assert 0.5 < result.item_cnt_month.mean() / result.lag_1.mean() < 2


@parametrize_job(fitted.forecast_per_category)
def test_category_models_beat_category_means(result, pairs):
    merged_df = merge_one_to_one(result, pairs, PAIR_KEYS)
    category_means = merged_df.groupby(
        "item_category_id", dropna=False
    ).label.transform("mean")
    assert rmse(merged_df.item_cnt_month, merged_df.actual) < rmse(
        category_means, merged_df.actual
    )


@parametrize_job(fitted.unseen_pair_scores)
def test_unseen_pairs_with_high_scores_sell_more(result, requests):
    low_score_sales, high_score_sales = np.array_split(
        result.merge(requests, on="id").sort_values("score").actual.to_numpy(), 2
    )
    assert high_score_sales.mean() > 1.3 * low_score_sales.mean()


@parametrize_job(fitted.item_demand_clusters)
def test_clusters_are_compact_and_items_are_assigned_to_nearest_centroid(
    result, sample
):
    items = run_query(
        sample,
        """SELECT item_id, list(units ORDER BY date_block_num) AS totals
           FROM (SELECT item_id, date_block_num, sum(clipped_units) AS units FROM series GROUP BY ALL)
           GROUP BY ALL HAVING sum(units) > 0""",
    )
    merged_df = merge_one_to_one(result, items, "item_id")
    profiles = np.stack(merged_df.totals) / merged_df.total_units.to_numpy()[:, None]
    cluster_ids, assignments = np.unique(merged_df.cluster_id, return_inverse=True)
    centroids = np.stack(
        [
            profiles[assignments == cluster].mean(axis=0)
            for cluster in range(len(cluster_ids))
        ]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        cluster_ids.tolist() == merged_df.groupby("cluster_id").item_id.min().tolist()
    )
    assert len(cluster_ids) <= 8
    np.testing.assert_allclose(profiles.sum(axis=1), 1)
    np.testing.assert_allclose(
        merged_df.squared_distance,
        distances[np.arange(len(assignments)), assignments],
        atol=1e-12,
    )
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.95
    assert (
        merged_df.squared_distance.sum()
        <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
