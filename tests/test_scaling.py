"""Test that skew handling preserves results and that the main jobs' physical plans scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_table,
    get_data_dir,
    get_physical_plan,
    run_query,
    rows,
    make_isolated_session,
    write_inputs,
    written_plans,
)
from tillcast.operators.history import get_first_sales_with_history
from tillcast.operators.joins import KeyFilter, join_lookup
from tillcast.operators.ordering import (
    with_running_sum_by_key,
    with_global_running_totals,
)
from tillcast.operators.prices import find_constant_price_spells
from tillcast.operators.sizing import (
    GROUPING_BYTES_SETTING,
    HOT_KEY_ROWS_SETTING,
    HotKeys,
    find_hot_keys,
    get_source_bytes,
    spread,
)
from tillcast.plans.forecast import fitted
from tillcast.plans.forecast.rules import recent_mean_forecast
from tillcast.plans.prepare import steps
from tillcast.plans.prepare.features import (
    monthly_pivot,
    rolling_demand,
    training_window,
)
from tillcast.plans.prepare.lookups import join_sales_items
from tillcast.plans.report import demand, quality
from tillcast.sources.inputs import Inputs


@pytest.fixture(scope="module")
def large(spark):
    return make_isolated_session(
        spark, {**LARGE_DATA_CONF, "spark.sql.adaptive.enabled": "false"}
    )


@pytest.fixture(scope="module")
def skewed(large):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    return large.range(6000).selectExpr(
        "id", "CASE WHEN id < 2000 THEN 0 WHEN id < 4000 THEN id END AS k"
    )


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(large, skewed, how):
    lookup_df = large.range(3000).selectExpr("int(id) AS k", "id * 2 AS value")
    assert_same_table(
        join_lookup(skewed, lookup_df, "k", how, spread_by="id").toArrow(),
        skewed.join(lookup_df, "k", how).toArrow(),
    )


def test_salted_lookup_distributes_hot_and_null_keys(large, skewed):
    lookup_df = large.range(3000).selectExpr("id AS k", "id * 2 AS value")
    assert largest_partition_fraction(skewed.join(lookup_df, "k", "left")) > 1 / 3
    assert (
        largest_partition_fraction(join_lookup(skewed, lookup_df, "k", spread_by="id"))
        < 1 / 4
    )


def test_hot_key_running_sums_match_single_window(skewed):
    df = skewed.where("k IS NOT NULL").selectExpr("*", "pmod(id, 7) - 3 AS v")
    hot_keys = find_hot_keys(df, ["k"])
    assert len(hot_keys.slices) == 1
    split_df, unsplit_df = (
        with_running_sum_by_key(df, keys, ["id"], "v", expr("id DIV 90"))
        for keys in (hot_keys, HotKeys(("k",), {}))
    )
    assert rows(split_df) == rows(unsplit_df)


def test_hot_key_with_identical_timestamps_is_summed_across_partitions(large):
    df = large.range(4000).selectExpr(
        "0 AS k", "timestamp_seconds(0) AS at", "id", "1 AS v"
    )
    summed_df = with_running_sum_by_key(df, find_hot_keys(df, ["k"]), ["at", "id"], "v")
    assert rows(summed_df.select("id", "running", "total")) == [
        (n, n + 1, 4000) for n in range(4000)
    ]
    assert largest_partition_fraction(summed_df) < 1 / 2


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(large, skewed):
    bloom_filter = KeyFilter(
        skewed.where("id % 10 = 0").selectExpr("int(id) AS id", "k"), ["id", "k"]
    )
    accepted = set(rows(bloom_filter.passing(skewed)))
    rejected = set(rows(bloom_filter.others(skewed)))
    assert (
        set(rows(skewed.where("id % 10 = 0"))) <= accepted
        and len(accepted) < 600 + 0.02 * 5400
    )
    assert rejected == set(rows(skewed)) - accepted


def test_training_window_scans_sales_once(spark):
    session = make_isolated_session(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    )
    with written_plans() as plans:
        window_df = training_window(session, get_data_dir("sf0.001"))
    assert (
        len(
            re.findall(
                "FileScan.*sales_train",
                "\n".join([*plans, get_physical_plan(window_df)]),
            )
        )
        == 1
    )


def test_global_ranking_with_ties_avoids_single_partition(large):
    df = large.range(1000).selectExpr("id", "least(id, 600) AS v")
    ranked_df = with_global_running_totals(
        df, [desc("v"), "id"], {"place": lit(1), "so_far": col("v")}
    )
    expected = df.toPandas().sort_values(["v", "id"], ascending=[False, True])
    result = ranked_df.toPandas().sort_values("place")
    assert result.place.tolist() == list(range(1, 1001))
    assert (result.id.tolist(), result.so_far.tolist()) == (
        expected.id.tolist(),
        expected.v.cumsum().tolist(),
    )
    assert "SinglePartition" not in get_physical_plan(ranked_df)


def test_price_spells_are_merged_across_intraday_blocks(large, messy):
    sales_df = Inputs(large, messy).numbered_sales
    assert_matches_sql(
        find_constant_price_spells(sales_df, block_rows=900), messy, "price_spells"
    )


def test_pivot_uses_one_shuffle_with_partial_aggregation_and_column_pruning(large):
    plan = get_physical_plan(monthly_pivot(large, get_data_dir("sf0.001")))
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan
    assert not re.search("item_price|sale_date|row_no", plan)


def test_first_sales_with_history_uses_one_scan_and_one_shuffle(large):
    plan = get_physical_plan(
        get_first_sales_with_history(
            Inputs(large, get_data_dir("sf0.001")).numbered_sales
        )
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_min_by" in plan


def test_recent_mean_forecast_pushes_down_month_filter(spark):
    session = make_isolated_session(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    )
    assert "GreaterThanOrEqual(date_block_num,31)" in get_physical_plan(
        recent_mean_forecast(session, get_data_dir("sf0.001"))
    )


def test_catalog_is_broadcast_only_below_threshold(spark, large):
    assert "SortMergeJoin" not in get_physical_plan(
        join_sales_items(spark, get_data_dir("sf0.001"))
    )
    assert re.search(
        r"SortMergeJoin \[item_id",
        get_physical_plan(join_sales_items(large, get_data_dir("sf0.001"))),
    )


@pytest.mark.parametrize("job", [training_window, rolling_demand])
def test_codegen_for_wide_schemas_stays_below_jit_method_size_limit(spark, capsys, job):
    job(
        make_isolated_session(spark, {"spark.sql.adaptive.enabled": "false"}),
        get_data_dir("sf0.001"),
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def assert_grouped_in_small_tasks(spark, input_dir, job, shuffles):
    """Assert that the job repartitions sales by input size, shuffles as expected and matches the reference SQL."""
    source_bytes = get_source_bytes(Inputs(spark, input_dir).sales)
    task_bytes = source_bytes // (spark.sparkContext.defaultParallelism + 9)
    result = job(
        make_isolated_session(spark, {GROUPING_BYTES_SETTING: str(task_bytes)}),
        input_dir,
    )
    assert (
        f", {-(-source_bytes // task_bytes)}), REPARTITION_BY_NUM"
        in get_physical_plan(result)
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\([^)]*item_id", get_physical_plan(result)
            )
        )
        == shuffles
    )
    assert_matches_sql(result, input_dir, job.__name__)


def test_spread_distributes_hot_keys_and_preserves_rows(spark):
    session = make_isolated_session(
        spark, {**LARGE_DATA_CONF, GROUPING_BYTES_SETTING: "500"}
    )
    df = session.range(6000).selectExpr("id", "if(id < 3000, 0, id) AS k")
    repartitioned_df = spread(df, ["k"])
    assert (
        repartitioned_df.rdd.getNumPartitions() == 96
        and largest_partition_fraction(repartitioned_df) < 1 / 20
    )
    assert rows(repartitioned_df) == rows(df)


@pytest.mark.parametrize("job", [demand.stockout_gaps, demand.demand_patterns])
def test_monthly_totals_are_grouped_in_small_tasks(spark, messy, job):
    assert_grouped_in_small_tasks(spark, messy, job, shuffles=1)


def test_daily_totals_are_grouped_in_small_tasks(spark, messy):
    assert_grouped_in_small_tasks(spark, messy, demand.demand_spikes, shuffles=1)


def test_observed_months_are_pivoted_in_small_tasks(spark, messy):
    assert_grouped_in_small_tasks(spark, messy, steps.observed_months, shuffles=1)


def test_cube_shuffles_sales_and_catalog_once_each(spark, messy):
    assert_grouped_in_small_tasks(spark, messy, demand.sales_cube, shuffles=2)


@pytest.mark.parametrize("job", [steps.clip_monthly_counts, quality.feature_drift])
def test_months_are_pivoted_in_small_tasks(spark, messy, job):
    assert_grouped_in_small_tasks(spark, messy, job, shuffles=1)


def test_pivoted_pairs_are_not_reshuffled_for_large_catalog_join(spark, messy):
    session = make_isolated_session(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", GROUPING_BYTES_SETTING: "1000"},
    )
    result = steps.feature_columns(session, messy)
    shuffle_origins = re.findall(
        r"Exchange hashpartitioning\([^)]*item_id[^)]*\), (\w+)",
        get_physical_plan(result),
    )
    assert shuffle_origins[0] == "REPARTITION_BY_NUM"
    assert_matches_sql(result, messy, "feature_columns")


def test_selecting_training_labels_prunes_lag_columns(spark, messy):
    labels_df = training_window(spark, messy).select("label")
    assert set(re.findall(r"item_cnt_month_(\d+)#", get_physical_plan(labels_df))) == {
        "33"
    }


@pytest.fixture(scope="module")
def best_seller(tmp_path_factory):
    """Return an input directory where one shop-item pair accounts for half of all sales rows."""
    keys = [(n % 34, 0, 0) for n in range(600)] + [
        (n % 31, n % 4, n % 90) for n in range(600)
    ]
    sales = [(n, None, *key, 1.0, float(n % 5)) for n, key in enumerate(keys)]
    requests = [(n, n // 90, n % 90) for n in range(360)]
    return write_inputs(
        tmp_path_factory.mktemp("best_seller"),
        sales_train=sales,
        forecast_requests=requests,
    )


@pytest.fixture(scope="module")
def small_tasks(spark):
    return make_isolated_session(
        spark,
        {**LARGE_DATA_CONF, HOT_KEY_ROWS_SETTING: "100", GROUPING_BYTES_SETTING: "200"},
    )


def assert_only_hot_keys_use_default_partitions(plan):
    """Assert that exactly one shuffle by item uses the session's partition count, with no repartition upstream."""
    _, upstream_plan = re.split(
        r"Exchange hashpartitioning\([^)]*item_id[^)]*\), ENSURE_REQUIREMENTS", plan
    )
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_NUM" not in upstream_plan


def test_monthly_totals_use_small_tasks_for_non_hot_items(small_tasks, best_seller):
    result = demand.demand_patterns(small_tasks, best_seller)
    assert_only_hot_keys_use_default_partitions(get_physical_plan(result))
    assert_matches_sql(result, best_seller, "demand_patterns")


def test_unseen_pair_anti_join_runs_once_in_small_tasks(
    spark, small_tasks, best_seller
):
    with written_plans() as plans:
        scores_df = fitted.unseen_pair_scores(small_tasks, best_seller)
    (anti_join_plan,) = [plan for plan in plans if "LeftAnti" in plan]
    assert (
        "REPARTITION_BY_NUM" in anti_join_plan
        and "LeftAnti" not in get_physical_plan(scores_df)
    )
    assert_same_table(
        scores_df.toArrow(), fitted.unseen_pair_scores(spark, best_seller).toArrow()
    )


def test_item_profiles_use_small_tasks_for_non_hot_items(
    spark, small_tasks, best_seller
):
    with written_plans() as plans:
        result = fitted.item_demand_clusters(small_tasks, best_seller)
    assert_only_hot_keys_use_default_partitions(plans[0])
    expected = fitted.item_demand_clusters(spark, best_seller)
    assert rows(result.select("item_id", "total_units")) == rows(
        expected.select("item_id", "total_units")
    )


def test_item_profiles_use_one_shuffle_and_two_aggregations_per_task(
    spark, best_seller
):
    session = make_isolated_session(spark, {GROUPING_BYTES_SETTING: "200"})
    with written_plans() as plans:
        result = fitted.item_demand_clusters(session, best_seller)
    assert len(re.findall(r"HashAggregate\(.*functions=\[partial_", plans[0])) == 2
    assert plans[0].count("Exchange") == 1 and "REPARTITION_BY_NUM" in plans[0]
    totals = run_query(
        best_seller,
        "SELECT item_id, sum(clipped_units) AS units FROM series GROUP BY ALL",
    )
    assert rows(result.select("item_id", "total_units")) == sorted(
        totals[totals.units > 0].itertuples(index=False)
    )


def test_pivot_uses_small_tasks_for_non_hot_pairs(small_tasks, best_seller):
    result = steps.clip_monthly_counts(small_tasks, best_seller)
    assert_only_hot_keys_use_default_partitions(get_physical_plan(result))
    assert_matches_sql(result, best_seller, "clip_monthly_counts")


def test_feature_drift_uses_small_tasks_for_non_hot_pairs(small_tasks, best_seller):
    result = quality.feature_drift(small_tasks, best_seller)
    assert_only_hot_keys_use_default_partitions(get_physical_plan(result))
    assert_matches_sql(result, best_seller, "feature_drift")
