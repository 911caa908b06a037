"""The tree models on small inputs whose right answer is known."""

import itertools
import math
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql.functions import array, expr, udf

from tests.chains import synthetic_units
from tests.support import get_data_dir, get_physical_plan, rmse, rows, stop_at_publish
from tillcast.models.boosting import (
    LOGISTIC_LOSS,
    SQUARED_LOSS,
    TreeSettings,
    _TreeGrower,
    fit_boosted_trees,
    score,
)
from tillcast.models.demand import (
    CLASSIFIER_SETTINGS,
    REGRESSOR_SETTINGS,
    CountClassifier,
    DemandRegressor,
    load_model,
    load_tree_nodes,
)
from tillcast.models.explanation import with_contributions
from tillcast.models.trees import Ensemble, read_nodes
from tillcast.plans.retail import Retail

SMALL_TREE_SETTINGS = TreeSettings(
    trees=12, learning_rate=0.25, max_leaves=8, feature_fraction=0.6, min_leaf_rows=2
)


@pytest.fixture(scope="module")
def pairs(spark, messy):
    return Retail(spark, messy).stored_pairs(33)


@pytest.fixture(scope="module")
def regressor(pairs):
    return DemandRegressor.fit(pairs, 33, SMALL_TREE_SETTINGS, lags=3)


def test_default_trees_stay_within_their_leaves():
    assert (
        REGRESSOR_SETTINGS.trees,
        REGRESSOR_SETTINGS.learning_rate,
        REGRESSOR_SETTINGS.max_depth,
    ) == (720, 0.05, 2)
    assert (
        CLASSIFIER_SETTINGS.trees,
        CLASSIFIER_SETTINGS.learning_rate,
        CLASSIFIER_SETTINGS.max_depth,
    ) == (100, 0.1, 4)


@pytest.mark.parametrize(
    "wrong",
    [{"trees": 0}, {"max_leaves": 1}, {"learning_rate": 0}, {"row_fraction": 2}],
)
def test_impossible_settings_are_refused(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        TreeSettings(**wrong)


@pytest.mark.parametrize("rate", [0.05, 0.1])
def test_each_tree_removes_the_learning_rates_share_of_what_those_before_it_left(
    spark, rate
):
    bits = spark.range(512).selectExpr(
        "id", "getbit(id, 0) AS x0", "getbit(id, 1) AS x1"
    )
    examples = bits.selectExpr("*", "5d + 6 * x0 + 2 * x1 AS label")
    stumps = TreeSettings(
        trees=8,
        max_leaves=2,
        learning_rate=rate,
        row_fraction=1.0,
        feature_fraction=1.0,
    )
    fitted = score(
        fit_boosted_trees(examples, ["x0", "x1"], stumps),
        examples,
        ["x0", "x1"],
        "fitted",
    ).toPandas()
    assert rmse(fitted.fitted, fitted.label) == pytest.approx((1 - rate) ** 7)


@pytest.fixture(scope="module")
def noisy(spark):
    """One feature with more values than bins, one with few, and two that are mostly 0."""
    draws = {
        name: f"pmod(xxhash64(id, '{name}'), {size})"
        for name, size in zip("abcde", (90, 5, 40, 30, 1000))
    }
    inputs = spark.range(0, 3000, 1, 1).selectExpr(
        "id",
        *[
            f"greatest({draws[name]} - {floor}, 0) AS {name}"
            for name, floor in zip("abcd", (0, 0, 32, 26))
        ],
    )
    return inputs.selectExpr(
        "*", f"sqrt(a) / 4 + b * c / 9 + d / 2 + {draws['e']} / 300 AS label"
    )


@pytest.mark.parametrize(
    "loss, estimator", [(SQUARED_LOSS, GBTRegressor), (LOGISTIC_LOSS, GBTClassifier)]
)
def test_without_random_draws_the_trees_are_mllibs_and_each_loads_the_others(
    spark, noisy, tmp_path, loss, estimator
):
    examples = (
        noisy.withColumn("label", expr("double(label > 3.5)"))
        if loss is LOGISTIC_LOSS
        else noisy
    )
    vectors = examples.withColumn("features", array_to_vector(array(*"abcd")))
    ours = fit_boosted_trees(
        examples,
        "abcd",
        TreeSettings(20, 8, 0.1, row_fraction=1.0, feature_fraction=1.0),
        loss,
    )
    theirs = estimator(
        maxIter=20,
        maxDepth=3,
        stepSize=0.1 * loss.unit_step,
        maxBins=55,
        minInstancesPerNode=11,
    )
    theirs = theirs.fit(vectors)
    np.testing.assert_allclose(ours.importances(), theirs.featureImportances.toArray())

    theirs.save(f"{tmp_path}/theirs")
    both = [
        score(trees, examples, "abcd", "fitted")
        for trees in (ours, Ensemble.load(spark, f"{tmp_path}/theirs"))
    ]
    np.testing.assert_allclose(*map(rows, both), atol=1e-9)
    ours.save(spark, f"{tmp_path}/ours")
    both = [
        model.transform(vectors).select("id", "prediction")
        for model in (theirs, theirs.load(f"{tmp_path}/ours"))
    ]
    np.testing.assert_allclose(*map(rows, both), atol=1e-9)


def test_a_tree_of_two_levels_mostly_takes_one_pass(spark, noisy):
    context = spark.sparkContext
    context.addJobTag("fit")
    try:
        fit_boosted_trees(noisy, "abcd", TreeSettings(trees=40, feature_fraction=0.5))
    finally:
        context.removeJobTag("fit")
    assert 40 <= len(context._jsc.sc().statusTracker().getJobIdsForTag("fit")) < 70


def max_replayed_trees(examples, settings):
    """The most trees that any pass of the fit has to apply on top of the cached scores."""
    replayed, sums = [], _TreeGrower._sums

    def recording(grower, *levels):
        replayed.append(len(grower.pending))
        return sums(grower, *levels)

    with mock.patch.object(_TreeGrower, "_sums", recording):
        fit_boosted_trees(examples, "abcd", settings)
    return max(replayed)


def test_a_pass_replays_few_shallow_trees(noisy):
    assert max_replayed_trees(noisy, TreeSettings(trees=12)) == 7


def test_a_pass_replays_at_most_one_deep_tree(noisy):
    assert max_replayed_trees(noisy, replace(CLASSIFIER_SETTINGS, trees=5)) == 1


def test_updating_the_cached_scores_takes_no_job_and_leaves_no_cache_behind(
    spark, noisy
):
    context = spark.sparkContext

    def jobs(trees):
        context.addJobTag(f"stumps-{trees}")
        try:
            fit_boosted_trees(noisy, "abcd", TreeSettings(trees=trees, max_leaves=2))
        finally:
            context.removeJobTag(f"stumps-{trees}")
        return len(context._jsc.sc().statusTracker().getJobIdsForTag(f"stumps-{trees}"))

    cached = set(context._jsc.getPersistentRDDs())
    assert jobs(21) - jobs(1) == 20
    assert set(context._jsc.getPersistentRDDs()) <= cached


def test_a_fit_computes_the_features_of_each_example_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def feature(number):
        computed.add(1)
        return number % 7

    examples = spark.range(300).withColumn(
        "x", udf(feature, "long").asNondeterministic()("id")
    )
    fit_boosted_trees(
        examples.withColumn("label", expr("id % 7")), ["x"], TreeSettings(trees=2)
    )
    assert computed.value == 300


def test_examples_reach_several_tasks_whole_and_unchanged(noisy):
    settings = TreeSettings(trees=3, row_fraction=1.0)
    with mock.patch.multiple(
        "tillcast.models.boosting", _MIN_TASK_ROWS=20, _MAX_TASK_ROWS=100, _DEALT_ROWS=1
    ):
        dealt = fit_boosted_trees(noisy.repartition(3), "abcd", settings)
    for tree, expected in zip(
        dealt.trees, fit_boosted_trees(noisy, "abcd", settings).trees, strict=True
    ):
        assert tree.nodes[1].cover == noisy.count()
        assert tree.step()[0] == expected.step()[0]
        np.testing.assert_allclose(tree.step()[2], expected.step()[2])


def test_scoring_reads_only_the_features_that_the_trees_test(spark):
    examples = spark.range(100).selectExpr(
        "id", "7 AS constant", "id % 2 AS x", "double(id % 2) AS label"
    )
    trees = fit_boosted_trees(examples, ["constant", "x"], TreeSettings(trees=1))
    assert rows(
        score(trees, examples.select("x").distinct(), ["constant", "x"], "fitted")
    ) == [(0, 0), (1, 1)]


def test_the_logistic_loss_gives_log_odds(spark):
    examples = spark.range(400).selectExpr(
        "id", "int(id < 200) AS x", "double(id < 160 OR id >= 360) AS label"
    )
    settings = TreeSettings(12, 2, 0.5, row_fraction=1.0, feature_fraction=1.0)
    fitted = score(
        fit_boosted_trees(examples, ["x"], settings, LOGISTIC_LOSS),
        examples,
        ["x"],
        "log_odds",
    ).toPandas()
    np.testing.assert_allclose(
        1 / (1 + np.exp(-fitted.log_odds)), np.where(fitted.x, 0.8, 0.2), atol=0.01
    )


@pytest.mark.parametrize("size", [10_000, 1_000_000])
def test_a_small_group_is_learnt_in_a_table_of_any_size(spark, size):
    examples = spark.range(size).selectExpr(
        "id", "int(id < 500) AS x", "if(id < 500, 20d, 0d) AS label"
    )
    trees = fit_boosted_trees(examples, ["x"], TreeSettings(trees=3))
    assert dict(
        rows(score(trees, examples.select("x").distinct(), ["x"], "fitted"))
    ) == pytest.approx({0: 0, 1: 20})


def test_a_fit_repeats_after_repartitioning_and_the_loss_of_all_cached_partitions(
    spark, pairs, regressor
):
    losses = 0
    with ThreadPoolExecutor(1) as pool:
        again = pool.submit(
            DemandRegressor.fit, pairs.repartition(5), 33, SMALL_TREE_SETTINGS, lags=3
        )
        while not wait([again], timeout=0.3).done:
            for stored in spark.sparkContext._jsc.getPersistentRDDs().values():
                stored.unpersist(True)
                losses += 1
    assert losses and rows(again.result().predict(pairs, 34)) == rows(
        regressor.predict(pairs, 34)
    )


def test_the_error_curve_ends_with_the_training_error(pairs, regressor):
    fitted = regressor.predict(pairs, 33, keep=["item_cnt_month_33"]).toPandas()
    curve = regressor.error_curve(pairs, 33)
    assert len(curve) == SMALL_TREE_SETTINGS.trees
    assert (
        curve[0]
        > curve[-1]
        == pytest.approx(
            rmse(fitted.item_cnt_month, fitted.item_cnt_month_33.clip(0, 20))
        )
    )


def test_all_months_ahead_are_scored_in_one_step_as_if_one_by_one(pairs, regressor):
    ahead = regressor.predict_ahead(pairs, 33, 3)
    assert get_physical_plan(ahead).count("ArrowEvalPython") == 1
    for month in (34, 35, 36):
        total = f"least(greatest(item_cnt_month, 0), 20) AS item_cnt_month_{month}"
        single = (
            regressor.predict(pairs, month)
            .selectExpr("shop_id", "item_id", total)
            .localCheckpoint()
        )
        assert rows(
            ahead.where(f"target_month = {month}").drop("target_month")
        ) == rows(single)
        pairs = pairs.join(single, ["shop_id", "item_id"])


def test_a_saved_model_predicts_alike_and_outlives_a_stopped_save(
    spark, pairs, regressor, tmp_path
):
    path = f"{tmp_path}/model"
    with pytest.raises(FileNotFoundError):
        load_model(spark, path)
    regressor.save(path)
    (folder,) = tmp_path.glob("model/*/trees")
    with stop_at_publish("model"):
        replace(regressor, lags=7).save(path)
    assert rows(load_model(spark, path).predict(pairs, 34)) == rows(
        regressor.predict(pairs, 34)
    )
    assert GBTRegressionModel.load(str(folder)).getNumTrees == SMALL_TREE_SETTINGS.trees


def test_labels_without_a_code_are_scored_as_unknown(pairs, regressor):
    def in_city(city):
        return rows(
            regressor.predict(
                pairs.drop("city").selectExpr("*", f"string({city}) AS city"), 34
            )
        )

    assert in_city("'Новоград'") == in_city("NULL")


def test_the_classifier_recovers_classes_with_gaps_and_can_be_saved(
    spark, planted, tmp_path
):
    pairs = Retail(spark, planted).stored_pairs(33)
    CountClassifier.fit(pairs, 33, SMALL_TREE_SETTINGS).save(str(tmp_path))
    model = load_model(spark, str(tmp_path))
    assert model.classes == (0, 4, 8)
    for shop, item, chances in rows(model.probabilities(pairs, 34)):
        assert math.fsum(chances) == pytest.approx(1)
        assert chances[model.classes.index(synthetic_units(shop, item, 34))] > 0.8


@pytest.fixture(scope="module")
def sample_classifier(spark):
    pairs = Retail(spark, get_data_dir("sf0.01")).stored_pairs(33)
    return CountClassifier.fit(pairs, 33, SMALL_TREE_SETTINGS, lags=3), pairs


def test_the_classifier_skips_only_steps_that_cannot_change_its_answer(
    sample_classifier,
):
    model, pairs = sample_classifier
    likeliest = rows(
        model.outlook(pairs, 34).select("shop_id", "item_id", "predicted_count")
    )
    assert len({count for _, _, count in likeliest}) > 2
    assert rows(model.predict(pairs, 34)) == likeliest


def test_class_probabilities_follow_from_scoring_each_step_on_its_own(
    sample_classifier,
):
    model, pairs = sample_classifier
    some = pairs.where("item_id % 20 = 0")
    steps = model.scoring_window(some, 34).selectExpr(
        "*", f"posexplode(array{model.classes[1:]}) AS (step, next)"
    )
    steps = steps.withColumns(
        {f"reach_{n}": expr(f"(lag_1 + lag_2 + lag_3) / {n} / next") for n in (3, 12)}
    )
    odds = rows(
        score(model.trees, steps, model.features, "odds").select(
            "shop_id", "item_id", "step", "odds"
        )
    )
    goes_on = 1 / (
        1 + np.exp(-np.array(odds)[:, 3].reshape(-1, len(model.classes) - 1))
    )
    expected = -np.diff(goes_on.cumprod(axis=1), prepend=1, append=0)
    np.testing.assert_allclose(
        [chances for _, _, chances in rows(model.probabilities(some, 34))],
        expected,
        atol=1e-12,
    )


def test_the_classifier_scores_without_multiplying_or_shuffling_pairs(
    sample_classifier,
):
    model, pairs = sample_classifier
    for scored in (
        model.outlook(pairs, 34),
        model.stock_for(pairs, 34, 0.9),
        model.predict(pairs, 34),
    ):
        assert "Generate" not in get_physical_plan(
            scored
        ) and "hashpartitioning" not in get_physical_plan(scored)
        assert get_physical_plan(scored).count("follow(") == 1


def test_stock_is_the_quantile_of_the_class_probabilities(sample_classifier):
    model, pairs = sample_classifier
    counts = np.array(model.classes)
    chances = np.array(
        [chances for _, _, chances in rows(model.probabilities(pairs, 34))]
    )
    stock = counts[np.argmax(chances.cumsum(axis=1) >= 0.9, axis=1)]
    short, left = (
        (np.maximum(sign * (counts - stock[:, None]), 0) * chances).sum(axis=1)
        for sign in (1, -1)
    )
    result = np.array(rows(model.stock_for(pairs, 34, 0.9)))
    np.testing.assert_allclose(
        result[:, 2:], np.column_stack([stock, short, left]), atol=1e-12
    )


def test_contributions_equal_shapley_values_by_enumeration(
    spark, pairs, regressor, tmp_path
):
    regressor.save(str(tmp_path))
    nodes = load_tree_nodes(spark, str(tmp_path))
    by_id = {(node.tree, node.node): node for node in nodes.collect()}
    features = range(len(regressor.features))

    def expectation(node, values, known):
        if node.low_child < 0:
            return node.weight * node.value
        low = by_id[node.tree, node.low_child]
        high = by_id[node.tree, node.high_child]
        if node.feature in known:
            return expectation(
                low if values[node.feature] <= node.threshold else high, values, known
            )
        return (
            sum(
                child.cover * expectation(child, values, known) for child in (low, high)
            )
            / node.cover
        )

    def shapley_values(values):
        sizes = range(len(values) + 1)
        subsets = [
            frozenset(each)
            for size in sizes
            for each in itertools.combinations(features, size)
        ]
        worth = {
            s: sum(
                expectation(by_id[tree, 0], values, s)
                for tree in range(SMALL_TREE_SETTINGS.trees)
            )
            for s in subsets
        }
        orders = [len(values) * math.comb(len(values) - 1, size) for size in sizes]
        return [
            sum(
                (worth[s | {i}] - worth[s]) / orders[len(s)]
                for s in subsets
                if i not in s
            )
            for i in features
        ]

    explained = with_contributions(
        regressor.predict(pairs, 34).fillna(-1), nodes, regressor.features
    ).toPandas()
    effects = explained.filter(like="_effect")
    np.testing.assert_allclose(
        explained.base_value + effects.sum(axis=1), explained.item_cnt_month, atol=1e-9
    )
    expected = [
        shapley_values(values) for values in explained[regressor.features].to_numpy()
    ]
    np.testing.assert_allclose(effects, expected, atol=1e-9)


def test_explaining_reads_only_the_features_that_the_trees_test(spark, tmp_path):
    examples = spark.range(100).selectExpr(
        "id", "7 AS constant", "id % 2 AS x", "double(id % 2) AS label"
    )
    settings = TreeSettings(trees=1, row_fraction=1.0, feature_fraction=1.0)
    fit_boosted_trees(examples, ["constant", "x"], settings).save(spark, str(tmp_path))
    explained = with_contributions(
        examples.select("x").distinct(),
        read_nodes(spark, str(tmp_path)),
        ["constant", "x"],
    )
    assert explained.columns == ["x", "base_value", "constant_effect", "x_effect"]
    np.testing.assert_allclose(rows(explained), [(0, 0.5, 0, -0.5), (1, 0.5, 0, 0.5)])
