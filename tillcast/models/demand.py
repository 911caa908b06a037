"""Demand regressor and count classifier. Both use pair features and retain their training encoding and feature order."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, floor
from pyspark.sql.types import DoubleType, StructField, StructType

from tillcast.defaults import CLIP_BOUNDS, FORECAST_COL, PAIR_KEYS
from tillcast.functions.measures import clip_value
from tillcast.models.boosting import (
    LOGISTIC_LOSS,
    TreeSettings,
    to_numeric_features,
    fit_boosted_trees,
    score,
    staged_rmse,
)
from tillcast.models.histograms import add_tree_scores
from tillcast.models.trees import Ensemble, read_nodes
from tillcast.operators.dimensions import ATTRIBUTES
from tillcast.operators.encoding import encode, fit_label_encoding
from tillcast.operators.history import month_column
from tillcast.operators.windows import build_lag_window
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import VersionLog

# Default settings of the two production models.
REGRESSOR_SETTINGS = TreeSettings()
CLASSIFIER_SETTINGS = TreeSettings(
    trees=100,
    max_leaves=31,
    learning_rate=0.1,
    max_bins=100,
    feature_fraction=0.5,
    min_leaf_rows=20,
)
# Lightweight settings for jobs that fit a model as an intermediate step.
LIGHT_REGRESSOR_SETTINGS = replace(
    REGRESSOR_SETTINGS, trees=40, max_leaves=8, learning_rate=0.1
)
LIGHT_CLASSIFIER_SETTINGS = replace(
    CLASSIFIER_SETTINGS, trees=40, max_leaves=8, learning_rate=0.2
)


def feature_names(lags: int) -> list[str]:
    return [*ATTRIBUTES, *[f"lag_{lag}" for lag in range(lags, 0, -1)]]


@dataclass(frozen=True)
class DemandModel:
    """A boosted ensemble with the label encoding and metadata needed to score other months."""

    trees: Ensemble
    codes: DataFrame
    lags: int
    settings: TreeSettings

    @property
    def features(self) -> list[str]:
        """Feature names in the order the ensemble expects."""
        return feature_names(self.lags)

    def scoring_window(
        self, pairs: DataFrame, target_month: int, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return features for ``target_month`` plus the ``keep`` columns. Unseen categories are treated as unknown."""
        return build_lag_window(
            encode(pairs, self.codes),
            target_month,
            self.lags,
            labelled=False,
            keep=[*ATTRIBUTES, *keep],
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total split gain, or all zeros if there are no splits."""
        return dict(zip(self.features, self.trees.importances()))

    def save(self, path: str) -> None:
        """Publish a new model version. ``load_model`` returns the previous version until the write completes."""
        version_log = VersionLog(self.codes.sparkSession, path)
        folder = version_log.new_folder()
        self.trees.save(self.codes.sparkSession, f"{path}/{folder}/trees")
        self.codes.write.parquet(f"{path}/{folder}/codes")
        version_log.publish({"folder": folder, **self._description()})

    def _description(self) -> dict[str, object]:
        return {
            "features": self.features,
            "lags": self.lags,
            "settings": asdict(self.settings),
        }


def _labelled_window(
    pairs: DataFrame, codes: DataFrame, label_month: int, lags: int
) -> DataFrame:
    return build_lag_window(encode(pairs, codes), label_month, lags, labelled=True)


@dataclass(frozen=True)
class DemandRegressor(DemandModel):
    """Predicts a pair's clipped monthly total using squared error loss."""

    @classmethod
    def fit(
        cls,
        pairs: DataFrame,
        label_month: int,
        settings: TreeSettings = REGRESSOR_SETTINGS,
        lags: int | None = None,
    ) -> "DemandRegressor":
        """Fit ``label_month`` on the preceding ``lags`` months (default: all). Scans ``pairs`` several times."""
        lags = label_month if lags is None else lags
        codes = materialize(fit_label_encoding(pairs))
        examples = _labelled_window(pairs, codes, label_month, lags)
        trees = fit_boosted_trees(
            examples, feature_names(lags), settings, count=pairs.count()
        )
        return cls(trees, codes, lags, settings)

    def predict(
        self, pairs: DataFrame, target_month: int, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the scoring window with the unclipped forecast in ``item_cnt_month``."""
        return score(
            self.trees,
            self.scoring_window(pairs, target_month, keep),
            self.features,
            FORECAST_COL,
        )

    def predict_ahead(
        self, pairs: DataFrame, last_month: int, horizon: int
    ) -> DataFrame:
        """Forecast the next ``horizon`` months recursively, returning one row per pair and ``target_month``.

        Forecasts are clipped to match the totals they replace as lag features. The recursion runs within each row.
        """
        steps = self.trees.steps()
        features = self.features
        num_attributes = len(ATTRIBUTES)
        target_months = range(last_month + 1, last_month + 1 + horizon)
        month_cols = [month_column(month) for month in target_months]

        def forecast_batch(*arrays: pa.Array) -> pa.Array:
            values = [array.to_numpy() for array in arrays]
            forecasts = []
            for _ in month_cols:
                forecasts.append(
                    add_tree_scores(
                        np.zeros(len(values[0])), steps, values.__getitem__
                    ).clip(*CLIP_BOUNDS)
                )
                values = [
                    *values[:num_attributes],
                    *values[num_attributes + 1 :],
                    forecasts[-1],
                ]
            return pa.StructArray.from_arrays(forecasts, month_cols)

        forecast_udf = arrow_udf(
            forecast_batch,
            StructType([StructField(name, DoubleType()) for name in month_cols]),
        )
        forecast_df = self.scoring_window(pairs, last_month + 1).withColumn(
            "_ahead", forecast_udf(*to_numeric_features(features))
        )
        map_entries_sql = ", ".join(
            f"{month}, _ahead.{name}" for month, name in zip(target_months, month_cols)
        )
        return forecast_df.selectExpr(
            *PAIR_KEYS,
            f"explode(map({map_entries_sql})) AS (target_month, {FORECAST_COL})",
        )

    def error_curve(self, pairs: DataFrame, label_month: int) -> list[float]:
        """Return the RMSE on ``label_month`` after each boosting round, computed in one pass over ``pairs``."""
        return staged_rmse(
            self.trees,
            _labelled_window(pairs, self.codes, label_month, self.lags),
            self.features,
        )


_STEP_FEATURES = ("step", "reach_3", "reach_12")


def _recent_means_sql(lags: int) -> dict[int, str]:
    return {
        span: f"({_sum(f'lag_{lag + 1}' for lag in range(min(span, lags)))}) / {span}"
        for span in (3, 12)
    }


def _with_step_features(
    df: DataFrame, step_sql: str, classes: Sequence[int], lags: int
) -> DataFrame:
    """Add the ordinal ``step`` and ``reach_<n>``, the ratio of the ``n``-month mean to the next class's count.

    The continuation probability depends mostly on this ratio, which trees would need many splits to approximate.
    """
    next_count_sql = f"coalesce(get({_array_sql(classes)}, step + 1), 1)"
    return df.withColumn("step", expr(step_sql)).withColumns(
        {
            f"reach_{span}": expr(f"{mean_sql} / {next_count_sql}")
            for span, mean_sql in _recent_means_sql(lags).items()
        }
    )


@dataclass(frozen=True)
class CountClassifier(DemandModel):
    """Predicts a probability for every integer count seen in training.

    The classes are ordinal, so this is a continuation-ratio model: each step estimates the probability that a pair
    exceeds a count, given that it reaches it. A single binary ensemble with the step as a feature covers all classes.
    Each pair contributes one example per step it reaches, which averages just over one when demand is mostly zero,
    whereas one-vs-rest would train 21 ensembles on all pairs.
    """

    classes: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        pairs: DataFrame,
        label_month: int,
        settings: TreeSettings = CLASSIFIER_SETTINGS,
        lags: int | None = None,
    ) -> "CountClassifier":
        """Fit the clipped total of ``label_month``, rounded down to an integer. Scans ``pairs`` several times."""
        lags = label_month if lags is None else lags
        codes = materialize(fit_label_encoding(pairs))
        distinct_counts = (
            pairs.select(floor(clip_value(month_column(label_month))))
            .distinct()
            .collect()
        )
        classes = tuple(sorted(count for (count,) in distinct_counts)) or (0,)
        class_index = expr(
            f"int(array_position({_array_sql(classes)}, int(floor(label)))) - 1"
        )
        labelled_df = _labelled_window(pairs, codes, label_month, lags).withColumn(
            "place", class_index
        )
        steps_df = _with_step_features(
            labelled_df,
            f"explode(sequence(0, least(place, {max(len(classes) - 2, 0)})))",
            classes,
            lags,
        )
        examples = steps_df.withColumn("label", expr("double(place > step)"))
        trees = fit_boosted_trees(
            examples, [*feature_names(lags), *_STEP_FEATURES], settings, LOGISTIC_LOSS
        )
        return cls(trees, codes, lags, settings, classes)

    @property
    def features(self) -> list[str]:
        return [*super().features, *_STEP_FEATURES]

    def probabilities(self, pairs: DataFrame, target_month: int) -> DataFrame:
        """Return one row per pair with a ``probabilities`` array that is ordered like ``classes`` and sums to 1."""

        def to_list_column(class_probs: np.ndarray) -> list[pa.Array]:
            offsets = np.arange(
                0, class_probs.size + 1, len(class_probs), dtype=np.int32
            )
            return [pa.ListArray.from_arrays(offsets, class_probs.T.ravel())]

        return self._follow_steps(
            pairs, target_month, to_list_column, {"probabilities": "array<double>"}
        )

    def outlook(self, pairs: DataFrame, target_month: int) -> DataFrame:
        """Return each pair's most likely count (the lowest on ties), sale probability and expected count."""
        sale_prob_exprs = {
            count: f"probabilities[{index}]"
            for index, count in enumerate(self.classes)
            if count > 0
        }
        return self.probabilities(pairs, target_month).selectExpr(
            *PAIR_KEYS,
            f"{self._likeliest} AS predicted_count",
            f"least({_sum(sale_prob_exprs.values())}, 1d) AS sale_probability",
            f"{_sum(f'{count} * {prob_sql}' for count, prob_sql in sale_prob_exprs.items())} AS expected_count",
        )

    def stock_for(
        self, pairs: DataFrame, target_month: int, service_level: float
    ) -> DataFrame:
        """Return each pair's minimum stock to meet ``service_level``, with the expected shortage and surplus."""
        counts = np.array(self.classes, np.int32)

        def compute_stock_levels(class_probs: np.ndarray) -> list[np.ndarray]:
            stock = counts.take(
                (class_probs.cumsum(axis=0) < service_level - 1e-12).sum(axis=0),
                mode="clip",
            )
            excess_demand = counts[:, None] - stock
            return [
                stock,
                *[
                    (units.clip(min=0) * class_probs).sum(axis=0)
                    for units in (excess_demand, -excess_demand)
                ],
            ]

        output_schema = {
            "stock": "int",
            "expected_short": "double",
            "expected_left": "double",
        }
        return self._follow_steps(
            pairs, target_month, compute_stock_levels, output_schema
        )

    def predict(self, pairs: DataFrame, target_month: int) -> DataFrame:
        """Return each pair's most likely count as ``item_cnt_month``.

        If the lowest class has a probability of at least 0.5, as it does for most pairs, no other class can be more
        likely and the remaining steps are skipped.
        """
        counts = np.array(self.classes, float)

        def get_most_likely_count(class_probs: np.ndarray) -> list[np.ndarray]:
            return [counts[class_probs.argmax(axis=0)]]

        return self._follow_steps(
            pairs,
            target_month,
            get_most_likely_count,
            {FORECAST_COL: "double"},
            to_the_end=False,
        )

    @property
    def _likeliest(self) -> str:
        return f"element_at({_array_sql(self.classes)}, int(array_position(probabilities, array_max(probabilities))))"

    def _follow_steps(
        self,
        pairs: DataFrame,
        target_month: int,
        summarize: Callable,
        output_schema: dict[str, str],
        to_the_end: bool = True,
    ) -> DataFrame:
        """Compute probabilities of shape (classes, pairs) and map them to ``output_schema`` with ``summarize``.

        All steps of a pair are scored within its row, avoiding an explode or shuffle. If ``to_the_end`` is false,
        later steps are scored only for pairs whose first continuation probability exceeds 0.5.
        """
        trees = self.trees.steps()
        next_counts = np.array(self.classes[1:])
        mean_exprs = _recent_means_sql(self.lags)
        steps = np.arange(len(next_counts))[:, None]

        def predict_continuation(
            step_indices: np.ndarray, values: list[np.ndarray]
        ) -> np.ndarray:
            inputs = [
                *values[: -len(mean_exprs)],
                step_indices,
                *[
                    mean / next_counts[step_indices]
                    for mean in values[-len(mean_exprs) :]
                ],
            ]
            return 1 / (
                1
                + np.exp(
                    -2
                    * add_tree_scores(
                        np.zeros((len(step_indices), len(values[0]))),
                        trees,
                        inputs.__getitem__,
                    )
                )
            )

        def predict_batch(*arrays: pa.Array) -> pa.Array:
            values = [array.to_numpy() for array in arrays]
            continuation_probs = np.zeros((len(steps) + 1, len(values[0])))
            continuation_probs[: len(steps[:1])] = predict_continuation(
                steps[:1], values
            )
            active_rows = slice(None) if to_the_end else continuation_probs[0] > 0.5
            continuation_probs[1:-1, active_rows] = predict_continuation(
                steps[1:], [column[active_rows] for column in values]
            )
            class_probs = 1 - continuation_probs
            class_probs[1:] *= continuation_probs[:-1].cumprod(axis=0)
            return pa.StructArray.from_arrays(
                summarize(class_probs), list(output_schema)
            )

        summary_udf = arrow_udf(
            predict_batch,
            ", ".join(
                f"{name} {data_type}" for name, data_type in output_schema.items()
            ),
        )
        inputs = to_numeric_features([*feature_names(self.lags), *mean_exprs.values()])
        features_df = self.scoring_window(pairs, target_month)
        return features_df.withColumn("_summary", summary_udf(*inputs)).select(
            *PAIR_KEYS, "_summary.*"
        )

    def _description(self) -> dict[str, object]:
        return {**super()._description(), "classes": self.classes}


def _array_sql(values: Iterable[object]) -> str:
    return f"array({', '.join(map(str, values))})"


def _sum(terms: Iterable[str]) -> str:
    return " + ".join(["0d", *terms])


def has_model(spark: SparkSession, path: str) -> bool:
    return VersionLog(spark, path).number > 0


def load_model(spark: SparkSession, path: str) -> DemandRegressor | CountClassifier:
    """Load the latest published model version from ``path``."""
    metadata = VersionLog(spark, path).record
    if not metadata:
        raise FileNotFoundError(f"no model has been published at {path}")
    folder = f"{path}/{metadata['folder']}"
    trees = Ensemble.load(spark, f"{folder}/trees")
    common_args = (
        trees,
        spark.read.parquet(f"{folder}/codes"),
        metadata["lags"],
        TreeSettings(**metadata["settings"]),
    )
    model = (
        CountClassifier(*common_args, tuple(metadata["classes"]))
        if "classes" in metadata
        else DemandRegressor(*common_args)
    )
    if model.features != metadata["features"]:
        raise ValueError(
            f"the model at {path} was trained on other features: {metadata['features']}"
        )
    return model


def load_tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Load one row per tree node of the model saved under ``path``, including its tree's weight."""
    return read_nodes(spark, f"{path}/{VersionLog(spark, path).record['folder']}/trees")
