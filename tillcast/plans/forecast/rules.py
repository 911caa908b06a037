"""Rule-based and per-series forecasts that require no training run."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.defaults import LAST_MONTH, PAIR_KEYS
from tillcast.operators import baselines
from tillcast.operators.intervals import compute_transition_intervals
from tillcast.operators.requests import answer
from tillcast.operators.windows import build_pair_features, with_forecasts
from tillcast.plans.retail import Retail
from tillcast.sources.csv_files import write_submission
from tillcast.sources.inputs import Source
from tillcast.sources.scratch import resolve_output_folder


def recent_mean_forecast(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH, months: int = 3
) -> DataFrame:
    """Forecast each request as its pair's mean clipped total over the last ``months``, or 0 for an unseen pair."""
    inputs = Retail(spark, source)
    return answer(
        inputs.requests,
        baselines.recent_mean(inputs.sales, months, last_month, all_pairs=False),
    ).drop(*PAIR_KEYS)


def recent_mean_submission(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    last_month: int = LAST_MONTH,
    months: int = 3,
) -> DataFrame:
    """Write ``submission`` using the mean of the last ``months``, then read it back and return it."""
    return write_submission(
        recent_mean_forecast(spark, source, last_month, months),
        resolve_output_folder(spark, output),
    )


def last_month_submission(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    last_month: int = LAST_MONTH,
) -> DataFrame:
    """Write ``submission`` using the naive last-month forecast, the baseline that every model must beat."""
    return recent_mean_submission(spark, source, output, last_month, months=1)


def planning_sheet(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH, months: int = 3
) -> DataFrame:
    """Return each pair's monthly totals and attributes, with its recent-mean forecast as the last column."""
    inputs = Retail(spark, source)
    forecasts = baselines.recent_mean(inputs.sales, months, last_month, all_pairs=False)
    return with_forecasts(
        build_pair_features(inputs.sales, inputs.dimensions, last_month), forecasts
    )


def cold_start_forecast(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Forecast requests for unseen pairs from recent item or category demand instead of defaulting to zero."""
    inputs = Retail(spark, source)
    return baselines.cold_start(
        inputs.requests, inputs.sales, inputs.categorised_items, last_month
    )


def top_down_forecast(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Forecast each item at chain level and allocate it to shops by their share of the item's category."""
    inputs = Retail(spark, source)
    return baselines.top_down(
        inputs.requests, inputs.sales, inputs.categorised_items, last_month
    )


def smoothing_forecast(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Forecast every pair by exponential smoothing, selecting the best alpha for each series."""
    return baselines.exponential_smoothing(Retail(spark, source).sales, last_month)


def intermittent_forecast(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Forecast every pair with past sales as its smoothed demand size times its smoothed demand probability."""
    return baselines.intermittent_demand(Retail(spark, source).sales, last_month)


def forecast_intervals(
    spark: SparkSession, source: Source, last_month: int = LAST_MONTH
) -> DataFrame:
    """Return a prediction interval per request, from the demand that followed equal monthly sales in its category."""
    inputs = Retail(spark, source)
    return compute_transition_intervals(
        inputs.requests, inputs.sales, inputs.categorised_items, last_month
    )
