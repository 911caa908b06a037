"""Month-end jobs that roll the training window forward and retrain for the next month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, greatest, lit

from tillcast.defaults import FORECAST_COL, LAST_MONTH, MONTH_COL, PAIR_KEYS
from tillcast.models.boosting import TreeSettings
from tillcast.models.demand import (
    LIGHT_REGRESSOR_SETTINGS,
    DemandRegressor,
    has_model,
    load_model,
)
from tillcast.operators.history import (
    filter_sales_history,
    monthly_totals,
    months_through,
    deduplicate_bookings,
    pivot_months,
    union_new_sales,
)
from tillcast.operators.updates import filter_new_bookings
from tillcast.operators.windows import build_lag_window, build_pair_features
from tillcast.plans.retail import Retail
from tillcast.sources.inputs import Source
from tillcast.sources.schemas import InputError
from tillcast.sources.scratch import resolve_output_folder
from tillcast.sources.tables import Table


def roll_window_forward(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    closing_month: int = LAST_MONTH + 1,
    lags: int = LAST_MONTH,
) -> DataFrame:
    """Advance ``rolled_window`` so its label is ``closing_month``, including late-arriving sales and new pairs.

    Late sales must be added before clipping, so the underlying unclipped units are stored in ``window_units``. Each
    run appends any sales and bookings not yet loaded, and rebuilds the window if there were any. Reruns are
    idempotent: they match a full rebuild and do not shift the window again. The previous window remains current
    until the new one is complete.
    """
    folder = resolve_output_folder(spark, output)
    units_table = Table(spark, f"{folder}/window_units")
    window_table = Table(spark, f"{folder}/rolled_window")
    _close_month(Retail(spark, source), units_table, closing_month)
    build_metadata = {"units_version": units_table.version, "lags": lags}
    if not build_metadata.items() <= window_table.notes.items():
        is_new = expr(f"min(closed_with) = {closing_month} AS is_new")
        totals = pivot_months(
            units_table.read(), months_through(closing_month, lags + 1), is_new
        )
        window_table.replace(
            build_lag_window(
                totals, closing_month, lags, labelled=True, keep=["is_new"]
            ),
            **build_metadata,
        )
    return window_table.read()


def _close_month(inputs: Retail, units_table: Table, month: int) -> None:
    """Incrementally load sales and bookings through ``month`` into ``units_table``.

    Bookings are deduplicated by ``sale_no``. Exported sales are tracked by month and a ``row_no`` high-water mark, so
    new rows for a closed month must be numbered above that mark. Raises ``InputError`` if they are not.
    """
    checkpoint = {
        "month": month - 1,
        "last_row_no": None,
        "exported_rows": 0,
        **units_table.notes,
    }
    if checkpoint["month"] not in (month - 1, month):
        raise ValueError(
            f"cannot close month {month}: the stored window ends with month {checkpoint['month']}"
        )
    sales = filter_sales_history(inputs.numbered_sales, month)
    high_water_mark = lit(checkpoint["last_row_no"]).cast("bigint")
    is_loaded = coalesce(
        (col(MONTH_COL) <= checkpoint["month"]) & (col("row_no") <= high_water_mark),
        lit(False),
    )
    agg_exprs = [
        count_if(is_loaded),
        count_if(~is_loaded),
        greatest(F.max("row_no"), high_water_mark),
    ]
    loaded_count, new_count, last_row_no = sales.agg(*agg_exprs).first()
    if loaded_count > checkpoint["exported_rows"]:
        raise InputError(
            f"sales_train: closed months have new rows that are not numbered after {checkpoint['last_row_no']}"
        )

    bookings = filter_sales_history(inputs.new_sales, month).selectExpr(
        *PAIR_KEYS, MONTH_COL, "units", "sale_no", f"{month} AS closed_with"
    )
    new_bookings = (
        filter_new_bookings(deduplicate_bookings(bookings), units_table.read())
        if units_table.exists
        else deduplicate_bookings(bookings)
    )
    if checkpoint["month"] < month or new_count or not new_bookings.isEmpty():
        exported_totals = monthly_totals(sales.filter(~is_loaded)).selectExpr(
            *PAIR_KEYS,
            MONTH_COL,
            "units",
            "bigint(NULL) AS sale_no",
            f"greatest({MONTH_COL}, {month - 1}) AS closed_with",
        )
        exported_rows = checkpoint["exported_rows"] + new_count
        units_table.append(
            exported_totals.unionByName(new_bookings),
            month=month,
            last_row_no=last_row_no,
            exported_rows=exported_rows,
        )


def monthly_retrain(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    closing_month: int = LAST_MONTH + 1,
    lags: int = LAST_MONTH,
    settings: TreeSettings = LIGHT_REGRESSOR_SETTINGS,
) -> DataFrame:
    """Ingest new sales, retrain the regressor on ``closing_month`` and forecast every pair for the following month.

    ``features``, ``model`` and ``forecasts`` are published in order under ``target_month_<n>``, preserving the outputs
    of earlier months. A restart resumes from the first missing output.
    """
    target_month = closing_month + 1
    folder = f"{resolve_output_folder(spark, output)}/target_month_{target_month}"
    features = Table(spark, f"{folder}/features")
    forecasts = Table(spark, f"{folder}/forecasts")
    if forecasts.exists:
        return forecasts.read()
    if not features.exists:
        inputs = Retail(spark, source)
        features.replace(
            build_pair_features(
                union_new_sales(inputs.sales, inputs.new_sales),
                inputs.dimensions,
                closing_month,
            )
        )
    if has_model(spark, f"{folder}/model"):
        model = load_model(spark, f"{folder}/model")
    else:
        model = DemandRegressor.fit(features.read(), closing_month, settings, lags)
        model.save(f"{folder}/model")
    predictions = model.predict(features.read(), target_month)
    return forecasts.replace(
        predictions.select(
            *PAIR_KEYS, lit(target_month).alias("target_month"), "lag_1", FORECAST_COL
        )
    ).read()
