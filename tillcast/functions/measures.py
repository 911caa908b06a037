"""Expressions for units, prices and revenue, including the handling of missing and invalid values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, expr, when

from tillcast.defaults import CLIP_BOUNDS

# Spark orders NaN above infinity, so a single comparison with this value excludes both.
_INFINITY = "double('inf')"


def is_finite(value: str) -> Column:
    """Return true unless ``value`` is null, NaN or infinite."""
    return expr(f"({value}) IS NOT NULL AND abs({value}) < {_INFINITY}")


def units_or_zero(value: str = "item_cnt_day") -> Column:
    """Return the units sold, replacing null, NaN and infinite values with 0."""
    return expr(f"if(abs({value}) < {_INFINITY}, {value}, 0d)")


def has_valid_price(price: str = "item_price") -> Column:
    """Return whether the price is finite and positive. The result is never null."""
    return expr(f"({price}) IS NOT NULL AND ({price}) > 0 AND ({price}) < {_INFINITY}")


def _clip_sql(value: str, bounds: tuple[float, float]) -> str:
    low, high = (f"double('{bound}')" for bound in bounds)
    return f"if(({value}) IS NULL OR isnan({value}), NULL, least(greatest({value}, {low}), {high}))"


def clip_value(value: str, bounds: tuple[float, float] = CLIP_BOUNDS) -> Column:
    """Clip ``value`` to ``bounds``. Null and NaN yield null, whereas ``least``/``greatest`` would return a bound."""
    return expr(_clip_sql(value, bounds))


def clip_elements(array: str, bounds: tuple[float, float] = CLIP_BOUNDS) -> Column:
    """Apply ``clip_value`` to each array element. Most arrays are already in range and are passed through."""
    in_range = (array_min(expr(array)) >= bounds[0]) & (
        array_max(expr(array)) <= bounds[1]
    )
    return when(in_range, expr(array)).otherwise(
        expr(f"transform({array}, x -> {_clip_sql('x', bounds)})")
    )


def total_revenue(price: str = "item_price", units: str = "units") -> Column:
    """Sum price times units, rounded to two decimals. Rows without a valid price contribute 0."""
    return F.round(
        F.sum(
            when(has_valid_price(price), expr(f"({price}) * ({units})")).otherwise(0.0)
        ),
        2,
    )
