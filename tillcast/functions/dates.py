"""Date and month index expressions. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, month, when, year

from tillcast.defaults import FIRST_YEAR

_DATE_PATTERN = r"\A[0-9]{2}\.[0-9]{2}\.(?!0000)[0-9]{4}\z"


def sale_day(text: str = "sale_date") -> Column:
    """Parse ``text`` strictly as ``dd.MM.yyyy``. Return null if it is not a valid date in that format."""
    iso_date = f"concat_ws('-', substr({text}, 7, 4), substr({text}, 4, 2), substr({text}, 1, 2))"
    return when(expr(text).rlike(_DATE_PATTERN), expr(f"try_cast({iso_date} AS date)"))


def month_number(date: Column) -> Column:
    """Convert a date to its ``date_block_num`` month index."""
    return (year(date) - FIRST_YEAR) * 12 + month(date) - 1


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")
