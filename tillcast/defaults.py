"""Column names and calendar settings shared by all jobs."""

# A "pair" is a shop-item combination, the grain of the forecast.
PAIR_KEYS = ("shop_id", "item_id")
MONTH_COL = "date_block_num"
FORECAST_COL = "item_cnt_month"

# Month 0 is January of FIRST_YEAR. History ends with LAST_MONTH, and the following month is the forecast target.
FIRST_YEAR = 2021
LAST_MONTH = 33

# Monthly totals are clipped to this range before modelling, so that bulk orders and returns do not dominate.
CLIP_BOUNDS = (0.0, 20.0)
