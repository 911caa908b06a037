"""Jobs that forecast demand and evaluate the forecasts."""
