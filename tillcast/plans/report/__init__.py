"""Reports on data quality, prices, demand and shops."""
