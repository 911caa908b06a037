"""Models that are trained and scored on the cluster."""
