"""ML models trained on historical data: vessel types, statuses, ETAs, forecasts, clusters, anomalies and lanes."""
