"""DataFrame -> DataFrame operators: quality, labels, features, splits, metrics, anomalies, alerts, reports."""
