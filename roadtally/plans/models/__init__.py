"""Models trained on the traffic data: forecasts, sender segments and anomaly scores."""
