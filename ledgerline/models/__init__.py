"""Statistical models: fraud scores, anomalies, account segments and forecasts."""
