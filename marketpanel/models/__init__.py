"""Statistical models: rent indexes, forecasts, risk scores and market types."""
