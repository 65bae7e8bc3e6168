"""Market dashboard datasets: a summary, KPIs and chart series."""
