"""ZIP-level, market-level and cross-market analyses built on the raw tables and marts."""
