"""Multi-step pipelines that keep the warehouse up to date: ingest, load, rebuild and test."""
