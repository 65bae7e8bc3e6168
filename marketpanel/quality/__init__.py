"""Data quality: contracts, assertions, freshness checks, and audits that identify failing rows."""
