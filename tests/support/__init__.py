"""Test helpers: small table builders, result comparisons and Python reference implementations."""
