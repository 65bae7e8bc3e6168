"""Revision history of rents overwritten by upserts, and point-in-time metrics."""
