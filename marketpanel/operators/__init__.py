"""Reusable DataFrame transformations.

Most take ``keys``, the columns that identify a series. With ``["market_id"]`` they process every
market at once; with no keys the whole DataFrame is treated as a single series.
"""
