"""Structured Streaming jobs that process the data landed since their last run and then stop.

No job uses a watermark, because revisions must apply no matter how late they arrive. Each job
checkpoints alongside its tables and writes idempotently, so it is safe to restart at any point.
"""
