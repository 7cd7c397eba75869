"""Structured Streaming jobs.

Each ``start_*`` function takes any stream of messages and returns the running query. The companion functions that
take ``(spark, data_dir)`` replay historical data through that query and return its output.
"""
