"""Streaming jobs that update tables as orders, subscriptions and logged calls arrive.

Each takes streaming DataFrames and an ``OutputFolder`` for its tables and checkpoints, and returns the
started query. By default a query processes the available data and stops, which suits scheduled runs; with
``every`` it keeps running at that trigger interval. Results do not depend on batching, arrival order or restarts.
"""
