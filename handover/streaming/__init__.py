"""Structured Streaming jobs that incrementally update stored results as files arrive.

Each job takes streaming DataFrames and a `TableStore`, and returns a writer on which the caller
sets a trigger and starts the query. No job drops late data, and each micro-batch is committed
exactly once.
"""
