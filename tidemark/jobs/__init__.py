"""Runnable jobs, each a function of ``(spark, root, **parameters)`` returning a DataFrame."""
