"""Runnable queries and jobs.  Each takes ``(spark, root, **parameters)`` where ``root`` is
the warehouse folder holding ``<table>.parquet``, and returns a DataFrame."""
