"""Whole jobs. Each takes a session and the folder holding the source tables
(``<folder>/<table>.parquet``), runs on Spark and returns a DataFrame.

Next to several jobs sits a ``*_SQL`` constant: the same result stated in plain SQL over
the source tables (DuckDB dialect), used by the test-suite as an independent check.
"""
