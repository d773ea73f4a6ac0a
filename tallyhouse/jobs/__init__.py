"""Runnable jobs: each takes a Spark session and the folder holding the
delivery tables (``yearly_counts``, ``region_counts``, ``region_codes`` as
Parquet) and returns its result as a DataFrame."""
