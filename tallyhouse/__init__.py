"""tallyhouse: build and query a warehouse of first-name birth counts on Spark.

The library loads delivered count files (one national file per report year and
one file per region), validates them, derives a name dimension with dense
surrogate keys, builds national and regional count facts, expands counts into
one synthetic, timestamped row per birth, and stores that detail range
partitioned by time.  Every step is a DataFrame transformation, so Catalyst
plans the joins, aggregations and shuffles.
"""

__version__ = "1.0"
