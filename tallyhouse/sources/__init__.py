"""Inputs and stored tables.

Delivered files reach the warehouse either as raw comma-separated files in a
folder (:func:`read_yearly_csv`, :func:`read_region_csv`) or already split
into fields in a landing table that keeps one row per delivered line with its
``file_name`` and arrival time.  Both shapes feed the same selection
functions, which pick the files a load reads.
"""

from tallyhouse.sources.landing import (
    MissingSourceFile,
    read_region_csv,
    read_yearly_csv,
    region_file_rows,
    region_files_listed,
    tag_source_year,
    unlisted_region_files,
    yearly_file_rows,
)
from tallyhouse.sources.lookup import check_region_lookup, region_lookup
from tallyhouse.sources.warehouse import Warehouse

__all__ = [
    "MissingSourceFile", "Warehouse", "check_region_lookup",
    "read_region_csv", "read_yearly_csv", "region_file_rows", "region_files_listed",
     "yearly_file_rows",
]
