"""Column functions: name keys, synthetic birth stamps, partition numbers, messages."""

from tallyhouse.functions.names import is_blank, name_key, name_length
from tallyhouse.functions.timeline import (
    birth_stamp,
    births_before,
    minutes_offset,
    range_partition_no,
    year_start,
    yearly_boundaries,
    ntz_micros,
)
from tallyhouse.functions.messages import audit_entry, coverage_message, log_time, log_time_text

__all__ = [
    "audit_entry", "birth_stamp", "births_before", "coverage_message", "is_blank", "log_time",
    "log_time_text", "minutes_offset", "name_key", "name_length", "ntz_micros",
    "range_partition_no", "year_start", "yearly_boundaries",
]
