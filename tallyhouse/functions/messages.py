"""Audit-log text: version-tagged entries, load times and coverage messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def audit_entry(unit: Column | str, version: str) -> Column:
    """``'(ver <version>) ' + unit``; a null unit gives a null entry."""
    u = F.col(unit) if isinstance(unit, str) else unit
    return F.concat(F.lit(f"(ver {version}) "), u.cast("string"))


def log_time() -> Column:
    """Local load time in whole seconds, without time zone."""
    return F.date_trunc("second", F.localtimestamp()).cast("timestamp_ntz")


def log_time_text(ts: Column | str) -> Column:
    """Log clock text: date and time to tenths of a second."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss.S")


def coverage_message(table: Column | str, first_year: Column | str, last_year: Column | str) -> Column:
    """``'<table> has data from <first> to <last>'``; null when a year is null."""
    t = F.col(table) if isinstance(table, str) else table
    lo = F.col(first_year) if isinstance(first_year, str) else first_year
    hi = F.col(last_year) if isinstance(last_year, str) else last_year
    return F.concat(t, F.lit(" has data from "), lo.cast("string"), F.lit(" to "), hi.cast("string"))
