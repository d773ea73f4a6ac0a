"""Synthetic birth stamps and time-range partition numbers.

Birth number ``n`` (1-based) of a count row of report year ``y`` is stamped at
midnight of 1 January ``y`` plus ``floor(n * 51 / 10)`` minutes.  The step is
exact integer arithmetic, never a float, so stamps run 00:05, 00:10, ...,
00:45, 00:51.  Large counts run past the end of the year; the stamp is kept
as it is and the birth year follows the stamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import (
    PARTITION_FIRST_BOUNDARY_YEAR,
    PARTITION_LAST_BOUNDARY_YEAR,
    STEP_DENOMINATOR,
    STEP_NUMERATOR,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_start(year: Column | str) -> Column:
    """Midnight of 1 January of ``year`` as a timestamp without time zone."""
    return F.make_timestamp_ntz(_col(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def minutes_offset(n: Column | str) -> Column:
    """Whole minutes after the year start of birth number ``n``.

    ``n * 51`` is an exact integer and its true quotient by 10 is at least
    0.1 away from the next integer, so the floor of the double quotient is
    exact for every n below 2**53 / 51.
    """
    scaled = _col(n).cast("long") * F.lit(STEP_NUMERATOR)
    return F.floor(scaled / F.lit(STEP_DENOMINATOR)).cast("long")


def birth_stamp(year: Column | str, n: Column | str) -> Column:
    """Synthetic timestamp of birth number ``n`` of report year ``year``."""
    return F.timestamp_add("MINUTE", minutes_offset(n), year_start(year))


def births_before(minutes: Column) -> Column:
    """Number of birth numbers n >= 1 whose stamp lies strictly before ``minutes``
    after the year start (``minutes`` >= 0): the n with 51 n < 10 minutes."""
    m = minutes.cast("long") * F.lit(STEP_DENOMINATOR)
    # count of n >= 1 with STEP_NUMERATOR * n < m  ==  ceil(m / 51) - 1
    return F.greatest(F.ceil(m / F.lit(STEP_NUMERATOR)).cast("long") - F.lit(1), F.lit(0).cast("long"))


def yearly_boundaries(
    first_year: int = PARTITION_FIRST_BOUNDARY_YEAR,
    last_year: int = PARTITION_LAST_BOUNDARY_YEAR,
) -> list[dt.datetime]:
    """1 January 00:00 of every year in ``[first_year, last_year]``."""
    return [dt.datetime(y, 1, 1) for y in range(first_year, last_year + 1)]


def ntz(value: dt.datetime) -> Column:
    """A literal without time zone.  It is made from text: a datetime would pass through the zones of Python and the session."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """The full hour of a timestamp without time zone, in any session time zone."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def range_partition_no(ts: Column | str, boundaries: list[dt.datetime] | None = None) -> Column:
    """Partition number of a value under right-closed range boundaries.

    The number is 1 plus the count of boundaries at or before the value, so
    a boundary value belongs to the later partition and n boundaries give
    n + 1 partitions.  A null value has no partition.  Yearly boundaries, the
    default, are counted from the year alone.
    """
    c = _col(ts)
    if boundaries is None:
        years = PARTITION_LAST_BOUNDARY_YEAR - PARTITION_FIRST_BOUNDARY_YEAR + 1
        passed = F.year(c) - F.lit(PARTITION_FIRST_BOUNDARY_YEAR - 1)
        return F.when(c.isNotNull(), F.lit(1) + F.least(F.greatest(passed, F.lit(0)), F.lit(years))).cast("int")
    bounds = sorted(boundaries)
    total = F.lit(1)
    for b in bounds:
        total = total + (c >= ntz(b)).cast("int")
    return F.when(c.isNotNull(), total).cast("int")


def partition_no_of(value: dt.datetime, boundaries: list[dt.datetime] | None = None) -> int:
    """Driver-side twin of :func:`range_partition_no` for a literal bound."""
    bounds = sorted(boundaries if boundaries is not None else yearly_boundaries())
    return 1 + sum(1 for b in bounds if b <= value)


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone.

    Made of the date and the time of day, which do not depend on the session's
    time zone, unlike differences of timestamps.
    """
    c = _col(ts)
    seconds = F.unix_date(c.cast("date")).cast("long") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def new_year(year: Column | str) -> Column:
    """1 January of ``year`` as a date."""
    return F.make_date(_col(year), F.lit(1), F.lit(1))


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes from one date's midnight to another's, in any session time zone."""
    return F.date_diff(end, start).cast("long") * 1440
