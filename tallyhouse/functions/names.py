"""Name comparison rules.

Names that differ only by letter case or trailing spaces are the same name
(``Kelan``, ``KELAN`` and ``Kelan  ``); a leading space makes a different
name.  The warehouse therefore joins, groups and keys on ``name_key``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(first_name: Column | str) -> Column:
    """Comparison key of a name: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(_col(first_name)))


def name_length(first_name: Column | str) -> Column:
    """Characters of a name, trailing spaces excluded."""
    return F.length(F.rtrim(_col(first_name)))


def is_blank(value: Column | str) -> Column:
    """True for a missing field: null, or an empty string."""
    c = _col(value)
    return c.isNull() | (c.cast("string") == F.lit(""))
