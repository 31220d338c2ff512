"""Text standardisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 only; tabs and no-break spaces stay. NULL stays NULL."""
    return F.trim(_col(c))


def standardize(c: Column | str) -> Column:
    """Trim spaces, then upper-case per Unicode; accents and U+FFFD are kept."""
    return F.upper(F.trim(_col(c)))
