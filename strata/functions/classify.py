"""Mapping codes to labels through literal lists."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify(c: Column | str, groups: Mapping[str, Iterable[str]], default: str) -> Column:
    """The first label whose codes contain the value, else ``default`` (NULL included)."""
    col = _col(c)
    expr = None
    for label, codes in groups.items():
        cond = col.isin(list(codes))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def is_valid_code(c: Column | str, codes: Iterable[str]) -> Column:
    """True when the value is one of ``codes``; False for NULL."""
    return F.coalesce(_col(c).isin(list(codes)), F.lit(False))
