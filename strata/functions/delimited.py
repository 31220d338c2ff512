"""Splitting one delimited text line into its fields.

A separator counts only outside double quotes, that is where an even number of quote
characters precede it, and a field wrapped whole in quotes loses them, so ``1;"A;B";SE``
has the three fields ``1``, ``A;B`` and ``SE``. An empty field is NULL.

Both paths are JVM expressions that stay in generated code: a line without a quote splits on
the bare separator (Java's split needs no regular expression for one plain character); a line
with quotes is cut at its quotes and folded back together, so that separators inside quotes
stay in their field.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _split_quoted(col: Column, sep: str, quote: str) -> Column:
    s, q = re.escape(sep), re.escape(quote)
    segments = F.split(col, q, -1)
    # Segment i lies outside quotes when i is even. Start from the fields of segment 0 and
    # fold in the rest: an inside segment extends the last field (with its opening quote);
    # an outside segment extends it up to its first separator and adds its other fields.
    rest = F.slice(segments, 2, F.size(segments) - 1)
    indexed = F.transform(rest, lambda seg, i: F.struct(seg.alias("seg"), (i + 1).alias("i")))

    def fold(acc: Column, e: Column) -> Column:
        head = F.slice(acc, 1, F.size(acc) - 1)
        last = F.element_at(acc, -1)
        pieces = F.split(e["seg"], s, -1)
        inside = F.concat(head, F.array(F.concat(last, F.lit(quote), e["seg"])))
        outside = F.concat(
            head,
            F.array(F.concat(last, F.lit(quote), F.get(pieces, 0))),
            F.slice(pieces, 2, F.size(pieces) - 1),
        )
        return F.when(e["i"] % 2 == 1, inside).otherwise(outside)

    return F.aggregate(indexed, F.split(F.get(segments, 0), s, -1), fold)


def split_outside_quotes(line: Column | str, sep: str = ";", quote: str = '"') -> Column:
    """All raw fields of ``line`` as an array of strings, trailing empty fields included."""
    col = F.col(line) if isinstance(line, str) else line
    return F.when(col.contains(quote), _split_quoted(col, sep, quote)).otherwise(F.split(col, re.escape(sep), -1))


def unquote(field: Column, quote: str = '"') -> Column:
    """Drop the quotes around a field that is quoted whole; other text is unchanged.

    The pattern runs only on fields that start with a quote, so plain fields cost one check.
    """
    q = re.escape(quote)
    return F.when(field.startswith(quote), F.regexp_replace(field, f"(?s)^{q}(.*){q}\\z", "$1")).otherwise(field)


def field_at(fields: Column, index: int, quote: str = '"') -> Column:
    """Field ``index`` (0-based) of a split line: NULL when missing or empty, quotes removed.

    ``get`` returns NULL past the end whatever the session's ANSI setting.
    """
    raw = F.get(fields, index)
    return F.when(raw != "", unquote(raw, quote))
