"""Typing integer text without depending on the session's ANSI setting.

Valid integer text is an optional sign and digits, optionally followed by '.' and digits,
whose integer part fits the target type. The lenient cast keeps the integer part of valid
text ('12.7' gives 12) and gives NULL for anything else; the strict cast fails the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"^([+-]?[0-9]+)(\.[0-9]+)?\z"
INTEGER_SHAPE = r"^[+-]?[0-9]+\z"
FRACTION_SHAPE = r"^[+-]?[0-9]+\.[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _integer_part(c: Column) -> Column:
    return F.regexp_extract(c, INT_TEXT, 1)


# Up to this many plain digits always fit the type, so such text is cast without a pattern.
_SAFE_DIGITS = {"int": 9, "bigint": 18}


def lenient_int(c: Column | str, to: str = "int") -> Column:
    """Integer part of valid integer text as ``to``; NULL for other text or out of range.

    Short runs of plain digits, the common case, are cast directly; anything else goes
    through the full pattern.
    """
    col = _col(c)
    general = _integer_part(col).try_cast(to)
    safe = _SAFE_DIGITS.get(to)
    if safe is None:
        return general
    plain = (F.translate(col, "0123456789", "") == "") & F.length(col).between(1, safe)
    return F.when(plain, col.try_cast(to)).otherwise(general)


def is_int_text(c: Column | str, to: str = "int") -> Column:
    """True when the text is valid integer text whose integer part fits ``to``; NULL for NULL."""
    col = _col(c)
    return F.when(col.isNotNull(), lenient_int(col, to).isNotNull())


def strict_int(c: Column | str, to: str = "int", what: str = "id") -> Column:
    """As ``lenient_int`` for valid text, but NULL passes and any other value fails the query."""
    col = _col(c)
    return F.when(col.isNull() | is_int_text(col, to), lenient_int(col, to)).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid {what} for a {to} cast: '"), col, F.lit("'")))
    )


def digits_to_long(c: Column | str) -> Column:
    """A 64-bit integer from text of digits only; NULL when missing, empty or not all digits."""
    col = _col(c)
    return F.when(col.rlike(r"^[0-9]+\z"), col.try_cast("bigint"))


def int_text_form(c: Column | str, to: str = "int") -> Column:
    """The form of an id: null, blank, integer, fraction, out_of_range or other."""
    col = _col(c)
    in_range = lenient_int(col, to).isNotNull()
    return (
        F.when(col.isNull(), "null")
        .when(col == "", "blank")
        .when(col.rlike(INTEGER_SHAPE) & in_range, "integer")
        .when(col.rlike(FRACTION_SHAPE) & in_range, "fraction")
        .when(col.rlike(INTEGER_SHAPE) | col.rlike(FRACTION_SHAPE), "out_of_range")
        .otherwise("other")
    )
