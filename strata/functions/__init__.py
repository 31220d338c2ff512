"""Column expressions built only from Spark's own functions, so they stay in generated code."""

from strata.functions.classify import classify, is_valid_code
from strata.functions.delimited import field_at, split_outside_quotes, unquote
from strata.functions.numbers import int_text_form, is_int_text, lenient_int, strict_int, digits_to_long
from strata.functions.text import standardize, trim_spaces
from strata.functions.time import seconds_between, utc_day_start_seconds, utc_instant

__all__ = [
    "classify",
    "is_valid_code",
    "field_at",
    "split_outside_quotes",
    "unquote",
    "int_text_form",
    "is_int_text",
    "lenient_int",
    "strict_int",
    "digits_to_long",
    "standardize",
    "trim_spaces",
    "seconds_between",
    "utc_day_start_seconds",
    "utc_instant",
]
