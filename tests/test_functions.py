"""Column functions against plain-Python statements of the same rules, on generated input."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.classify import classify
from strata.functions.delimited import field_at, split_outside_quotes
from strata.functions.numbers import digits_to_long, int_text_form, lenient_int, strict_int
from strata.functions.text import standardize, trim_spaces
from strata.presets import REGION_STATES


def split_reference(line: str) -> list[str]:
    fields, current, inside = [], "", False
    for ch in line:
        if ch == '"':
            inside = not inside
            current += ch
        elif ch == ";" and not inside:
            fields.append(current)
            current = ""
        else:
            current += ch
    fields.append(current)
    return fields


def lenient_reference(text):
    if text is None:
        return None
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]+)?", text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**31) <= value < 2**31 else None


LINES = st.text(alphabet='a;" \tã', max_size=20)
IDS = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-. x", max_size=12),
    st.integers(min_value=-(2**40), max_value=2**40).map(str),
)


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(LINES, min_size=1, max_size=30))
def test_split_matches_quote_toggle(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i INT, line STRING")
    got = {r.i: list(r.f) for r in df.select("i", split_outside_quotes("line").alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == split_reference(line), line


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(IDS, min_size=1, max_size=30))
def test_lenient_int_matches_rule(spark, ids):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(ids)], "i INT, v STRING")
    got = {r.i: r.n for r in df.select("i", lenient_int("v").alias("n")).collect()}
    for i, v in enumerate(ids):
        assert got[i] == lenient_reference(v), v


def test_cast_forms_and_edges(spark):
    values = ["12", "+12", "-0", "12.7", "12.", "123\r", ".5", " 12", "1e3", "0x1F", "2147483647", "2147483648",
              "-2147483648", "-2147483649", "99999999999.5", "", None, "x12", "١٢"]
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    rows = df.select("v", lenient_int("v").alias("n"), int_text_form("v").alias("form")).collect()
    got = {r.v: (r.n, r.form) for r in rows}
    assert got["12"] == (12, "integer") and got["+12"] == (12, "integer") and got["-0"] == (0, "integer")
    assert got["12.7"] == (12, "fraction") and got["12."] == (None, "other")
    assert got["123\r"] == (None, "other")
    assert got[".5"] == (None, "other") and got[" 12"] == (None, "other") and got["1e3"] == (None, "other")
    assert got["0x1F"] == (None, "other") and got["١٢"] == (None, "other") and got["x12"] == (None, "other")
    assert got["2147483647"] == (2147483647, "integer") and got["2147483648"] == (None, "out_of_range")
    assert got["-2147483648"] == (-2147483648, "integer") and got["-2147483649"] == (None, "out_of_range")
    assert got["99999999999.5"] == (None, "out_of_range")
    assert got[""] == (None, "blank") and got[None] == (None, "null")


def test_strict_cast_fails_on_invalid_text(spark):
    import pytest

    ok = spark.createDataFrame([("7",), (None,), ("8.9",)], "v STRING")
    assert sorted((r.n is None, r.n) for r in ok.select(strict_int("v").alias("n")).collect()) == [
        (False, 7), (False, 8), (True, None)]
    bad = spark.createDataFrame([("7",), ("x7",)], "v STRING")
    with pytest.raises(Exception, match="x7"):
        bad.select(strict_int("v")).collect()


def test_text_and_classification(spark):
    # Made-up values: padding, tab, no-break space, accents and a replacement character.
    values = [" sp ", "\tsp", "sp ", "são", "a�b", None, "  "]
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    rows = df.select("v", trim_spaces("v").alias("t"), standardize("v").alias("u"),
                     classify(standardize("v"), REGION_STATES, "UNKNOWN").alias("r")).collect()
    got = {r.v: (r.t, r.u, r.r) for r in rows}
    assert got[" sp "] == ("sp", "SP", "SUDESTE")
    assert got["\tsp"] == ("\tsp", "\tSP", "UNKNOWN")
    assert got["sp "] == ("sp ", "SP ", "UNKNOWN")
    assert got["são"][1] == "SÃO" and got["a�b"][1] == "A�B"
    assert got[None] == (None, None, "UNKNOWN") and got["  "] == ("", "", "UNKNOWN")


def test_fields_and_population_digits(spark):
    df = spark.createDataFrame([('1;"A;B";SE;;x',), ("2",), ('3;"";"q"',)], "line STRING")
    fields = split_outside_quotes("line")
    rows = df.select(*[field_at(fields, i).alias(f"f{i}") for i in range(5)], F.size(fields).alias("n")).collect()
    assert tuple(rows[0]) == ("1", "A;B", "SE", None, "x", 5)
    assert tuple(rows[1]) == ("2", None, None, None, None, 1)
    assert tuple(rows[2]) == ("3", "", "q", None, None, 3)
    pops = spark.createDataFrame([("123",), ("",), ("12a",), (None,), ("-5",)], "v STRING")
    assert [r.p for r in pops.select(digits_to_long("v").alias("p")).collect()] == [123, None, None, None, None]
