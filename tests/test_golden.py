"""The edge-case file through the delimited reader and the line parser, then all three layers."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.operators.records import raw_records
from strata.plans.layers import LayerTables, read_gold, refresh
from strata.sources.catalog import read_table
from strata.sources.files import read_delimited

RUN = dt.date(2024, 1, 15)

# Made-up municipality lines, each exercising one parsing or standardising rule.
EDGE_LINES = [
    "id;nome;uf",
    "101;São Teste;SP",
    " 102 ; vila alta ; sp ",
    "103;Lago;rj",
    "103;Lago;rj",
    "104;Porto;RS",
    "105;Campo;DF",
    "106;Praia;BA",
    "107;Mata;AM",
    ";Nula;MG",
    "   ;Vazia;MG",
    "abc;Texto;PR",
    "108.7;Decimal;PR",
    "2147483648;Grande;XX",
    "109;Curta",
    "110;Longa;TO;extra",
    '111;"A;B";SE',
    "112;Tab;\tSP",
    "113;Branco;  ",
]

EXPECTED_SILVER = {
    (None, "NOME", "UF", "UNKNOWN"),
    (101, "SÃO TESTE", "SP", "SUDESTE"),
    (102, "VILA ALTA", "SP", "SUDESTE"),
    (103, "LAGO", "RJ", "SUDESTE"),
    (104, "PORTO", "RS", "SUL"),
    (105, "CAMPO", "DF", "CENTRO_OESTE"),
    (106, "PRAIA", "BA", "NORDESTE"),
    (107, "MATA", "AM", "NORTE"),
    (None, "VAZIA", "MG", "SUDESTE"),
    (None, "TEXTO", "PR", "SUL"),
    (108, "DECIMAL", "PR", "SUL"),
    (None, "GRANDE", "XX", "UNKNOWN"),
    (109, "CURTA", None, "UNKNOWN"),
    (110, "LONGA", "TO", "NORTE"),
    (111, "A;B", "SE", "NORDESTE"),
    (112, "TAB", "\tSP", "UNKNOWN"),
    (113, "BRANCO", "", "UNKNOWN"),
}

EXPECTED_GOLD = [
    ("PR", 2), ("RJ", 2), ("SP", 2), (None, 1), ("", 1), ("\tSP", 1), ("AM", 1), ("BA", 1),
    ("DF", 1), ("MG", 1), ("RS", 1), ("SE", 1), ("TO", 1), ("UF", 1), ("XX", 1),
]


@pytest.fixture()
def edge_file():
    folder = tempfile.mkdtemp(prefix="strata-edge-")
    path = os.path.join(folder, "municipios.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(EDGE_LINES) + "\n")
    return path


def _check_layers(spark, tables, rows):
    assert rows == {"bronze": 19, "silver": 18, "gold": 15}
    silver = read_table(spark, tables.silver)
    assert silver.columns == ["municipio_id", "municipio_name", "state", "ingestion_date", "region"]
    got = [(r.municipio_id, r.municipio_name, r.state, r.region) for r in silver.collect()]
    assert set(got) == EXPECTED_SILVER and len(got) == 18
    gold = read_gold(spark, tables).collect()
    assert [(r.state, r.municipality_count) for r in gold] == EXPECTED_GOLD
    assert {r.reference_ingestion_date for r in gold} == {RUN}


def test_edge_file_through_reader(spark, edge_file):
    tables = LayerTables.fresh()
    rows = refresh(read_delimited(spark, edge_file), tables, on=RUN)
    _check_layers(spark, tables, rows)


def test_edge_lines_through_parser(spark):
    lines = spark.createDataFrame([(i + 1, 1, i + 1, line) for i, line in enumerate(EDGE_LINES)],
                                  "line_id BIGINT, file_id BIGINT, line_no INT, line STRING")
    tables = LayerTables.fresh()
    rows = refresh(raw_records(lines, keep=(), with_field_count=False), tables, on=RUN)
    _check_layers(spark, tables, rows)


def test_results_ignore_ansi_and_partitioning(spark):
    lines = spark.createDataFrame([(i + 1, 1, i + 1, line) for i, line in enumerate(EDGE_LINES)],
                                  "line_id BIGINT, file_id BIGINT, line_no INT, line STRING")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    results = []
    try:
        for ansi, parts in (("true", 1), ("false", 5)):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            tables = LayerTables.fresh()
            refresh(raw_records(lines.repartition(parts), keep=(), with_field_count=False), tables, on=RUN)
            results.append(sorted((r.state or "~", r.municipality_count) for r in read_gold(spark, tables).collect()))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert results[0] == results[1]


def test_empty_and_missing_inputs(spark):
    folder = tempfile.mkdtemp(prefix="strata-empty-")
    empty = os.path.join(folder, "empty.csv")
    open(empty, "w").close()
    assert read_delimited(spark, empty).count() == 0
    with pytest.raises(Exception):
        read_delimited(spark, os.path.join(folder, "missing.csv")).count()


def test_latin1_and_crlf_inputs(spark):
    folder = tempfile.mkdtemp(prefix="strata-enc-")
    latin = os.path.join(folder, "latin.csv")
    with open(latin, "wb") as f:
        f.write("201;São;SP\r\n202;Ipê;MG\r\n".encode("latin-1"))
    rows = read_delimited(spark, latin, encoding="ISO-8859-1").collect()
    assert [(r.municipio_id, r.municipio_name, r.state) for r in rows] == [("201", "São", "SP"), ("202", "Ipê", "MG")]
    comma = os.path.join(folder, "comma.csv")
    with open(comma, "w") as f:
        f.write("301,Vila,SP\n")
    row = read_delimited(spark, comma).first()
    assert row.municipio_id == "301,Vila,SP" and row.state is None
    assert read_delimited(spark, comma).select(F.col("municipio_name")).first()[0] is None


def test_byte_order_mark_and_crlf(spark):
    folder = tempfile.mkdtemp(prefix="strata-bom-")
    path = os.path.join(folder, "bom.csv")
    with open(path, "wb") as f:
        f.write("\ufeff201;São;SP\r\n202;Ipê;MG\r\n".encode("utf-8"))
    rows = [tuple(r) for r in read_delimited(spark, path).collect()]
    assert rows == [("201", "São", "SP"), ("202", "Ipê", "MG")]


def test_records_keep_their_source_file(spark):
    folder = tempfile.mkdtemp(prefix="strata-src-")
    for name, lines in (("a.csv", ["1;A;SP", "2;B;RJ"]), ("b.csv", ["3;C;MG"])):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    rows = read_delimited(spark, folder, with_source=True).collect()
    got = sorted((r.municipio_id, os.path.basename(r.source_file)) for r in rows)
    assert got == [("1", "a.csv"), ("2", "a.csv"), ("3", "b.csv")]
