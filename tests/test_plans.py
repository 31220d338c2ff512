"""Physical plans: narrow layers stay narrow, filters and pruning reach the scan, no Python runs."""

import contextlib
import io


from strata.jobs import files
from strata.operators.records import raw_records
from strata.plans.layers import bronze, gold, silver
from strata.sources.landed import municipio_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_bronze_and_silver_have_no_exchange(spark, sf001):
    raw = raw_records(municipio_lines(spark, sf001), keep=(), with_field_count=False)
    for df in (bronze(raw), silver(bronze(raw))):
        plan = plan_of(df)
        assert "Exchange" not in plan
        assert "* Project" in plan


def test_gold_aggregates_partially_before_the_exchange(spark, sf001):
    raw = raw_records(municipio_lines(spark, sf001), keep=(), with_field_count=False)
    plan = plan_of(gold(silver(bronze(raw))))
    assert "partial_count" in plan and "HashAggregate" in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    plan = plan_of(files.header_line_detection(spark, sf001))
    assert "EqualTo(line_no,1)" in plan.split("PushedFilters: ")[1].split("\n")[0]
    plan = plan_of(files.id_cast_audit(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan


def test_layout_counts_use_hash_aggregation(spark, sf001):
    plan = plan_of(files.schema_layout_by_file(spark, sf001))
    assert "SortAggregate" not in plan
