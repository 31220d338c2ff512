from strata.__main__ import main


def test_cli_writes_a_result(spark, sf0001, tmp_path):
    out = tmp_path / "gold"
    assert main(["gold_by_region", sf0001, "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() >= 1
