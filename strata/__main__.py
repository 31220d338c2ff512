"""Run one job from the command line, e.g. under spark-submit or a scheduler.

    python -m strata full_refresh /data/landing --run-date 2024-01-15 --show 30
    spark-submit --master yarn -m strata ...   (or a launcher script that calls main())

The job's result is printed (``--show``) or written as Parquet (``--output``); the elapsed time
and, for written results, the row count are logged. The session comes from the environment
(``spark-submit`` settings or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import sys
import time

from strata.jobs import cdc, files, layers, registry, reports, streams, upkeep
from strata.plans.layers import LayerTables

MODULES = (layers, files, registry, cdc, streams, upkeep, reports)


def available_jobs() -> dict:
    return {name: getattr(module, name) for module in MODULES for name in module.JOBS}


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        for name, fn in sorted(jobs.items()):
            print(f"{name:40s} {inspect.getdoc(fn).splitlines()[0]}")
        return 0
    parser = argparse.ArgumentParser(prog="strata", description="Run one refinement job over a source folder "
                                     "(--list shows the jobs).")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("source_dir", help="folder holding landing_files, municipio_lines, municipio_changes")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, help="pin the ingestion date (YYYY-MM-DD)")
    parser.add_argument("--tables", metavar="BRONZE,SILVER,GOLD", help="names of the layer tables to read and replace")
    parser.add_argument("--first-layer", choices=("silver", "gold"), help="with resume_refresh: the layer to resume at")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="write the result as Parquet to this path instead of printing")
    parser.add_argument("--explain", action="store_true", help="print the physical plan of the result")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s | %(levelname)s | %(message)s")
    log = logging.getLogger("strata")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"strata-{args.job}").getOrCreate()
    fn = jobs[args.job]
    kwargs = {}
    if args.run_date and "run_date" in inspect.signature(fn).parameters:
        kwargs["run_date"] = args.run_date
    if args.tables:
        if "tables" not in inspect.signature(fn).parameters or args.tables.count(",") != 2:
            parser.error("--tables takes three names, for a job of the layers")
        kwargs["tables"] = LayerTables(*args.tables.split(","))
    if args.first_layer:
        kwargs["first_layer"] = args.first_layer
    started = time.perf_counter()
    try:
        result = fn(spark, args.source_dir, **kwargs)
        if args.explain:
            result.explain("formatted")
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
            log.info("wrote %s rows to %s", spark.read.parquet(args.output).count(), args.output)
        elif args.show:
            result.show(args.show, truncate=False)
    except Exception:
        log.exception("job %s failed", args.job)
        return 1
    finally:
        log.info("job %s took %.2f s", args.job, time.perf_counter() - started)
    return 0


if __name__ == "__main__":
    sys.exit(main())
