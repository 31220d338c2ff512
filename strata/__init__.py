"""strata: refine raw delimited municipality files into bronze, silver and gold tables on Spark.

The package is organised by role:

- ``strata.functions``: ``Column`` expressions (line splitting, trimming, lenient and strict
  integer casts, code classification).
- ``strata.sources``: readers for delivered files and landed tables, and the catalog sinks.
- ``strata.operators``: ``DataFrame -> DataFrame`` building blocks (records, summaries,
  quality checks, registry, change feed).
- ``strata.plans``: the layered jobs (bronze, silver, gold, full refresh, incremental and
  partitioned variants) that read and write catalog tables.
- ``strata.streaming``: the same work on Structured Streaming.
- ``strata.jobs``: ready-made jobs of ``(spark, source_dir)`` over the landed tables.

The caller owns the ``SparkSession``; nothing here creates, stops or reconfigures one.
"""

__all__ = ["presets"]
