"""Ready-made jobs over the landed tables in a source folder.

Every job is a function of ``(spark, source_dir)`` plus keyword parameters with defaults,
returning a ``DataFrame``. Jobs that store tables put them in namespaces of their own (see
``plans.layers.fresh_table`` and ``LayerTables.fresh``) unless the caller passes table names.

Beside several jobs sits a DuckDB SQL constant stating the same result over the landed
tables, registered as views under their names; the tests compare the two.
"""
