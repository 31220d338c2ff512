"""Municipalities that may be registered twice: ids of one state with the same name, or names one character apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Longer remainders of a name are compared by their SHA-256 digests, so that a very long name stays small.
DIGEST_FROM = 64


def _without_one(name: str) -> Column:
    """Every position of the name, with what is left when its character is taken out."""
    def left(at: Column) -> Column:
        rest = F.concat(F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, F.char_length(name)))
        return F.struct(at.alias("at"), _short(rest).alias("rest"))

    return F.transform(F.sequence(F.lit(1), F.char_length(name)), left)


def _short(text: Column) -> Column:
    return F.when(F.char_length(text) < DIGEST_FROM, text).otherwise(F.sha2(text, 256))


def _near_names(names: DataFrame) -> DataFrame:
    """Per name, the ids of names that are one inserted, deleted or replaced character away, and the smallest of them.

    Two names differ by a replaced character exactly if they agree without the character at one position. One
    is the other with a character more exactly if taking out some character of it gives the other. So only
    names that are near each other meet, and each pair meets once. A name of n characters gives n rows.
    """
    cut = names.select("state", "municipio_name", "ids", "first_id", F.inline(_without_one("municipio_name")))
    others = Window.partitionBy("state", "at", "rest")
    together = cut.withColumns({"all_ids": F.sum("ids").over(others), "least": F.min("first_id").over(others)}).where(F.col("all_ids") > F.col("ids"))
    next_least = F.min(F.when(F.col("first_id") > F.col("least"), F.col("first_id"))).over(others)
    replaced = together.select(
        "state", "municipio_name", (F.col("all_ids") - F.col("ids")).alias("near_ids"),
        F.when(F.col("first_id") > F.col("least"), F.col("least")).otherwise(next_least).alias("near_id"),
    )

    longer = cut.select("state", "rest", F.struct("municipio_name", "ids", "first_id").alias("longer")).distinct()
    whole = names.select(F.col("state").alias("_state"), _short(F.col("municipio_name")).alias("_rest"), F.struct("municipio_name", "ids", "first_id").alias("shorter"))
    pairs = longer.join(whole, F.col("state").eqNullSafe(F.col("_state")) & (F.col("rest") == F.col("_rest")))
    sides = F.array(*(F.struct(F.col(f"{a}.municipio_name").alias("municipio_name"), F.col(f"{b}.ids").alias("near_ids"), F.col(f"{b}.first_id").alias("near_id"))
                      for a, b in (("longer", "shorter"), ("shorter", "longer"))))
    lengthened = pairs.select("state", F.inline(sides))
    return replaced.unionByName(lengthened).groupBy("state", "municipio_name").agg(F.sum("near_ids").alias("near_ids"), F.min("near_id").alias("near_id"))


def duplicate_ids(registry: DataFrame) -> DataFrame:
    """Ids whose name, or one a character apart, another id of the same state has; with the id it probably duplicates.

    ``registry`` has one row per municipio_id. Rows without a name are left out; NULL is a state of its own. The
    probable id is the smallest one with the same name, or else with a near name.
    """
    rows = registry.where(F.col("municipio_name") != "").select("municipio_id", "municipio_name", "state")
    key = ["state", "municipio_name"]
    names = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("ids"), F.min("municipio_id").alias("first_id"))

    def with_names(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        right = right.withColumnsRenamed({c: f"_{c}" for c in key})
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
        return left.join(right, same, how).drop(*(f"_{c}" for c in key))

    shared = with_names(rows, names.where("ids > 1"), "inner")
    second = shared.where("municipio_id > first_id").groupBy(*key).agg(F.min("municipio_id").alias("second_id"))
    known = with_names(with_names(names, second, "left"), _near_names(names), "left").where("ids > 1 or near_ids > 0")
    same_id = F.when(F.col("municipio_id") == F.col("first_id"), F.col("second_id")).otherwise(F.col("first_id"))
    return with_names(rows, known, "inner").select(
        "municipio_id", "municipio_name", "state", (F.col("ids") - 1).alias("same_name_ids"),
        F.coalesce("near_ids", F.lit(0)).alias("near_name_ids"),
        F.when(F.col("ids") > 1, same_id).otherwise(F.col("near_id")).alias("likely_id"),
    )
