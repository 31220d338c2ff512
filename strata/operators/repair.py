"""Repairing damaged records from sound records of the same municipality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.classify import classify
from strata.operators.registry import RECENCY
from strata.operators.sequence import latest_per_key
from strata.presets import REGION_STATES, UNKNOWN_REGION

#: What stands for characters that were lost to a wrong encoding.
DAMAGED = "�"


def sound_name() -> Column:
    name = F.col("municipio_name")
    return F.coalesce((name != "") & ~name.contains(DAMAGED), F.lit(False))


def known_state() -> Column:
    return classify("state", REGION_STATES, UNKNOWN_REGION) != UNKNOWN_REGION


def is_sound() -> Column:
    """Whether a standardised record has an id, an undamaged name and a known state."""
    return F.col("municipio_id").isNotNull() & sound_name() & known_state()


def repaired_records(records: DataFrame) -> DataFrame:
    """The records that are not sound, repaired where sound records leave only one answer.

    ``records`` are standardised, with the columns of ``RECENCY``. A missing id is set when all sound records
    of that name and state share one id. A record with an id takes a damaged name or unknown state from the id's
    latest sound record. Other values stay. ``repaired`` tells whether the record is sound now.
    """
    sound, broken = records.where(is_sound()), records.where(~is_sound()).select("file_id", "line_no", "municipio_id", "municipio_name", "state")
    ids = sound.groupBy("municipio_name", "state").agg(F.min("municipio_id").alias("_id"), F.max("municipio_id").alias("_last"))
    without = broken.where(F.col("municipio_id").isNull()).drop("municipio_id")
    without = without.join(ids.where(F.col("_id") == F.col("_last")).drop("_last"), ["municipio_name", "state"], "left").withColumnRenamed("_id", "municipio_id")
    latest = latest_per_key(sound, ["municipio_id"], RECENCY, ["municipio_name", "state"])
    latest = latest.select("municipio_id", F.col("municipio_name").alias("_name"), F.col("state").alias("_state"))
    named = broken.where(F.col("municipio_id").isNotNull()).join(latest, "municipio_id", "left").withColumns({
        "municipio_name": F.when(sound_name(), F.col("municipio_name")).otherwise(F.coalesce("_name", "municipio_name")),
        "state": F.when(known_state(), F.col("state")).otherwise(F.coalesce("_state", "state")),
    }).drop("_name", "_state")
    region = classify("state", REGION_STATES, UNKNOWN_REGION).alias("region")
    return named.unionByName(without).select("file_id", "line_no", "municipio_id", "municipio_name", "state", region, is_sound().alias("repaired"))
