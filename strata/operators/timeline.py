"""What the change feed says at the end of each day or month.

Only the last event of an id within a period decides how the id stands at its end. Events are first
reduced to that one, so an id has at most as many rows as there are periods, however often it changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import standardize
from strata.functions.time import utc_date
from strata.operators.cdc import EVENT_ORDER, valid_events

RECORD = ("municipio_id", "municipio_name", "state")
CLASSES = ("current_records", "outdated_records", "different_records", "unknown_records")


def _period_ends(changes: DataFrame, period: Column) -> DataFrame:
    """Per id and period with an event: the last one's op, name, state and population, standardised."""
    events = valid_events(changes).withColumn("period", period)
    last = F.max(F.struct(*EVENT_ORDER, "op", "municipio_name", "state", "population")).alias("last")
    ends = events.groupBy("municipio_id", "period").agg(last)
    return ends.select(
        "municipio_id", "period", (F.col("last.op") != "D").alias("exists"),
        standardize(F.col("last.municipio_name")).alias("municipio_name"),
        standardize(F.col("last.state")).alias("state"), F.col("last.population").alias("population"),
    )


def monthly_trend(changes: DataFrame) -> DataFrame:
    """Municipalities and their population per state at the end of every month of the feed.

    A municipality adds to its state in the month whose end first finds it there and is taken off in the month of
    its next change. Running sums of these differences give each state's figures until its next
    difference, so no month has to look at all municipalities. States without any have no row; a population is
    NULL where none is known.
    """
    month = F.trunc(utc_date("changed_at"), "month")
    number = (F.year("period") * 12 + F.month("period")).cast("int")
    ends = _period_ends(changes, month).withColumn("month_no", number)
    following = F.lead("month_no").over(Window.partitionBy("municipio_id").orderBy("month_no"))
    stays = ends.withColumn("until", following).where(F.col("exists"))
    known = F.col("population").isNotNull().cast("int")

    def change(at: str, sign: int) -> Column:
        amounts = (F.lit(sign).alias("n"), (sign * known).alias("known"), (sign * F.coalesce("population", F.lit(0))).alias("people"))
        return F.struct(F.col(at).alias("month_no"), *amounts)

    changed = stays.select("state", F.inline(F.array(change("month_no", 1), change("until", -1)))).where(F.col("month_no").isNotNull())
    changed = changed.groupBy("state", "month_no").agg(*(F.sum(c).alias(c) for c in ("n", "known", "people")))
    last = ends.agg(F.max("month_no")).first()[0] or 0
    by_state = Window.partitionBy("state").orderBy("month_no")
    sums = changed.select("state", "month_no", *(F.sum(c).over(by_state).alias(c) for c in ("n", "known", "people")),
                          F.coalesce(F.lead("month_no").over(by_state), F.lit(last + 1)).alias("until"))
    months = sums.where(F.col("n") > 0).withColumn("month_no", F.explode(F.sequence("month_no", F.col("until") - 1)))
    return months.select(
        F.make_date(F.floor((F.col("month_no") - 1) / 12).cast("int"), F.pmod(F.col("month_no") - 1, F.lit(12)) + 1, F.lit(1)).alias("month"),
        "state", F.col("n").alias("municipios"), F.when(F.col("known") > 0, F.col("people")).alias("population"),
    )


def compare_records(records: DataFrame, changes: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file, how its records compare with the feed at the end of the file's business date.

    ``records`` has file_id and the columns of ``RECORD``; records without an id are left out. A record is current
    if it equals the id's last change, outdated if it equals an earlier one, different if it equals none
    and unknown if the id had no values yet. NULL equals NULL.

    Equal records for one date are judged once, however many files hold them. They stand in one order with the
    id's day ends, so each sees what came before it without being joined to it.
    """
    rows = records.where(F.col("municipio_id").isNotNull()).select("file_id", F.col("municipio_id").cast("bigint").alias("municipio_id"), "municipio_name", "state")
    rows = rows.groupBy("file_id", *RECORD).agg(F.count(F.lit(1)).alias("records"))
    rows = rows.join(files.select("file_id", "delivered_for"), "file_id")
    asked = rows.select(*RECORD, F.col("delivered_for").alias("day")).distinct().withColumn("kind", F.lit("record"))

    day = utc_date("changed_at")
    ends = _period_ends(changes, day).select(*RECORD, F.col("period").alias("day"), F.lit("end").alias("kind"), "exists")
    upserts = valid_events(changes).where(F.col("op") != "D")
    values = upserts.groupBy("municipio_id", standardize("municipio_name").alias("municipio_name"), standardize("state").alias("state"))
    values = values.agg(F.min(day).alias("day")).withColumn("kind", F.lit("value"))

    of_id, of_value = Window.partitionBy("municipio_id"), Window.partitionBy(*RECORD)
    until_day = lambda window: window.orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    is_end, is_value = F.col("kind") == "end", F.col("kind") == "value"
    latest = F.max(F.when(is_end, F.struct("day", "exists", "municipio_name", "state"))).over(until_day(of_id))
    seen = asked.unionByName(ends, allowMissingColumns=True).unionByName(values, allowMissingColumns=True).select(
        *RECORD, "day", "kind", latest.alias("latest"),
        F.max(is_value).over(until_day(of_id)).alias("any"), F.max(is_value).over(until_day(of_value)).alias("same"),
    ).where(F.col("kind") == "record")
    equal = F.col("latest.municipio_name").eqNullSafe(F.col("municipio_name")) & F.col("latest.state").eqNullSafe(F.col("state"))
    verdict = (
        F.when(~F.col("any"), CLASSES[3])
        .when(F.coalesce(F.col("latest.exists") & equal, F.lit(False)), CLASSES[0])
        .when(F.col("same"), CLASSES[1])
        .otherwise(CLASSES[2])
    )
    judged = seen.select(F.col("municipio_id").alias("_id"), F.col("municipio_name").alias("_name"), F.col("state").alias("_state"), F.col("day").alias("_day"), verdict.alias("verdict"))
    same_record = (F.col("municipio_id") == F.col("_id")) & (F.col("delivered_for") == F.col("_day"))
    same_record &= F.col("municipio_name").eqNullSafe(F.col("_name")) & F.col("state").eqNullSafe(F.col("_state"))
    per_file = rows.join(judged, same_record).groupBy("file_id").agg(
        F.sum("records").alias("records"), *(F.sum(F.when(F.col("verdict") == c, F.col("records"))).alias(c) for c in CLASSES)
    )
    counts = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("records", *CLASSES)]
    return files.join(per_file, "file_id", "left").select("file_id", "sender", "delivered_for", *counts)
