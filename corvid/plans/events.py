"""What led up to each event of a user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.sources.staging import stage

HOUR = 3_600_000_000


def _with_run_before(rows: DataFrame, *keys: str) -> DataFrame:
    """Adds to ``candidate`` (time, value, type) the last candidate before it of
    another type, among the rows of ``keys``."""
    # Nulls are no candidates and sort first.
    in_order = Window.partitionBy(*keys).orderBy("candidate")
    before = F.last("candidate", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_before", before)
    new_run = F.col("candidate").isNotNull() & (F.col("_before.type") != F.col("candidate.type"))
    other = F.last(F.when(new_run, F.col("_before")), ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("known", F.when(F.col("candidate").isNotNull(), F.struct("candidate", other.alias("other")))).drop("_before")


def event_values_as_of(events: DataFrame) -> DataFrame:
    """Every event with the latest earlier value of another type of event of the
    same user (prev_ts, prev_event_type, prev_value; null if there is none).

    Of values at the same latest instant the greatest counts, then the greatest
    type.  Events without user, time or type get none.

    Hours of a user are put in order side by side, however busy the user is.
    Of every hour only its last value and the last one of another type matter
    to later hours."""
    columns = ["event_id", "ts", "user_id", "event_type", "value"]
    events = events.select(*columns)
    complete = F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isNotNull()
    # Taken from the parts of the clock, which no time zone shifts.
    hour = F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour("ts")
    within = F.minute("ts").cast("bigint") * 60_000_000 + (F.expr("extract(SECOND FROM ts)") * 1_000_000).cast("bigint")
    timed = events.where(complete).withColumn("hour", hour).withColumn("micros", F.col("hour") * HOUR + within)
    candidate = F.when(F.col("value").isNotNull(), F.struct(
        "micros", "value", F.col("event_type").alias("type"), "ts"))
    timed = stage(_with_run_before(timed.withColumn("candidate", candidate), "user_id", "hour"), "timed-events")

    # The last two values of every hour are what later hours may need.
    lasts = timed.groupBy("user_id", "hour").agg(F.max("known").alias("known"))
    ends = _with_run_before(lasts.select("user_id", "hour", F.explode(
        F.array("known.other", "known.candidate")).alias("candidate")).where("candidate IS NOT NULL"), "user_id")
    earlier_hours = F.max("known").over(Window.partitionBy("user_id").orderBy("hour").rangeBetween(Window.unboundedPreceding, -1))
    # Hours without a value are asked too.
    states = (lasts.select("user_id", "hour").withColumn("known", F.lit(None).cast(ends.schema["known"].dataType))
              .unionByName(ends.select("user_id", "hour", "known")))
    carried = (states.withColumn("carried", earlier_hours).groupBy("user_id", "hour").agg(F.max("carried").alias("carried")))

    same_hour = F.max("known").over(Window.partitionBy("user_id", "hour").orderBy("micros")
                                    .rangeBetween(Window.unboundedPreceding, -1))
    found = timed.withColumn("here", same_hour).join(carried, ["user_id", "hour"])

    def if_other(value: Column) -> Column:
        return F.when(value["type"] != F.col("event_type"), value)

    prev = F.coalesce(*(if_other(F.col(f"{state}.{which}")) for state in ("here", "carried") for which in ("candidate", "other")))
    found = found.withColumn("prev", prev).select(
        *columns, F.col("prev.ts").alias("prev_ts"), F.col("prev.type").alias("prev_event_type"),
        F.col("prev.value").alias("prev_value"))
    return found.unionByName(events.where(~complete), allowMissingColumns=True)
