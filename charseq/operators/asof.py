"""Rows with the state that held at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from charseq.session import materialize


def with_latest_state(events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str,
                      tiebreak: str) -> DataFrame:
    """``events`` with the other columns of the latest of ``states`` of the same ``key`` that isn't after them.

    ``states`` holds one row per key and time. Events without such a state, key or time get nulls; equal times
    match. Both are sorted together by key and time, and each event takes the last state before it in its
    range, or else in the ranges before. Ranges are balanced by sampling, so that a key of any size, whose
    events ``tiebreak`` sets apart, is shared among tasks.
    """
    values = [c for c in states.columns if c != key]
    no_event = F.lit(None).cast(events.select(F.struct("*")).schema[0].dataType)
    state_rows = states.where(F.col(state_time).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(state_time).alias("time"), F.lit(None).cast(events.schema[tiebreak].dataType).alias("tie"),
        F.struct(F.col(key).alias("key"), F.struct(*values).alias("values")).alias("state"), no_event.alias("event"))
    event_rows = events.select(
        F.col(key).alias("key"), F.col(event_time).alias("time"), F.col(tiebreak).alias("tie"),
        F.lit(None).cast(state_rows.schema["state"].dataType).alias("state"), F.struct("*").alias("event"))
    # Of equal times, states come first.
    order = ["key", "time", F.col("event").isNotNull(), "tie"]
    rows = materialize(state_rows.unionByName(event_rows).orderBy(*order).select(
        "event", "state", F.monotonically_increasing_id().alias("place")), "states_and_events")
    rows = rows.withColumn("part", F.shiftright("place", 33))
    inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    ranges = rows.groupBy("part").agg(F.max_by("state", F.when(F.col("state").isNotNull(), F.col("place"))).alias("last"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    ranges = ranges.select("part", F.last("last", ignorenulls=True).over(before).alias("earlier"))
    found = rows.withColumn("state", F.last("state", ignorenulls=True).over(inside)).join(F.broadcast(ranges), "part")
    found = found.where("event is not null").withColumn("state", F.coalesce("state", "earlier"))
    holds = (F.col("state.key") == F.col("event")[key]) & F.col("event")[event_time].isNotNull()
    return found.select("event.*", *(F.when(holds, F.col("state.values")[c]).alias(c) for c in values))
