"""Time between active events.

Each active event (answer set, answer removed, comment set) is charged the
time since the previous remaining event of its interview, where passive events
are dropped first. After a stop event (pause, completion) the next active
event gets no gap.

The obvious plan, a window partitioned by interview, puts every event of one
interview into one task; a single long interview can hold a large share of a
log. Instead events are windowed per (interview, order block): a block holds
at most ``2**block_bits`` consecutive order numbers, so no window partition
grows with the log. The last event of each block is carried into the next
block by a second window over one row per block (a partial aggregate, so
its shuffle is tiny). The join reuses the hash partitioning and sort order of
the first window, so the log itself is shuffled once.

The last event is found by one number that orders the events of a block. Spark
aggregates numbers in a hash table with one entry per block, whereas a maximum of
structs would make each task sort all events of its file split, and spill them.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paratime.operators.events import (
    ACTIVE,
    ACTIVE_EVENTS,
    START_EVENTS,
    STOP,
    STOP_EVENTS,
    event_class,
)

MICROS_PER_MINUTE = 60_000_000
DEFAULT_BLOCK_BITS = 16

_ORDER_KEYS = ["order", "timestamp_utc", "event", "parameters"]


def with_minutes(gaps: DataFrame) -> DataFrame:
    """Add ``elapsed_min`` (double), which follows from ``elapsed_us``."""
    return gaps.withColumn("elapsed_min", F.col("elapsed_us") / F.lit(float(MICROS_PER_MINUTE)))


def _place() -> Column:
    """One number that orders timed events by order, then timestamp (nulls first), then event name.

    Timestamps up to the year 9999 have 18 digits in microseconds, so with 16
    places for the names they stay within half of the 19 digits left for them.
    """
    names = sorted(ACTIVE_EVENTS + START_EVENTS + STOP_EVENTS)
    name = reduce(lambda found, i: found.when(F.col("event") == names[i], i), range(1, len(names)), F.when(F.col("event") == names[0], 0))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    at = F.coalesce(F.timestamp_diff("MICROSECOND", epoch, F.col("timestamp_utc")), F.lit(-(10**17) * 3))
    return F.col("order").cast("decimal(19,0)") * F.lit(Decimal(10**19)) + (at * 16 + name).cast("decimal(19,0)")


def with_gaps(events: DataFrame, block_bits: int = DEFAULT_BLOCK_BITS) -> DataFrame:
    """Active events with ``elapsed_us`` (bigint) and ``elapsed_min`` (double).

    ``events`` needs ``interview__id``, ``order``, ``event``, ``timestamp_utc``
    and ``parameters``; other columns pass through. Events are ordered by
    order, then timestamp; exact repeats are separate events. Zero and negative
    gaps stay in.
    """
    timed = events.withColumn("_cls", event_class(F.col("event"))).where(
        F.col("_cls").isNotNull()
    )
    timed = timed.withColumn("_block", F.shiftright(F.col("order"), block_bits))

    in_block = Window.partitionBy("interview__id", "_block").orderBy(*_ORDER_KEYS)
    windowed = timed.withColumns(
        {
            "_prev_ts": F.lag("timestamp_utc").over(in_block),
            "_prev_cls": F.lag("_cls").over(in_block),
        }
    )

    # Last event of every block (a partial aggregate: one small row per block
    # leaves each map task), then the last event before each block.
    block_last = timed.withColumn("_place", _place()).groupBy("interview__id", "_block").agg(
        F.max_by("timestamp_utc", "_place").alias("_last_ts"),
        F.max_by(F.col("_cls") == STOP, "_place").alias("_last_stops"),
    )
    by_block = Window.partitionBy("interview__id").orderBy("_block")
    carry = block_last.select(
        "interview__id",
        "_block",
        F.lag("_last_ts").over(by_block).alias("_carry_ts"),
        F.lag("_last_stops").over(by_block).alias("_carry_stops"),
    )

    # One row per block on the right; a merge join keeps the events in the
    # partitioning and order the first window already gave them.
    joined = windowed.join(carry.hint("merge"), ["interview__id", "_block"], "left")
    first_in_block = F.col("_prev_cls").isNull()
    prev_ts = F.when(first_in_block, F.col("_carry_ts")).otherwise(F.col("_prev_ts"))
    prev_stops = F.when(first_in_block, F.col("_carry_stops")).otherwise(F.col("_prev_cls") == STOP)
    elapsed_us = F.when(
        prev_ts.isNotNull() & ~prev_stops,
        F.timestamp_diff("MICROSECOND", prev_ts, F.col("timestamp_utc")),
    )
    out = with_minutes(
        joined.where(F.col("_cls") == F.lit(ACTIVE)).withColumn("elapsed_us", elapsed_us.cast("bigint"))
    )
    return out.drop("_cls", "_block", "_prev_ts", "_prev_cls", "_carry_ts", "_carry_stops")
