"""Event-log operators: taken rows, payload parsing, event classes, de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paratime.functions.paths import is_backup, is_taken
from paratime.functions.payload import payload_columns

RAW_COLUMNS = [
    "interview__id",
    "order",
    "event",
    "responsible",
    "role",
    "timestamp_utc",
    "tz_offset",
    "parameters",
    "export_file",
]

# Event classes for timing. Active events are charged the time since the
# previous remaining event; start events open a stretch of work; stop events
# close one, so the next active event gets no gap. All other events are
# passive and are dropped before timing.
ACTIVE_EVENTS = ("AnswerSet", "AnswerRemoved", "CommentSet")
START_EVENTS = ("InterviewCreated", "Resumed", "Restarted")
STOP_EVENTS = ("Paused", "Completed")

ACTIVE = "active"
START = "start"
STOP = "stop"


def taken_events(paradata: DataFrame, file_name: str = "paradata.tab") -> DataFrame:
    """Rows from files the default scan takes (backups and other files left out)."""
    return paradata.where(is_taken(F.col("export_file"), file_name))


def with_payload(events: DataFrame) -> DataFrame:
    """Add ``variable``, ``value`` and ``row`` parsed from ``parameters``."""
    return events.withColumns(payload_columns(F.col("parameters")))


def event_class(
    event: Column,
    active=ACTIVE_EVENTS,
    start=START_EVENTS,
    stop=STOP_EVENTS,
) -> Column:
    """'active', 'start', 'stop' or null (passive)."""
    return (
        F.when(event.isin(list(active)), F.lit(ACTIVE))
        .when(event.isin(list(start)), F.lit(START))
        .when(event.isin(list(stop)), F.lit(STOP))
    )


def dedup_events(paradata: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (interview__id, order) over all files, backups included.

    The kept copy is the one from the smallest file name not ending '.bak',
    else from the smallest name; all its columns come from that same copy.
    Grouping is on the event key, so groups are tiny. Rows are dealt out by it
    first: copies come from different files, so little could be removed before
    the shuffle, and a task would sort all rows of its file split for that. With
    ``columns``, only the event key and these are read and returned.
    """
    payload_cols = columns or [c for c in RAW_COLUMNS if c not in ("interview__id", "order")]
    preference = F.struct(is_backup(F.col("export_file")), F.col("export_file"))
    grouped = paradata.repartition("interview__id", "order").groupBy("interview__id", "order").agg(
        F.min_by(F.struct(*payload_cols), preference).alias("_copy")
    )
    return grouped.select(
        "interview__id", "order", *[F.col(f"_copy.{c}").alias(c) for c in payload_cols]
    ).select(*[c for c in RAW_COLUMNS if c in ("interview__id", "order", *payload_cols)])
