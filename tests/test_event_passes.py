"""Jobs that take all their figures from one pass over the event log."""

from __future__ import annotations

from pyspark.sql import functions as F

from paratime.operators.gaps import with_gaps


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gaps_over_block_borders_without_sorting_file_splits(spark):
    """Invented log: events that share an order number and a time, right before a block border."""
    rows = [("A", 0, "AnswerSet", "10:00"), ("A", 1, "Paused", "10:02"), ("A", 1, "AnswerSet", "10:02"), ("A", 2, "AnswerSet", "10:05"),
            ("A", 3, "Resumed", "10:09"), ("A", 3, "CommentSet", "10:07"), ("A", 4, "AnswerSet", "10:10"), ("B", 9, "AnswerSet", "10:00")]
    log = spark.createDataFrame(rows, "interview__id string, order bigint, event string, at string").select(
        "interview__id", "order", "event", F.concat(F.lit("2024-01-01 "), "at").cast("timestamp_ntz").alias("timestamp_utc"), F.lit("q||1||").alias("parameters"))
    for bits in (0, 1, 2, 16):
        got = with_gaps(log, bits)
        assert "SortAggregate" not in plan_of(got)
        gaps = {(r["interview__id"], r["order"]): r["elapsed_min"] for r in got.collect()}
        assert gaps == {("A", 0): None, ("A", 1): 2.0, ("A", 2): None, ("A", 3): 2.0, ("A", 4): 1.0, ("B", 9): None}
