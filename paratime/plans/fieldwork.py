"""Fieldwork monitoring: interview status, supervision, coverage and team results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paratime.functions.paths import is_taken, version_from_path
from paratime.operators.actions import (
    APPROVED_BY_HEADQUARTERS,
    APPROVED_BY_SUPERVISOR,
    COMPLETED,
    DELETED,
    FIRST_ANSWER_SET,
    REJECTED_BY_SUPERVISOR,
    current_status,
    interview_flags,
    with_action_time,
)
from paratime.operators.events import dedup_events, taken_events
from paratime.operators.sequence import with_running
from paratime.operators.summary import agg_with_median, group_stats
from paratime.plans.durations import durations_per_interview, section_totals
from paratime.plans.pipeline import enriched_from_root
from paratime.sources.tables import SurveyTables
from paratime.session import survey_job


def interview_status(actions: DataFrame) -> DataFrame:
    return current_status(with_action_time(actions))


def merge_action_history(stored: DataFrame | None, new_actions: DataFrame) -> DataFrame:
    """Stored action history plus new rows, exact repeats once.

    Rerunning with rows already merged leaves the history, and so the status,
    unchanged.
    """
    cols = new_actions.columns
    merged = new_actions if stored is None else stored.select(*cols).unionByName(new_actions)
    return merged.distinct()


def upsert_status(spark: SparkSession, new_actions: DataFrame, history_path: str | None, out_path: str):
    """Merge new actions into a stored history and write history and status to ``out_path``.

    ``history_path`` is the previous run's history folder (None on the first
    run). Output goes to a new folder, so a stopped run never damages the
    stored table it read.
    """
    stored = spark.read.parquet(history_path) if history_path else None
    history = merge_action_history(stored, new_actions)
    history.write.mode("overwrite").parquet(f"{out_path}/history")
    history = spark.read.parquet(f"{out_path}/history")
    interview_status(history).write.mode("overwrite").parquet(f"{out_path}/status")
    return spark.read.parquet(f"{out_path}/status")


@survey_job
def interview_status_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current status of every interview from its action history."""
    return interview_status(SurveyTables(spark, root).interview_actions)


def _first_time(code: int):
    return F.min(F.when(F.col("action") == F.lit(code), F.col("action_utc")))


@survey_job
def interview_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Key milestones of each interview from first answer to final approval."""
    a = with_action_time(SurveyTables(spark, root).interview_actions)
    return a.groupBy("interview__id").agg(
        _first_time(FIRST_ANSWER_SET).alias("first_answer_utc"),
        _first_time(COMPLETED).alias("first_completed_utc"),
        F.max(F.when(F.col("action") == F.lit(COMPLETED), F.col("action_utc"))).alias(
            "last_completed_utc"
        ),
        _first_time(APPROVED_BY_SUPERVISOR).alias("sv_approved_utc"),
        _first_time(APPROVED_BY_HEADQUARTERS).alias("hq_approved_utc"),
        F.count_if(F.col("action") == F.lit(REJECTED_BY_SUPERVISOR)).alias("rejections"),
        F.max(F.coalesce(F.col("action") == F.lit(DELETED), F.lit(False))).alias("deleted"),
    )


# Action histories are blocked by time for the running "last completion"
# value: 2**36 microseconds (about 19 hours) per block.
ACTION_TIME_BLOCK_BITS = 36


def last_completion(actions: DataFrame, block_bits: int = ACTION_TIME_BLOCK_BITS) -> DataFrame:
    """Each timed action with ``_completed``: the latest completion at or before it.

    Actions are ordered by time, then action code (a completion sorts before
    an approval of the same second). The running maximum of completion times
    is taken per (interview, time block) and carried across blocks, so one
    interview with a very long history never becomes one task.
    """
    completed_at = F.when(F.col("action") == F.lit(COMPLETED), F.col("action_utc"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    timed = actions.withColumn("order", F.timestamp_diff("MICROSECOND", epoch, F.col("action_utc")))
    return with_running(
        timed, ["order", "action"], completed_at, "max", "_completed", block_bits=block_bits
    ).drop("order")


@survey_job
def review_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Hours from completion to supervisor approval, per approving supervisor."""
    a = last_completion(with_action_time(SurveyTables(spark, root).interview_actions))
    approvals = a.where(
        (F.col("action") == F.lit(APPROVED_BY_SUPERVISOR)) & F.col("_completed").isNotNull()
    ).withColumn(
        "hours",
        F.timestamp_diff("MICROSECOND", F.col("_completed"), F.col("action_utc")) / F.lit(3_600_000_000.0),
    )
    return agg_with_median(
        approvals,
        ["originator"],
        "hours",
        {"approvals": F.count(F.lit(1)), "max_hours": F.max("hours")},
        median_name="med_hours",
    ).select("originator", "approvals", "med_hours", "max_hours")


@survey_job
def rejection_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of each interviewer's completed interviews that supervisors rejected."""
    t = SurveyTables(spark, root)
    flags = interview_flags(t.interview_actions)
    joined = t.interviews.select("interview__id", "responsible").join(flags, "interview__id")
    done = joined.where("was_completed")
    return (
        done.groupBy("responsible")
        .agg(
            F.count_distinct("interview__id").alias("completed"),
            F.count_distinct(F.when(F.col("was_rejected"), F.col("interview__id"))).alias("rejected"),
        )
        .withColumn("rate", F.col("rejected") / F.col("completed"))
    )


@survey_job
def interview_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Where each interview id occurs: interview list, action history, event log.

    The three id lists are stacked and grouped once (partially aggregated per
    task), rather than joined pairwise, so the tables are shuffled once.
    """
    t = SurveyTables(spark, root)
    zero = F.lit(0).cast("bigint")
    ids = (
        t.interviews.select("interview__id", F.lit("list").alias("_in"), zero.alias("_events"))
        .unionByName(
            t.interview_actions.select("interview__id", F.lit("actions").alias("_in"), zero.alias("_events"))
        )
        .unionByName(
            t.paradata.select(
                "interview__id",
                F.lit("log").alias("_in"),
                is_taken(F.col("export_file")).cast("bigint").alias("_events"),
            )
        )
    )
    return ids.groupBy("interview__id").agg(
        F.max(F.col("_in") == "list").alias("in_interviews"),
        F.max(F.col("_in") == "actions").alias("in_actions"),
        F.max(F.col("_in") == "log").alias("in_paradata"),
        F.sum("_events").alias("events"),
    )


@survey_job
def interviewer_daily_workload(spark: SparkSession, root: str) -> DataFrame:
    """Interviews touched, answers and events per interviewer and UTC day."""
    d = dedup_events(SurveyTables(spark, root).paradata, ["event", "responsible", "role", "timestamp_utc"])
    d = d.where((F.col("role") == 1) & F.col("responsible").isNotNull())
    return d.groupBy("responsible", F.to_date("timestamp_utc").alias("day")).agg(
        F.count_distinct("interview__id").alias("interviews"),
        F.count_if(F.col("event") == "AnswerSet").alias("answers"),
        F.count(F.lit(1)).alias("events"),
    )


@survey_job
def orphan_events(spark: SparkSession, root: str) -> DataFrame:
    """Event logs of interviews the interview list does not know."""
    t = SurveyTables(spark, root)
    per = taken_events(t.paradata).groupBy("interview__id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("timestamp_utc").alias("first_utc"),
        F.max("timestamp_utc").alias("last_utc"),
    )
    return per.join(t.interviews.select("interview__id"), "interview__id", "left_anti")


def _durations_with_interviews(spark: SparkSession, root: str) -> DataFrame:
    t = SurveyTables(spark, root)
    durations = durations_per_interview(enriched_from_root(spark, root).events)
    return durations.join(t.interviews, "interview__id")


@survey_job
def household_size_durations(spark: SparkSession, root: str) -> DataFrame:
    """Median interview length by number of household members."""
    j = _durations_with_interviews(spark, root).where(F.col("household_size").isNotNull())
    return agg_with_median(
        j, ["household_size"], "minutes", {"interviews": F.count(F.lit(1))}
    ).withColumn("per_member", F.col("med") / F.col("household_size"))


def _totals_with_interviews(spark: SparkSession, root: str) -> DataFrame:
    t = SurveyTables(spark, root)
    totals = section_totals(enriched_from_root(spark, root).events)
    return totals.join(t.interviews, "interview__id")


@survey_job
def mode_module_durations(spark: SparkSession, root: str) -> DataFrame:
    """Section statistics for face-to-face against telephone interviews."""
    return group_stats(
        _totals_with_interviews(spark, root), ["mode", "section"], stats=("med", "sd", "n_obs")
    )


@survey_job
def interviewer_module_durations(spark: SparkSession, root: str) -> DataFrame:
    """Section statistics per interviewer."""
    return group_stats(
        _totals_with_interviews(spark, root),
        ["responsible", "section"],
        stats=("med", "min", "max", "n_obs"),
    )


def normalised_region(col):
    """Region without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


@survey_job
def region_module_durations(spark: SparkSession, root: str) -> DataFrame:
    """Section statistics per region (case and surrounding spaces ignored)."""
    j = _totals_with_interviews(spark, root).withColumn("region", normalised_region(F.col("region")))
    return group_stats(j, ["region", "section"], stats=("med", "sd", "n_obs"))


@survey_job
def status_event_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Interviews whose listed status disagrees with the events logged for them."""
    t = SurveyTables(spark, root)
    completed = (
        taken_events(t.paradata)
        .where(F.col("event") == "Completed")
        .select("interview__id")
        .distinct()
        .withColumn("_c", F.lit(True))
    )
    j = t.interviews.select("interview__id", "status").join(completed, "interview__id", "left")
    has = F.coalesce(F.col("_c"), F.lit(False))
    done_status = F.col("status").isin("Completed", "ApprovedBySupervisor", "ApprovedByHeadquarters")
    bad = (done_status & ~has) | ((F.col("status") == "InterviewerAssigned") & has)
    return j.where(bad).select("interview__id", "status", has.alias("has_completed"))


@survey_job
def supervisor_team_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per supervisor: interviews, completions, rejections and median interview length."""
    t = SurveyTables(spark, root)
    flags = interview_flags(t.interview_actions)
    durations = durations_per_interview(enriched_from_root(spark, root).events).select(
        "interview__id", "minutes"
    )
    j = (
        t.interviews.select("interview__id", "supervisor")
        .join(flags, "interview__id", "left")
        .join(durations, "interview__id", "left")
    )
    return agg_with_median(
        j,
        ["supervisor"],
        "minutes",
        {
            "interviews": F.count(F.lit(1)),
            "completed": F.count_if(F.coalesce("was_completed", F.lit(False))),
            "rejected": F.count_if(F.coalesce("was_rejected", F.lit(False))),
        },
        median_name="med_minutes",
    )


SPEEDING_FRACTION = 1.0 / 3.0


@survey_job
def speeding_interviews(spark: SparkSession, root: str) -> DataFrame:
    """Interviews much shorter (under a third of the median) than usual for their version."""
    t = SurveyTables(spark, root)
    durations = durations_per_interview(enriched_from_root(spark, root).events)
    versions = t.paradata.groupBy("interview__id").agg(
        F.min(version_from_path(F.col("export_file"))).alias("questionnaire_version")
    )
    j = durations.join(versions, "interview__id", "left")
    medians = agg_with_median(
        j, ["questionnaire_version"], "minutes", {}, median_name="version_median"
    )
    flagged = j.join(medians, "questionnaire_version", "left").where(
        F.col("minutes") < F.col("version_median") * F.lit(SPEEDING_FRACTION)
    )
    return flagged.select("interview__id", "questionnaire_version", "minutes", "version_median")


SPEED_MIN_INTERVIEWS = 5
SPEED_Z = 2.0


@survey_job
def interviewer_speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Interviewers whose median interview length stands far from their peers'."""
    j = _durations_with_interviews(spark, root)
    per = agg_with_median(
        j, ["responsible"], "minutes", {"interviews": F.count(F.lit(1))}
    ).where(F.col("interviews") >= SPEED_MIN_INTERVIEWS)
    stats = per.agg(F.avg("med").alias("mu"), F.stddev_samp("med").alias("sigma")).first()
    if stats["sigma"] is None or stats["sigma"] == 0:
        return per.select(
            "responsible", "interviews", "med", F.lit(None).cast("double").alias("z")
        ).where(F.lit(False))
    z = (F.col("med") - F.lit(stats["mu"])) / F.lit(stats["sigma"])
    return per.withColumn("z", z).where(F.abs(F.col("z")) > SPEED_Z)
