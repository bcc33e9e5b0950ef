"""Duration jobs over the shared fact table: totals, questions, days, transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paratime.functions.rules import (
    COLLAPSE,
    MODULE,
    ORDER,
    PER_PERSON,
    QUESTION_SET,
    ReportRules,
)
from paratime.operators.bootstrap import median_intervals
from paratime.operators.people import per_person_totals
from paratime.operators.sequence import with_previous
from paratime.operators.summary import agg_with_median, group_stats, unit_totals
from paratime.plans.pipeline import enriched_from_root
from paratime.plans.reports import (
    SUMMARY_COLUMNS,
    kept_and_collapsed,
    question_set_labelled,
)
from paratime.sources.report_config import load_rules
from paratime.sources.tables import SurveyTables
from paratime.session import stored, survey_job


def _events(spark: SparkSession, root: str) -> DataFrame:
    return enriched_from_root(spark, root).events


def _mapped(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root).where(F.col("section").isNotNull())


def _rules(spark: SparkSession, root: str) -> dict[str, ReportRules]:
    return load_rules(SurveyTables(spark, root).report_config)


def section_totals(events: DataFrame) -> DataFrame:
    mapped = events.where(F.col("section").isNotNull())
    return unit_totals(mapped, ["interview__id", "section"])


@survey_job
def interview_section_totals(spark: SparkSession, root: str) -> DataFrame:
    """Minutes and event count of each interview in each section."""
    return section_totals(_events(spark, root))


@survey_job
def section_duration_summary(spark: SparkSession, root: str) -> DataFrame:
    """Two-level statistics per mapped section, without report rules."""
    return group_stats(section_totals(_events(spark, root)), ["section"])


@survey_job
def per_person_section_totals(spark: SparkSession, root: str) -> DataFrame:
    """Minutes per person of each interview in each person-level section."""
    rules = _rules(spark, root).get(PER_PERSON, ReportRules(PER_PERSON))
    ev = kept_and_collapsed(_events(spark, root), rules)
    return per_person_totals(ev, ["interview__id", "section"]).select(
        "interview__id", "section", "minutes", "people", "per_person"
    )


@survey_job
def section_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Display rank, per report, of every label found in events or named by rules."""
    rules = _rules(spark, root)
    sections = stored(_mapped(spark, root).select("section").distinct(), "sections")
    out = None
    for report in sorted(rules):
        rr = rules[report]
        labels = sections
        named = rr.labels(ORDER, COLLAPSE)
        if named:
            lit_labels = sections.sparkSession.createDataFrame(
                [(x,) for x in named], "section string"
            )
            labels = labels.unionByName(lit_labels).distinct()
        ranked = labels.select(
            F.lit(report).alias("report"), "section", rr.rank(F.col("section")).alias("rank")
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


@survey_job
def collapsed_sections(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row relabelled by each report's merge rules."""
    rules = _rules(spark, root)
    events = _events(spark, root)
    out = None
    for report in sorted(rules):
        rr = rules[report]
        if not rr.of_kind(COLLAPSE):
            continue
        part = events.select(
            F.lit(report).alias("report"),
            "interview__id",
            "order",
            "section",
            rr.collapse(F.col("section")).alias("section_new"),
        )
        out = part if out is None else out.unionByName(part)
    if out is None:
        return events.sparkSession.createDataFrame(
            [], "report string, interview__id string, order bigint, section string, section_new string"
        )
    return out


@survey_job
def question_set_labels(spark: SparkSession, root: str) -> DataFrame:
    """Core or additional question set of each event in the split sections."""
    rules = _rules(spark, root).get(QUESTION_SET, ReportRules(QUESTION_SET))
    return question_set_labelled(_events(spark, root), rules).select(
        "interview__id", "order", "section", "variable", "part"
    )


@survey_job
def unmapped_variables(spark: SparkSession, root: str) -> DataFrame:
    """Variables with kept answer time but no section in their questionnaire version."""
    ev = _events(spark, root).where(F.col("section").isNull() & F.col("variable").isNotNull())
    totals = unit_totals(ev, ["variable"], {"interviews": F.count_distinct("interview__id")})
    return totals.select("variable", "events", "interviews", "minutes")


def durations_per_interview(events: DataFrame) -> DataFrame:
    mapped_us = F.when(F.col("section").isNotNull(), F.col("elapsed_us"))
    return events.groupBy("interview__id").agg(
        (F.coalesce(F.sum("elapsed_us"), F.lit(0)) / F.lit(60_000_000.0)).alias("minutes"),
        (F.coalesce(F.sum(mapped_us), F.lit(0)) / F.lit(60_000_000.0)).alias("mapped_minutes"),
        F.count(F.lit(1)).alias("events"),
        F.min("timestamp_utc").alias("first_utc"),
        F.max("timestamp_utc").alias("last_utc"),
    )


@survey_job
def interview_durations(spark: SparkSession, root: str) -> DataFrame:
    """Total kept answering time per interview, with and without unmapped events."""
    return durations_per_interview(_events(spark, root))


def question_stats(mapped: DataFrame, approx_accuracy: int | None = None, rsd: float | None = None):
    x = F.col("elapsed_min")
    keys = ["section", "variable"]
    if approx_accuracy is not None:
        return mapped.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("events"),
            F.approx_count_distinct("interview__id", rsd or 0.05).alias("interviews"),
            F.percentile_approx(x, 0.5, approx_accuracy).cast("double").alias("med"),
            F.avg(x).alias("mean"),
        )
    aggs = {
        "events": F.count(F.lit(1)),
        "interviews": F.count_distinct("interview__id"),
        "mean": F.avg(x),
    }
    # Answer events come from the stored gap table; storing them once more
    # would cost more than reading them again.
    return agg_with_median(mapped, keys, "elapsed_min", aggs, store_input=False).select(
        *keys, "events", "interviews", "med", "mean"
    )


@survey_job
def question_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per question: answer events, interviews, exact median and mean answer time."""
    return question_stats(_mapped(spark, root))


@survey_job
def approx_question_medians(spark: SparkSession, root: str) -> DataFrame:
    """Per question: exact event count, sketch median and approximate interview count."""
    return question_stats(_mapped(spark, root), approx_accuracy=10_000, rsd=0.004).select(
        "section", "variable", "events", "interviews", "med"
    )


SLOWEST_LIMIT = 20
SLOWEST_MIN_EVENTS = 30


@survey_job
def slowest_questions(spark: SparkSession, root: str) -> DataFrame:
    """The twenty questions with the longest median answer time (30 events or more)."""
    qd = question_stats(_mapped(spark, root)).where(F.col("events") >= SLOWEST_MIN_EVENTS)
    order = [F.col("med").desc(), F.col("section").asc(), F.col("variable").asc()]
    top = qd.orderBy(*order).limit(SLOWEST_LIMIT)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "section",
        "variable",
        "med",
        "events",
    )


@survey_job
def daily_interview_activity(spark: SparkSession, root: str) -> DataFrame:
    """Interviews worked, answer events and kept minutes per UTC calendar day."""
    ev = _events(spark, root).withColumn("day", F.to_date("timestamp_utc"))
    totals = unit_totals(ev, ["day"], {"interviews": F.count_distinct("interview__id")})
    return totals.select("day", "interviews", "events", "minutes")


def transitions(mapped: DataFrame) -> DataFrame:
    ordered = with_previous(
        mapped.select("interview__id", "order", "timestamp_utc", "variable", "row", "section"),
        ["order", "timestamp_utc", "variable", "row"],
        ["section"],
    )
    moves = ordered.where(
        F.col("prev_section").isNotNull() & (F.col("prev_section") != F.col("section"))
    )
    return moves.groupBy(F.col("prev_section").alias("from_section"), F.col("section").alias("to_section")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("interview__id").alias("interviews")
    )


@survey_job
def section_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often interviews move from one section to the next."""
    return transitions(_mapped(spark, root))


@survey_job
def version_module_durations(spark: SparkSession, root: str) -> DataFrame:
    """Section statistics per questionnaire version."""
    totals = unit_totals(_mapped(spark, root), ["interview__id", "questionnaire_version", "section"])
    return group_stats(
        totals, ["questionnaire_version", "section"], stats=("med", "sd", "n_obs")
    )


@survey_job
def approx_module_durations(spark: SparkSession, root: str) -> DataFrame:
    """The module report with sketch medians (other statistics exact)."""
    rules = _rules(spark, root).get(MODULE, ReportRules(MODULE))
    mapped = _mapped(spark, root)
    stats = group_stats(
        unit_totals(mapped, ["interview__id", "section"]), ["section"], approx_median_accuracy=10_000
    )
    stats = stats.where(~rules.exclude(F.col("section")))
    return (
        stats.withColumn("rank", rules.rank(F.col("section")))
        .orderBy(F.col("rank").asc_nulls_last(), "section")
        .select(*SUMMARY_COLUMNS)
    )


@survey_job
def median_confidence_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Per section of the module report: the exact median of interview minutes
    and its 95% percentile interval from a bootstrap over interviews
    (200 replicates, fixed seed, so reruns give the same interval)."""
    rules = _rules(spark, root).get(MODULE, ReportRules(MODULE))
    totals = stored(
        section_totals(_events(spark, root))
        .where(~rules.exclude(F.col("section")))
        .select("section", "minutes"),
        "section-totals",
    )
    point = group_stats(totals, ["section"], stats=("med", "n_obs"))
    intervals = median_intervals(totals, ["section"], "minutes")
    out = point.join(intervals, "section", "left").withColumn(
        "rank", rules.rank(F.col("section"))
    )
    return out.orderBy(F.col("rank").asc_nulls_last(), "section").select(
        "section", "med", "ci_low", "ci_high", "n_obs", "replicates", "rank"
    )
