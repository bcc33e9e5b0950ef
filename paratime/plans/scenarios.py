"""What-if jobs: interview lengths under a changed questionnaire."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paratime.functions.rules import QUESTION_SET, SPLIT, ReportRules
from paratime.operators.quantile import exact_quantile
from paratime.operators.summary import agg_with_median
from paratime.plans.pipeline import enriched_from_root
from paratime.session import survey_job, stored
from paratime.sources.report_config import load_rules
from paratime.sources.tables import SurveyTables

ALL_SETS = "(all)"
_MICROS_PER_MINUTE = 60_000_000.0


def shortened_lengths(events: DataFrame, rules: ReportRules) -> DataFrame:
    """Median interview length with and without the additional questions of each split section.

    ``events`` has ``interview__id``, ``section``, ``variable`` and
    ``elapsed_us``. One row per split section and one for all of them.
    """
    sets: dict[str, set[str]] = {}
    for rule in rules.of_kind(SPLIT):
        if rule.pattern is not None:
            sets.setdefault(rule.pattern, set()).update(rule.variables or ())
    spent = F.coalesce("elapsed_us", F.lit(0))

    def left_out(section: str, variables: set[str]):
        return F.sum(F.when((F.col("section") == section) & F.col("variable").isin(sorted(variables)), spent).otherwise(0))

    names = sorted(sets)
    totals = stored(events.groupBy("interview__id").agg(
        F.sum(spent).alias("full"), *[left_out(s, sets[s]).alias(f"set_{i}") for i, s in enumerate(names)]), "set-totals")
    every = sum((F.col(f"set_{i}") for i in range(len(names))), F.lit(0).cast("bigint"))
    dropped = [F.struct(F.lit(s).alias("dropped"), F.col(f"set_{i}").alias("saved")) for i, s in enumerate(names)]
    each = totals.select("full", F.explode(F.array(*dropped, F.struct(F.lit(ALL_SETS).alias("dropped"), every.alias("saved")))).alias("x"))
    interviews, full = exact_quantile(totals.select((F.col("full") / _MICROS_PER_MINUTE).alias("minutes")), "minutes", 0.5)
    found = agg_with_median(
        each.select("x.*", ((F.col("full") - F.col("x.saved")) / _MICROS_PER_MINUTE).alias("minutes")),
        ["dropped"], "minutes", {"saved": F.sum("saved")}, median_name="med_short")
    labels = events.sparkSession.createDataFrame([(s,) for s in [*names, ALL_SETS]], "dropped string")
    return labels.join(found, "dropped", "left").select(
        "dropped", F.lit(interviews).cast("bigint").alias("interviews"), F.lit(full).cast("double").alias("med_full"), "med_short",
        (F.coalesce("saved", F.lit(0)) / _MICROS_PER_MINUTE).alias("saved_minutes"))


@survey_job
def shortened_interview_lengths(spark: SparkSession, root: str) -> DataFrame:
    """How much shorter interviews would be without the additional question sets."""
    rules = load_rules(SurveyTables(spark, root).report_config).get(QUESTION_SET, ReportRules(QUESTION_SET))
    return shortened_lengths(enriched_from_root(spark, root).events, rules)
