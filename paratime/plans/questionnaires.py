"""Jobs over questionnaire documents and report rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paratime.functions.rules import EXCLUDE, KEEP, QUESTION_SET, SPLIT, ReportRules
from paratime.sources.questionnaire import (
    questionnaire_nodes as flatten_nodes,
    section_map_from_nodes,
    section_titles,
)
from paratime.sources.report_config import load_rules
from paratime.sources.tables import SurveyTables
from paratime.session import survey_job


@survey_job
def questionnaire_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Every node of every questionnaire document with path, type, title, variable, section."""
    return flatten_nodes(SurveyTables(spark, root).questionnaires)


@survey_job
def section_map(spark: SparkSession, root: str) -> DataFrame:
    """Section of each question variable, per questionnaire version."""
    return section_map_from_nodes(questionnaire_nodes(spark, root))


def version_diff(section_map_df: DataFrame) -> DataFrame:
    """Variables each version adds, drops or moves against the version before it."""
    one = section_map_df.groupBy("questionnaire_version", "variable").agg(
        F.min("section").alias("section")
    )
    versions = one.select("questionnaire_version").distinct()
    smallest = versions.agg(F.min("questionnaire_version")).first()[0]
    # A section may have no title, so presence is told by flags of its own.
    after = one.withColumnRenamed("section", "section_after").withColumn("is_after", F.lit(True))
    before = one.select(
        (F.col("questionnaire_version") + 1).alias("questionnaire_version"),
        "variable",
        F.col("section").alias("section_before"),
        F.lit(True).alias("is_before"),
    )
    both = after.join(before, ["questionnaire_version", "variable"], "full")
    both = both.join(versions, "questionnaire_version", "left_semi").where(
        F.col("questionnaire_version") > F.lit(smallest)
    )
    change = (
        F.when(F.col("is_before").isNull(), F.lit("added"))
        .when(F.col("is_after").isNull(), F.lit("dropped"))
        .when(~F.col("section_before").eqNullSafe(F.col("section_after")), F.lit("moved"))
    )
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select("questionnaire_version", "variable", "change", "section_before", "section_after")
    )


@survey_job
def questionnaire_version_diff(spark: SparkSession, root: str) -> DataFrame:
    """Question variables each version adds, drops or moves to another section."""
    return version_diff(section_map(spark, root))


def _normalise_space(col):
    """Trim both ends and reduce inner white-space runs to one space."""
    return F.trim(F.regexp_replace(col, r"\s+", " "))


def label_check(titles: DataFrame, rules: dict[str, ReportRules]) -> DataFrame:
    """Hand-typed labels (keep, exclude, split; not regular expressions) with no
    exactly equal section title in a version, and the nearest title if one
    differs only in white space."""
    checked = [
        r
        for rr in rules.values()
        for r in rr.rules
        if r.kind in (KEEP, EXCLUDE, SPLIT) and not r.is_regex
    ]
    schema = "rule_id bigint, report string, kind string, pattern string"
    if not checked:
        return titles.sparkSession.createDataFrame([], schema + ", questionnaire_version int, near_match string")
    rule_structs = [
        F.struct(
            F.lit(r.rule_id).cast("bigint").alias("rule_id"),
            F.lit(r.report).alias("report"),
            F.lit(r.kind).alias("kind"),
            F.lit(r.pattern).cast("string").alias("pattern"),
        )
        for r in sorted(checked, key=lambda r: r.rule_id)
    ]
    versions = titles.select("questionnaire_version").distinct()
    pairs = versions.select(
        "questionnaire_version", F.explode(F.array(*rule_structs)).alias("r")
    ).select("questionnaire_version", "r.*")
    exact = pairs.join(
        titles.withColumnRenamed("title", "pattern"), ["questionnaire_version", "pattern"], "left_semi"
    )
    missing = pairs.join(exact, ["questionnaire_version", "rule_id"], "left_anti")
    near = titles.select(
        "questionnaire_version", "title", _normalise_space(F.col("title")).alias("_norm")
    )
    matched = missing.withColumn("_norm", _normalise_space(F.col("pattern"))).join(
        near, ["questionnaire_version", "_norm"], "left"
    )
    return matched.groupBy("rule_id", "questionnaire_version", "report", "kind", "pattern").agg(
        F.min("title").alias("near_match")
    )


@survey_job
def config_label_check(spark: SparkSession, root: str) -> DataFrame:
    """Report-rule labels that match no section title of a questionnaire version."""
    t = SurveyTables(spark, root)
    titles = section_titles(flatten_nodes(t.questionnaires))
    return label_check(titles, load_rules(t.report_config)).select(
        "rule_id", "questionnaire_version", "report", "kind", "pattern", "near_match"
    )


def group_labels(section_map_df: DataFrame, rules: ReportRules) -> DataFrame:
    sections = section_map_df.select("section").distinct()
    kept = sections.where(F.col("section").isNotNull() & rules.keep(F.col("section")))
    return kept.select("section", rules.group(F.col("section")).alias("section_group"))


@survey_job
def section_group_labels(spark: SparkSession, root: str) -> DataFrame:
    """Short display group of each split section."""
    t = SurveyTables(spark, root)
    rules = load_rules(t.report_config).get(QUESTION_SET, ReportRules(QUESTION_SET))
    return group_labels(section_map(spark, root), rules)
