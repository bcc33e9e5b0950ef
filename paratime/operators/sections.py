"""Sections: attach them to events and apply report rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paratime.functions.paths import version_from_path
from paratime.functions.rules import ReportRules


def with_version(events: DataFrame) -> DataFrame:
    """Questionnaire version read from each event's export file path."""
    return events.withColumn("questionnaire_version", version_from_path(F.col("export_file")))


def attach_sections(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join on (version, variable): unmatched events stay, with a null section."""
    ev = events if "questionnaire_version" in events.columns else with_version(events)
    return ev.join(lookup, ["questionnaire_version", "variable"], "left")


def keep_report_sections(events: DataFrame, rules: ReportRules, col: str = "section") -> DataFrame:
    return events.where(rules.keep(F.col(col)))


def collapse_report_sections(events: DataFrame, rules: ReportRules, col: str = "section") -> DataFrame:
    return events.withColumn(col, rules.collapse(F.col(col)))
