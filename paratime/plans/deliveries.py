"""Jobs over newly delivered export files: loading their lines, and the reports from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paratime.plans.pipeline import Enriched
from paratime.plans.runs import RUN_COLUMNS, run_reports
from paratime.session import new_work_folder, survey_job
from paratime.sources.export_lines import load_lines
from paratime.sources.tables import SurveyTables, read_table


def _load(spark: SparkSession, root: str, out: str) -> DataFrame:
    return load_lines(read_table(spark, root, "export_lines"), f"{out}/lines")[0]


@survey_job
def raw_export_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed events of the delivered files; broken lines are stored beside them with the reason."""
    return _load(spark, root, new_work_folder(spark, "delivery"))


@survey_job
def raw_export_reports(spark: SparkSession, root: str) -> DataFrame:
    """The five duration reports over the delivered files alone."""
    out = new_work_folder(spark, "delivery-reports")
    tables = SurveyTables(spark, root)
    fact = Enriched(_load(spark, root, out), tables.questionnaires, f"{out}/timed-log")
    return run_reports(spark, fact, tables.report_config, out).select(*RUN_COLUMNS)
