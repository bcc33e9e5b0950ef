"""Named Parquet tables of a survey data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PARADATA = "paradata"
INTERVIEWS = "interviews"
INTERVIEW_ACTIONS = "interview_actions"
QUESTIONNAIRES = "questionnaires"
REPORT_CONFIG = "report_config"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class SurveyTables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def paradata(self) -> DataFrame:
        return self.table(PARADATA)

    @property
    def interviews(self) -> DataFrame:
        return self.table(INTERVIEWS)

    @property
    def interview_actions(self) -> DataFrame:
        return self.table(INTERVIEW_ACTIONS)

    @property
    def questionnaires(self) -> DataFrame:
        return self.table(QUESTIONNAIRES)

    @property
    def report_config(self) -> DataFrame:
        return self.table(REPORT_CONFIG)
