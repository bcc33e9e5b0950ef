"""Jobs over tables stored in other layouts, and small departures in questionnaires."""

from __future__ import annotations

import shutil

from paratime.plans.questionnaires import version_diff
from paratime.plans.durations import interview_durations
from tests.conftest import sf_dir


def test_an_unchanged_variable_of_an_untitled_section_is_no_change(spark):
    rows = [(1, "a", None), (2, "a", None), (1, "b", None), (2, "b", "Titled"), (2, "c", None), (1, "d", None)]
    sections = spark.createDataFrame(rows, "questionnaire_version int, variable string, section string")
    found = {(r["variable"], r["change"]) for r in version_diff(sections).collect()}
    assert found == {("b", "moved"), ("c", "added"), ("d", "dropped")}


def test_later_files_are_seen_in_the_same_session(spark, tmp_path):
    """A job that runs again after new event files arrived covers them, and leaves nothing cached."""
    for name in ("questionnaires", "report_config"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    log = spark.read.parquet(f"{sf_dir('sf0.001')}/paradata.parquet")
    first = log.agg({"interview__id": "min"}).first()[0]
    target = str(tmp_path / "paradata.parquet")
    log.where(log["interview__id"] == first).write.parquet(target)
    assert interview_durations(spark, str(tmp_path)).count() == 1
    log.where(log["interview__id"] != first).write.mode("append").parquet(target)
    assert interview_durations(spark, str(tmp_path)).count() == interview_durations(spark, sf_dir("sf0.001")).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
