"""Jobs without SQL: sketch estimates against exact values, ranks, label checks, outliers."""

from __future__ import annotations

import re
import statistics

import pytest

from paratime.plans import durations, fieldwork, questionnaires
from paratime.sources.questionnaire import questionnaire_nodes, section_titles
from paratime.sources.report_config import load_rules
from paratime.sources.tables import SurveyTables
from tests.conftest import sf_dir


def _is_median_element(values, m):
    n = len(values)
    below = sum(v < m for v in values)
    at_or_below = sum(v <= m for v in values)
    return m in values and below <= n / 2 <= at_or_below + 1


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_config_label_check_matches_a_plain_scan(spark, sf):
    folder = sf_dir(sf)
    t = SurveyTables(spark, folder)
    titles = {}
    for r in section_titles(questionnaire_nodes(t.questionnaires)).collect():
        titles.setdefault(r["questionnaire_version"], set()).add(r["title"])
    want = set()
    for rules in load_rules(t.report_config).values():
        for rule in rules.rules:
            if rule.kind in ("keep", "exclude", "split") and not rule.is_regex:
                for version, names in titles.items():
                    if rule.pattern not in names:
                        want.add((rule.rule_id, version))
    got = questionnaires.config_label_check(spark, folder).collect()
    assert {(r["rule_id"], r["questionnaire_version"]) for r in got} == want
    for r in got:
        if r["near_match"] is not None:
            assert _squash(r["near_match"]) == _squash(r["pattern"])


def _squash(text):
    return re.sub(r"\s+", " ", text).strip()


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_interviewer_speed_outliers_match_a_plain_computation(spark, sf):
    folder = sf_dir(sf)
    per = {}
    listed = {r["interview__id"]: r["responsible"] for r in SurveyTables(spark, folder).interviews.collect()}
    for r in durations.interview_durations(spark, folder).collect():
        if r["interview__id"] in listed:
            per.setdefault(listed[r["interview__id"]], []).append(r["minutes"])
    meds = {k: statistics.median(v) for k, v in per.items() if len(v) >= fieldwork.SPEED_MIN_INTERVIEWS}
    got = {r["responsible"]: r for r in fieldwork.interviewer_speed_outliers(spark, folder).collect()}
    if len(meds) < 2:
        assert not got
        return
    mu, sigma = statistics.mean(meds.values()), statistics.stdev(meds.values())
    want = {k for k, m in meds.items() if sigma > 0 and abs((m - mu) / sigma) > fieldwork.SPEED_Z}
    assert set(got) == want
    for k in want:
        assert got[k]["z"] == pytest.approx((meds[k] - mu) / sigma)
