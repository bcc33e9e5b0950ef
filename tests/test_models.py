"""Timing models: exact recovery on built data, held-out accuracy and nearest centres."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from paratime.plans import durations, models
from tests.conftest import sf_dir


def test_length_model_recovers_a_noise_free_law(spark):
    """Made-up interviews whose minutes follow a multiplicative law exactly."""
    rng = random.Random(2)
    rows = []
    for i in range(300):
        hh = rng.choice([None, 1, 2, 3, 4, 6, 9])
        mode = rng.choice(["CAPI", "CATI", " capi "])
        region = rng.choice(["North", "south", "South ", None])
        version = rng.choice([1, 2])
        log_m = 3.0 + 0.1 * (hh or 0) + 0.5 * (hh is None) + 0.3 * (mode == "CATI")
        log_m += 0.2 * (region is not None and region.strip().lower() == "south") + 0.05 * version
        rows.append((f"i{i}", math.exp(log_m), version, hh, region, mode))
    df = spark.createDataFrame(
        rows,
        "interview__id string, minutes double, questionnaire_version int, household_size int, "
        "region string, mode string",
    )
    feats = models.length_features(
        df.select("interview__id", "minutes"), df.drop("minutes")
    )
    got = models.fit_and_predict(feats).collect()
    assert len(got) == 300 and {r["split"] for r in got} == {"train", "test"}
    for r in got:
        assert r["predicted_minutes"] == pytest.approx(r["minutes"], rel=1e-3)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_length_model_beats_a_constant_guess_on_held_out_interviews(spark, sf):
    folder = sf_dir(sf)
    pred = models.interview_length_model(spark, folder)
    acc = {r["split"]: r for r in models.length_accuracy(pred).collect()}
    assert acc["test"]["interviews"] > 0
    assert acc["test"]["mae_log"] < acc["test"]["constant_guess_mae_log"]
    timed = durations.interview_durations(spark, folder).where(F.col("minutes") > 0)
    listed = spark.read.parquet(f"{folder}/interviews.parquet").select("interview__id").distinct()
    assert pred.count() == timed.join(listed, "interview__id").count()


def _profile_rows(rng, people, factor, sections="ABCD"):
    rows = []
    for p in people:
        for i in range(6):
            for s, base in zip(sections, (5.0, 10.0, 2.0, 7.0)):
                rows.append((p, f"{p}-{i}", s, base * factor * rng.uniform(0.95, 1.05)))
    return rows


def test_profile_clusters_separate_fast_and_slow_interviewers(spark):
    """Made-up interviewers: three take half the usual time, three twice it."""
    rng = random.Random(4)
    rows = _profile_rows(rng, ["f1", "f2", "f3"], 0.5) + _profile_rows(rng, ["s1", "s2", "s3"], 2.0)
    rows.append(("s1", "s1-x", "E", 3.0))  # a section only one interviewer covered
    totals = spark.createDataFrame(
        rows, "responsible string, interview__id string, section string, minutes double"
    )
    vectors = models.profile_vectors(models.interviewer_profiles(totals))
    assigned, centres = models.cluster_profiles(vectors, k=2)
    got = {r["responsible"]: r for r in assigned.collect()}
    assert got["s1"]["sections"] == 5 and got["f1"]["sections"] == 4
    fast = {got[p]["cluster"] for p in ("f1", "f2", "f3")}
    slow = {got[p]["cluster"] for p in ("s1", "s2", "s3")}
    assert len(fast) == 1 and len(slow) == 1 and fast != slow
    for r in got.values():
        x = r["features"].toArray()
        d = [math.dist(x, c) for c in centres]
        assert r["cluster"] == d.index(min(d))
        assert r["distance"] == pytest.approx(min(d), abs=1e-9)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_profile_clusters_cover_every_listed_interviewer(spark, sf):
    folder = sf_dir(sf)
    got = models.interviewer_profile_clusters(spark, folder).collect()
    names = [r["responsible"] for r in got]
    assert len(names) == len(set(names)) and names
    assert all(r["distance"] >= 0 and 0 <= r["cluster"] < models.DEFAULT_CLUSTERS for r in got)
    assert all(r["interviews"] >= 1 and r["sections"] >= 1 for r in got)
