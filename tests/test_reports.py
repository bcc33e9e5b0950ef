"""The fact table and the five reports against independent DuckDB SQL."""

from __future__ import annotations

import pytest
from tests.conftest import  sf_dir



@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_anomaly_scores_cover_every_timed_interview(spark, sf):
    from paratime.plans import durations, quality

    folder = sf_dir(sf)
    got = quality.interview_anomaly_scores(spark, folder).collect()
    timed = {
        r["interview__id"]: r for r in durations.interview_durations(spark, folder).collect()
    }
    assert sorted(r["interview__id"] for r in got) == sorted(timed)
    scores = [r["score"] for r in got if r["score"] is not None]
    assert scores == sorted(scores, reverse=True)
    for r in got:
        assert r["minutes"] == pytest.approx(timed[r["interview__id"]]["minutes"])
        assert r["answers"] == timed[r["interview__id"]]["events"]
        assert 0.0 <= r["fast_share"] <= 1.0
        zs = [abs(z) for z in (r["z_minutes"], r["z_pace"], r["z_fast"]) if z is not None]
        assert r["score"] == (max(zs) if zs else None)
        assert r["flagged"] == (r["score"] is not None and r["score"] > 3.5)
