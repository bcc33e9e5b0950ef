"""Operators on small inputs built here, against brute force or known answers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paratime.functions.payload import payload_columns
from paratime.operators.events import dedup_events
from paratime.operators.gaps import with_gaps
from paratime.operators.quantile import counted_quantile, exact_quantile, order_statistics, usable_values
from paratime.operators.trim import keep_usable
from paratime.sources.questionnaire import questionnaire_nodes, section_map_from_nodes
from paratime.sources.tables import SurveyTables
from tests.conftest import sf_dir


def type7(values, p):
    xs = sorted(v for v in values if v is not None and not math.isnan(v))
    if not xs:
        return None
    pos = (len(xs) - 1) * p
    k = math.floor(pos)
    h = pos - k
    hi = xs[min(k + 1, len(xs) - 1)]
    return xs[k] if h == 0 else (1 - h) * xs[k] + h * hi


@pytest.mark.parametrize(
    "values,cutoff,kept",
    [
        ([1, 2, 0.5, 0, None, -1, 3, 4, 100], 93.28, [0.5, 1, 2, 3, 4]),
        ([1, 2, 3, 10, float("nan")], 9.79, [1, 2, 3]),
        ([1, 2, 9, 9], 9.0, [1, 2]),
        ([5, 5, 5], 5.0, []),
        ([None], None, []),
    ],
)
def test_trim_cutoff_cases(spark, values, cutoff, kept):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "elapsed_min double")
    n, got = exact_quantile(df, "elapsed_min", 0.99)
    if cutoff is None:
        assert got is None and n == 0
    else:
        assert got == pytest.approx(cutoff)
    rows = sorted(r[0] for r in keep_usable(df, got).collect())
    assert rows == pytest.approx(kept)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantile_narrowing_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    # Many ties and a long tail, so pivots land on repeated values.
    values = [float(rng.choice([rng.randint(0, 50), rng.randint(0, 5000) / 7.0])) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    for p in (0.5, 0.9, 0.99, 0.999):
        n, got = exact_quantile(df, "x", p, exact_limit=40, accuracy=50)
        assert n == len(values)
        assert got == pytest.approx(type7(values, p), rel=1e-12)


def test_order_statistics_every_rank(spark):
    values = [float(v % 17) for v in range(200)]
    df = usable_values(spark.createDataFrame([(v,) for v in values], "x double"), "x")
    ranks = [0, 1, 57, 100, 199]
    got = order_statistics(df, len(values), ranks, exact_limit=10, accuracy=20)
    xs = sorted(values)
    assert got == {r: xs[r] for r in ranks}


@pytest.mark.parametrize(
    "parameters,expected",
    [
        ("q00||yes||", ("q00", "yes", None)),
        ("q40||2||1", ("q40", "2", "1")),
        ("q40||1", ("q40", None, "1")),
        ("q00||", ("q00", None, None)),
        ("q00", ("q00", None, None)),
        ('q00||said "no||||1,2', ("q00", 'said "no||', "1,2")),
        ("q||a||b||c||r", ("q", "a||b||c", "r")),
        ("||x||", (None, "x", None)),
        (None, (None, None, None)),
    ],
)
def test_payload_split(spark, parameters, expected):
    df = spark.createDataFrame([(parameters,)], "parameters string")
    cols = payload_columns(F.col("parameters"))
    got = df.select(cols["variable"], cols["value"], cols["row"]).first()
    assert tuple(got) == expected


# Invented event log: two interviews with a pause, a clock jump back and a comment.
F1_ROWS = [
    ("A", 1, "InterviewCreated", "2024-01-01 10:00:00", None),
    ("A", 2, "AnswerSet", "2024-01-01 10:01:00", "q00||yes||"),
    ("A", 3, "QuestionDeclaredValid", "2024-01-01 10:01:30", "q00||"),
    ("A", 4, "AnswerSet", "2024-01-01 10:03:00", "q40||2||1"),
    ("A", 5, "Paused", "2024-01-01 10:04:00", None),
    ("A", 6, "Resumed", "2024-01-01 11:00:00", None),
    ("A", 7, "AnswerSet", "2024-01-01 11:00:30", "q41||5||1,7"),
    ("A", 8, "AnswerSet", "2024-01-01 11:00:30", "q41||6||2,7"),
    ("B", 1, "AnswerSet", "2024-01-02 09:00:00", "q00||no||"),
    ("B", 2, "AnswerSet", "2024-01-02 08:59:00", "q40||1||1"),
    ("B", 3, "AnswerRemoved", "2024-01-02 09:02:00", "q40||1"),
    ("B", 10, "AnswerSet", "2024-01-02 09:06:00", "q99||x||"),
    ("B", 11, "CommentSet", "2024-01-02 10:46:00", 'q00||said "no||'),
]
F1_EXPECTED = {
    ("A", 2): 1.0,
    ("A", 4): 2.0,
    ("A", 7): 0.5,
    ("A", 8): 0.0,
    ("B", 1): None,
    ("B", 2): -1.0,
    ("B", 3): 3.0,
    ("B", 10): 4.0,
    ("B", 11): 100.0,
}


def f1_frame(spark):
    return spark.createDataFrame(F1_ROWS, "interview__id string, order bigint, event string, ts string, parameters string").select(
        "interview__id", "order", "event", F.col("ts").cast("timestamp_ntz").alias("timestamp_utc"), "parameters"
    )


@pytest.mark.parametrize("block_bits", [0, 1, 16])
def test_gaps_on_small_log(spark, block_bits):
    got = with_gaps(f1_frame(spark), block_bits=block_bits).collect()
    assert {(r["interview__id"], r["order"]): r["elapsed_min"] for r in got} == F1_EXPECTED


def test_gap_blocks_do_not_change_results(spark):
    p = spark.read.parquet(f"{sf_dir('sf0.001')}/paradata.parquet")
    p = p.where(F.col("export_file").endswith("paradata.tab"))
    small = with_gaps(p, block_bits=2).select("interview__id", "order", "parameters", "elapsed_us")
    big = with_gaps(p, block_bits=20).select("interview__id", "order", "parameters", "elapsed_us")
    assert small.exceptAll(big).count() == 0 and big.exceptAll(small).count() == 0


# Invented questionnaire document with nested rosters and non-question nodes.
F2_DOC = """{"Children": [
  {"$type": "Group", "Title": "H1: Roster", "Children": [
    {"$type": "TextQuestion", "VariableName": "q00"},
    {"$type": "StaticText"}]},
  {"$type": "Group", "Title": "P1: Health", "Children": [
    {"$type": "Group", "Title": "Members", "VariableName": "members", "Children": [
      {"$type": "NumericQuestion", "VariableName": "q40"},
      {"$type": "Group", "Title": "Visits", "Children": [
        {"$type": "NumericQuestion", "VariableName": "q41"}]}]}]},
  {"$type": "Group", "Title": "Scratch", "Children": [
    {"$type": "Variable", "VariableName": "calc"}]}]}"""


def test_questionnaire_nodes_and_map(spark):
    q = spark.createDataFrame(
        [("doc", 1, F2_DOC), ("doc", 1, F2_DOC)],
        "questionnaire_id string, questionnaire_version int, document string",
    )
    nodes = questionnaire_nodes(q)
    rows = {tuple(r["path"]): r for r in nodes.collect()}
    # The root plus ten nodes below it.
    assert len(rows) == 11
    assert rows[()]["section"] is None and rows[()]["depth"] == 0
    assert rows[(1, 0, 1, 0)]["variable"] == "q41" and rows[(1, 0, 1, 0)]["section"] == "P1: Health"
    got = sorted(tuple(r) for r in section_map_from_nodes(nodes).collect())
    assert got == [(1, "q00", "H1: Roster"), (1, "q40", "P1: Health"), (1, "q41", "P1: Health")]


@pytest.mark.parametrize("limit", [3, 25, 10_000])
def test_grouped_quantile_matches_brute_force(spark, limit):
    from paratime.operators.quantile import grouped_quantile

    rng = random.Random(limit)
    rows = []
    for g in ("a", "b", None):
        size = {"a": 900, "b": 7, None: 300}[g]
        for _ in range(size):
            rows.append((g, "s", float(rng.choice([rng.randint(0, 30), rng.randint(0, 9000) / 13.0]))))
    rows.append(("c", "s", None))
    df = spark.createDataFrame(rows, "g string, s string, v double").repartition(5)
    for p in (0.5, 0.99):
        got = {(r["g"], r["s"]): r["q"] for r in grouped_quantile(df, ["g", "s"], "v", p, exact_limit=limit, accuracy=50).collect()}
        for g in ("a", "b", None):
            want = type7([v for gg, _, v in rows if gg == g], p)
            assert got[(g, "s")] == pytest.approx(want, rel=1e-12), (g, p)
        assert ("c", "s") not in got


def test_group_stats_same_with_bounded_median(spark):
    from paratime.operators.summary import group_stats

    rng = random.Random(11)
    rows = [(s, m, float(rng.randint(1, 400))) for s in ("a", "b", None) for m in ("x", "y") for _ in range(60)]
    df = spark.createDataFrame(rows, "section string, mode string, minutes double")
    direct = group_stats(df, ["section", "mode"]).collect()
    bounded = group_stats(df, ["section", "mode"], exact_limit=7).collect()
    key = lambda r: (str(r["section"]), r["mode"])
    for a, b in zip(sorted(direct, key=key), sorted(bounded, key=key)):
        assert a["section"] == b["section"] and a["mode"] == b["mode"] and a["n_obs"] == b["n_obs"]
        for c in ("med", "sd", "min", "max"):
            assert a[c] == pytest.approx(b[c], rel=1e-12)


def test_last_completion_across_time_blocks_matches_brute_force(spark):
    """One made-up interview with a long action history spread over many small time blocks."""
    import datetime as dt

    from paratime.plans.fieldwork import last_completion

    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(300):
        t = base + dt.timedelta(seconds=rng.randrange(0, 5000))
        rows.append(("hot", rng.choice([3, 5, 5, 7]), t, f"sv{i % 3}"))
    rows += [("cold", 5, base, "sv0"), ("cold", 3, base, "sv1"), ("late", 5, None, "sv2")]
    df = spark.createDataFrame(
        rows, "interview__id string, action int, action_utc timestamp_ntz, originator string"
    )
    got = {
        (r["interview__id"], r["action"], r["action_utc"], r["originator"]): r["_completed"]
        for r in last_completion(df, block_bits=30).collect()
    }
    for key in set(rows):
        iid, action, t, _ = key
        done = [
            c[2]
            for c in rows
            if c[0] == iid and c[1] == 3 and t is not None and c[2] is not None and c[2] <= t
        ]
        assert got[key] == (max(done) if done else None)


def _type7(values, p):
    xs = sorted(values)
    pos = (len(xs) - 1) * p
    k = math.floor(pos)
    h = pos - k
    return xs[k] if k + 1 >= len(xs) or h == 0 else (1 - h) * xs[k] + h * xs[k + 1]


def test_bootstrap_medians_are_the_values_at_their_ranks(spark):
    """Replicate medians and interval ends equal a lookup in the sorted values,
    however they are partitioned. The interview totals are made up for the test."""
    from paratime.operators.bootstrap import median_intervals, median_ranks, replicate_medians

    rng = random.Random(11)
    rows = [("big", float(rng.randrange(1, 40))) for _ in range(3000)] + [("small", rng.random()) for _ in range(6)]
    rows += [("single", 2.5), (None, 7.0), (None, 8.0), ("tied", 1.0), ("tied", 1.0), ("big", None), ("big", math.nan), ("none", None)]
    df = spark.createDataFrame(rows, "section string, minutes double")
    values = {}
    for section, x in rows:
        if x is not None and not math.isnan(x):
            values.setdefault(section, []).append(x)
    hashed = df.select("section", F.xxhash64(F.lit(5), F.struct("section")).alias("h")).distinct().collect()
    seeds = {r["section"]: r["h"] % (1 << 64) for r in hashed}
    want = {}
    for section, xs in values.items():
        xs.sort()
        for i, (a, b) in enumerate(zip(*median_ranks(len(xs), 25, seeds[section]))):
            want[section, i] = (xs[a] + xs[b]) / 2
    for frame in (df, df.repartition(7)):
        got = replicate_medians(frame, ["section"], "minutes", 25, seed=5).collect()
        assert {(r["section"], r["replicate"]): r["med"] for r in got} == want
        assert len(got) == len(want)
    for r in median_intervals(df.where("section IS NOT NULL"), ["section"], "minutes", 25, 0.9, seed=5).collect():
        meds = [v for (s, _), v in want.items() if s == r["section"]]
        assert r["replicates"] == 25
        assert r["ci_low"] == pytest.approx(_type7(meds, 0.05), rel=1e-12)
        assert r["ci_high"] == pytest.approx(_type7(meds, 0.95), rel=1e-12)


@pytest.mark.parametrize("n", [1, 2, 5, 6, 41])
def test_bootstrap_median_ranks_follow_real_resamples(n):
    """The drawn ranks are distributed like the middle ranks of resamples with replacement."""
    from paratime.operators.bootstrap import median_ranks

    draws = 40_000
    resamples = np.sort(np.random.default_rng(1).integers(0, n, (draws, n)), axis=1)
    want = resamples[:, (n - 1) // 2] + resamples[:, n // 2]
    got = sum(median_ranks(n, draws, 7))
    shares = [np.bincount(x, minlength=2 * n) / draws for x in (want, got)]
    assert np.abs(shares[0] - shares[1]).max() < 5 * math.sqrt(0.5 / draws)


def _modified_z(values, x):
    med = _type7(values, 0.5)
    dev = [abs(v - med) for v in values]
    mad = _type7(dev, 0.5)
    mean_ad = sum(dev) / len(dev)
    if mad > 0:
        return (x - med) / (1.4826 * mad)
    if mean_ad > 0:
        return (x - med) / (1.253314 * mean_ad)
    return 0.0


def test_robust_z_matches_brute_force(spark):
    """Made-up groups: ordinary, more than half tied (MAD 0), all equal, one row,
    null key, null values."""
    from paratime.operators.robust import with_robust_z

    rng = random.Random(3)
    rows = [(i, "wide", float(rng.randrange(0, 100)), rng.random()) for i in range(40)]
    rows += [(100 + i, "tied", 5.0 if i < 6 else float(i), 1.0) for i in range(9)]
    rows += [(200 + i, "flat", 2.0, 2.0) for i in range(4)]
    rows += [(300, "one", 9.0, None), (301, None, 1.0, 3.0), (302, None, 4.0, 3.5), (303, "wide", None, 0.5)]
    df = spark.createDataFrame(rows, "id int, peer string, a double, b double")
    got = {r["id"]: r for r in with_robust_z(df, ["peer"], {"a": "za", "b": "zb"}).collect()}
    assert len(got) == len(rows)
    for col, z in (("a", "za"), ("b", "zb")):
        idx = 2 if col == "a" else 3
        for row in rows:
            x = row[idx]
            if x is None:
                assert got[row[0]][z] is None
                continue
            peers = [r[idx] for r in rows if r[1] == row[1] and r[idx] is not None]
            assert got[row[0]][z] == pytest.approx(_modified_z(peers, x), rel=1e-9, abs=1e-12)


def test_shuffle_partitions_scale_with_the_log():
    from paratime.session import MAX_SHUFFLE_PARTITIONS, shuffle_partitions_for

    mib = 1024 * 1024
    assert shuffle_partitions_for(0, 64) == 64
    assert shuffle_partitions_for(10 * mib, 8) == 8
    # One partition per 128 MiB of rows in memory, taken as 32 times the Parquet bytes.
    assert shuffle_partitions_for(100 * 1024 * mib, 8000) == 25600
    assert shuffle_partitions_for(100 * 10**12, 8000) == MAX_SHUFFLE_PARTITIONS


def test_session_sizing_leaves_local_sessions_alone(spark):
    from paratime.session import size_shuffle_partitions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    size_shuffle_partitions(spark, sf_dir("sf0.001"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_session_sizing_follows_the_log_but_not_a_user_setting(spark, monkeypatch):
    from paratime import session

    width = "spark.sql.shuffle.partitions"
    touched = [width, session.SIZED_CONF, "spark.sql.adaptive.advisoryPartitionSizeInBytes", session.SPLIT_CONF]
    before = {key: spark.conf.get(key, None) for key in touched}
    monkeypatch.setattr(spark.sparkContext, "master", "cluster")
    try:
        spark.conf.set(width, session.SPARK_DEFAULT_SHUFFLE_PARTITIONS)
        for wanted in (300, 5000):
            monkeypatch.setattr(session, "shuffle_partitions_for", lambda *_: wanted)
            session.size_shuffle_partitions(spark, sf_dir("sf0.001"))
            assert spark.conf.get(width) == str(wanted)
        # A user's count stays unless the log needs more.
        for wanted, width_then in ((77, "77"), (12, "77"), (5000, "5000")):
            monkeypatch.setattr(session, "shuffle_partitions_for", lambda *_: wanted)
            spark.conf.set(width, "77")
            session.size_shuffle_partitions(spark, sf_dir("sf0.001"))
            assert spark.conf.get(width) == width_then
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_file_splits_hold_no_more_rows_than_a_task_has_room_for(spark, monkeypatch):
    from paratime import session

    own = spark.newSession()
    monkeypatch.setattr(own.sparkContext, "master", "cluster")
    session.size_shuffle_partitions(own, sf_dir("sf0.001"))
    assert int(own.conf.get(session.SPLIT_CONF)) * session.SCAN_EXPANSION == session.TASK_BYTES
    own.conf.set(session.SPLIT_CONF, "1234567")
    session.size_shuffle_partitions(own, sf_dir("sf0.001"))
    assert own.conf.get(session.SPLIT_CONF) == "1234567"


@pytest.mark.parametrize("p", [0.0, 0.5, 0.99, 1.0])
def test_quantile_of_counts_equals_that_of_values(spark, p):
    """Negative, repeated and very large values, counted."""
    pick = random.Random(5)
    values = [pick.choice([-1, 1]) * pick.randrange(1 << pick.randrange(1, 60)) for _ in range(500)] + [7] * 100 + [-(1 << 62), 1 << 62]
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    n, got = counted_quantile(df.groupBy("x").agg(F.count("*").alias("n")), p)
    assert n == len(values) and math.isclose(got, type7(values, p), rel_tol=1e-12)
    assert counted_quantile(df.where("false").withColumn("n", F.lit(1)), p) == (0, None)


def test_dedup_sorts_nothing_before_its_shuffle(spark):
    log = SurveyTables(spark, sf_dir("sf0.001")).paradata
    plan = dedup_events(log)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan[plan.rindex("Exchange"):]
