"""Sources, sinks, resumable runs, streaming and incremental loads."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from paratime.plans import pipeline
from paratime.sources.export_files import discover_export_files, read_export_tree
from paratime.sources.finished import finished_attempt, once, stored_once
from paratime.sources.sinks import read_tsv, write_tsv
from paratime.sources.tables import SurveyTables
from paratime.streaming.incremental import IncrementalLoader
from tests.conftest import assert_rows_match, sf_dir


def scratch() -> str:
    return tempfile.mkdtemp(prefix="paratime-test-")


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_export_tree_reads_by_column_name(spark):
    root = scratch()
    write(
        f"{root}/v1/paradata.tab",
        "interview__id\torder\tevent\ttimestamp_utc\tparameters\n"
        "A\t1\tInterviewCreated\t2024-01-01 10:00:00\t\n"
        'A\t2\tAnswerSet\t2024-01-01 10:01:00\t"q00||say ""hi""\tthere||"\n',
    )
    # Columns reordered, one extra column and a value spanning two lines.
    write(
        f"{root}/v2/north/paradata.tab",
        "order\tparameters\textra\tinterview__id\tevent\ttimestamp_utc\n"
        '1\t"q00||no\nmore||"\tz\tB\tAnswerSet\t2024-01-02 09:00:00\n',
    )
    write(f"{root}/v1/paradata.tab.bak", "interview__id\torder\nA\t1\n")
    paths = discover_export_files(spark, root)
    assert [p.endswith("paradata.tab") for p in paths] == [True, True]
    rows = {(r["interview__id"], r["order"]): r for r in read_export_tree(spark, root).collect()}
    assert set(rows) == {("A", 1), ("A", 2), ("B", 1)}
    assert rows[("A", 2)]["parameters"] == 'q00||say "hi"\tthere||'
    assert rows[("B", 1)]["parameters"] == "q00||no\nmore||"
    assert rows[("B", 1)]["responsible"] is None
    assert rows[("B", 1)]["export_file"].endswith("v2/north/paradata.tab")
    assert rows[("A", 1)]["parameters"] is None
    regex_paths = discover_export_files(spark, root, regex=r"paradata\.tab")
    assert len(regex_paths) == 3


def test_export_tree_fails_on_malformed_order(spark):
    root = scratch()
    write(
        f"{root}/v1/paradata.tab",
        "interview__id\torder\tevent\ttimestamp_utc\tparameters\nA\tx1\tAnswerSet\t2024-01-01 10:00:00\tq||1||\n",
    )
    with pytest.raises(Exception):
        read_export_tree(spark, root).collect()


def test_tsv_round_trip_keeps_values_and_nulls(spark):
    # Made-up values with tabs, newlines, quotes, padding and non-ASCII text.
    rows = [
        ("a\tb", 1, None, 0.1 + 0.2),
        ('say "x"', 2, "line\nbreak", 1 / 3),
        ("  padded ", 3, "ünïcode", None),
        ("", 4, "NA-like", 1e-9),
        ("NA", 5, None, 2.0),
        (None, 6, "NA", 2.5),
        ('"NA"\t', 7, 'a\r\n\n"\n""', -1.0),
        (None, 8, "", None),
        ("x" * 50_000 + '"' * 20_000, 9, "\t", 3.0),
    ]
    schema = "s string, n bigint, t string, x double"
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch()}/out"
    write_tsv(df, path)
    written = [r["value"] for r in spark.read.text(path).collect()]
    assert "s\tn\tt\tx" in written and '"NA"\t5\tNA\t2.0' in written and 'NA\t6\t"NA"\t2.5' in written
    back = read_tsv(spark, path, schema).collect()
    want = [tuple(r) for r in rows]
    got = sorted((tuple(r) for r in back), key=lambda r: r[1])
    assert [g[:3] for g in got] == [w[:3] for w in want]
    for g, w in zip(got, want):
        assert (g[3] is None and w[3] is None) or g[3] == w[3]


def test_exported_text_takes_a_fraction_of_its_length(spark):
    path = f"{scratch()}/out"
    write_tsv(spark.range(20_000).selectExpr("'interview' AS s", "id % 7 AS n"), path)
    size = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0]
    length = spark.read.text(path).agg(F.sum(F.length("value") + 1)).first()[0]
    assert length > 20_000 * 12 and size < length / 5


def test_only_records_of_several_lines_are_shuffled_when_read_back(spark):
    """Made-up values: one with line breaks among many without, and one that reads like the header."""
    rows = [(f"id{i}", f"text {i}") for i in range(2000)] + [("broken", 'a\n"b"\ns\tt'), ("s", "t")]
    df = spark.createDataFrame(rows, "s string, t string")
    path = f"{scratch()}/out"
    write_tsv(df, path)
    files = spark.read.text(path, wholetext=True).where("value LIKE '%broken%'").collect()
    assert [r["value"] for r in files] == ['s\tt\nbroken\t"a\n""b""\ns\tt"\n']
    assert sorted(tuple(r) for r in read_tsv(spark, path, "s string, t string").collect()) == sorted(rows)


def copied_tables(spark, folder, *names):
    """Part files of their own, so that no other test has results of the same files."""
    for name in names:
        spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_stored_facts_hold_nothing_that_follows_from_other_columns(spark, tmp_path):
    root = copied_tables(spark, tmp_path, "paradata", "questionnaires")
    log = pipeline.enriched_from_root(spark, root)
    assert {"elapsed_min", "variable", "value", "row"} <= set(log.events.columns)
    stored = spark.read.option("mergeSchema", "true").parquet(finished_attempt(spark, f"{log.folder}/events"))
    assert "elapsed_us" in stored.columns and not {"parameters", "elapsed_min"} & set(stored.columns)


def test_an_unfinished_attempt_does_not_count(spark, tmp_path):
    folder = str(tmp_path / "result")

    def stop(path):
        spark.range(3).write.parquet(path)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        once(spark, folder, stop)
    assert finished_attempt(spark, folder) is None
    assert stored_once(spark, folder, lambda: spark.range(5)).count() == 5
    assert stored_once(spark, folder, lambda: spark.range(9)).count() == 5


def _split_into_files(spark, root: str, parts: int, by_time: bool = False) -> str:
    """Write the event table into several files in stored order (or event-time
    order), oldest first."""
    import time

    import pyarrow.parquet as pq

    src = scratch()
    table = pq.read_table(f"{root}/paradata.parquet")
    if by_time:
        table = table.sort_by("timestamp_utc")
    n = table.num_rows
    for k in range(parts):
        lo, hi = k * n // parts, (k + 1) * n // parts
        pq.write_table(table.slice(lo, hi - lo), f"{src}/part{k:03d}.parquet")
        time.sleep(1.1)
    return src


def test_stopped_delivery_loses_nothing_and_rewrites_no_other_interview(spark, monkeypatch):
    root = sf_dir("sf0.001")
    t = SurveyTables(spark, root)
    loader = IncrementalLoader(spark, scratch(), t.questionnaires)
    some = t.paradata.where(F.col("export_file").endswith("paradata.tab"))
    # One interview's later half arrives in a file of its own.
    split = some.agg(F.min("interview__id")).first()[0]
    is_tail = (F.col("interview__id") == split) & (F.col("order") > 40)
    tail = some.where(is_tail).withColumn("export_file", F.regexp_replace("export_file", "paradata.tab$", "late/paradata.tab"))
    loader.deliver(some.where(~is_tail))
    before = loader.fact().collect()

    write_table = loader._write

    def stop_at_counts(table, *args):
        if table == "gap_counts":
            raise RuntimeError("stopped")
        return write_table(table, *args)

    monkeypatch.setattr(loader, "_write", stop_at_counts)
    with pytest.raises(RuntimeError):
        loader.deliver(tail)
    monkeypatch.undo()
    assert_rows_match(loader.fact().collect(), before)

    loader.deliver(tail)
    rewritten = loader._read("events", loader.deliveries()[-1:]).select("interview__id").distinct().collect()
    assert [r[0] for r in rewritten] == [split]
    whole = IncrementalLoader(spark, scratch(), t.questionnaires)
    whole.deliver(some.where(~is_tail).unionByName(tail))
    assert_rows_match(loader.fact().collect(), whole.fact().collect())


def test_incremental_load_keeps_no_events_that_timing_drops(spark):
    t = SurveyTables(spark, sf_dir("sf0.001"))
    loader = IncrementalLoader(spark, scratch(), t.questionnaires)
    loader.deliver(t.paradata)
    kept = {r[0] for r in loader._read("rows", loader.deliveries()).select("event").distinct().collect()}
    assert "AnswerSet" in kept and not kept & {"VariableSet", "QuestionEnabled", "QuestionDeclaredValid"}


def test_empty_store_has_no_facts(spark):
    loader = IncrementalLoader(spark, scratch(), SurveyTables(spark, sf_dir("sf0.001")).questionnaires)
    assert loader.fact().collect() == [] and loader.done_files().collect() == []


def _hourly_exact(root: str):
    from paratime.plans import rules_sql
    from tests.conftest import duck_for

    return duck_for(root).sql(rules_sql.HOURLY_ACTIVE_EVENTS_SQL).fetchall()
