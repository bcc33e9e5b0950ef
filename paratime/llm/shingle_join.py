"""Exact Jaccard join of texts on their word shingles, as a T-occurrence search.

Two sets that are similar enough share a known number of shingles. Inverted
lists are divided into short and long ones: each set lists only its rarest
shingles, few enough that a similar set must share LEAST_SHARED of them. Those
short lists are merged by counting how often a pair of sets meets; the long
lists are never read, but the rest of both sets is probed for the pairs that
are left.

Large groups of near copies would meet in every one of their lists. So the sets
of a list are first compared with one member of it only, and only sets which
that leaves in different components are compared with one another.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paratime.llm.components import components
from paratime.llm.shingles import first_of_equal, set_digest, shingle_sets, similar_pairs, whole_sets, with_components
from paratime.llm.texts import documents, slices, text_job
from paratime.session import stored

LEAST_SHARED = 2
HUB_ROUNDS = 2
# Shingle counts are kept by hash bucket, only to tell frequent shingles from rare ones.
COUNTERS = 1 << 20
COUNTER_BLOCKS = 64


def _frequencies(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """How many texts have a shingle in each hash bucket, from all texts."""
    size = COUNTERS // COUNTER_BLOCKS

    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                shingles = np.concatenate(shingle_sets(part, words))
                total += np.bincount((shingles % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pa.record_batch([pa.array(range(COUNTER_BLOCKS), pa.int64()),
                               pa.array([x.tobytes() for x in total.reshape(-1, size)])], ["block", "counts"])

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in rows["counts"])
        return pa.table({"block": pa.array([key[0].as_py()], pa.int64()), "counts": [total.tobytes()]})

    found = docs.select(text).mapInArrow(count, "block bigint, counts binary")
    rows = found.groupBy("block").applyInArrow(add, "block bigint, counts binary").collect()
    out = np.zeros((COUNTER_BLOCKS, size), np.int64)
    for row in rows:
        out[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return out.ravel()


def _signatures(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """By text: size and digest of its set, how common its shingles are, and those whose lists it enters."""
    shared = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, text, words))

    @F.arrow_udf("struct<n:bigint,digest:binary,common:double,listed:array<bigint>>")
    def sign(texts: pa.Array) -> pa.Array:
        sizes, digests, common, listed = [], [], [], []
        for part in slices(texts):
            for s in shingle_sets(part, words):
                sizes.append(len(s))
                digests.append(set_digest(s))
                take = len(s) - -(-percent * len(s) // 100) + LEAST_SHARED
                counts = shared.value[(s % np.uint64(COUNTERS)).astype(np.int64)]
                common.append(float(np.log(counts).mean()) if len(s) else 0.0)
                order = np.lexsort((s, counts))
                listed.append(s[order[:take]].view(np.int64))
        offsets = np.cumsum([0, *map(len, listed)])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(common, pa.float64()),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *listed])))],
            ["n", "digest", "common", "listed"])

    return docs.select(F.col(key).alias("id"), sign(text).alias("s")).select("id", "s.*")


def _met(rows: DataFrame, least: Column) -> DataFrame:
    """Pairs of sets of fitting sizes that meet in enough lists."""
    return rows.groupBy("a", "b", "n_a", "n_b").agg(F.count("*").alias("shared")).where(F.col("shared") >= least).select("a", "b")


def similar_sets(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """Components of texts linked by a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: the key, ``n_shingles`` (size of the
    set of ``words``-word shingles; A-Z count as a-z) and ``component_id`` (the
    smallest key reachable by links, its own included). Null texts and texts
    without words have no shingles and no links. Rows with equal keys count as
    one document.
    """
    signed = stored(_signatures(docs, key, text, words, percent), "shingle-signatures")
    classes = first_of_equal(signed)
    distinct = signed.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    entries = distinct.select("id", "n", "common", F.posexplode("listed").alias("at", "shingle"))
    shared = entries.groupBy("shingle").agg(F.count("*").alias("size")).where("size > 1").select("shingle")
    lists = stored(entries.join(shared, "shingle"), "shingle-lists")

    overlap = F.ceil(F.lit(percent / (100 + percent)) * (F.col("n_a") + F.col("n_b")) - F.lit(1e-6))
    least = F.least(F.lit(LEAST_SHARED), overlap)
    # With both sizes known, fewer entries suffice: what comes later in a list doesn't count for this pair.
    fits = (
        (F.lit(100) * F.least("n_a", "n_b") >= F.lit(percent) * F.greatest("n_a", "n_b"))
        & (F.col("at_a") < F.col("n_a") - overlap + least) & (F.col("at_b") < F.col("n_b") - overlap + least)
    )
    links, found = None, None
    for number in range(HUB_ROUNDS + 1):
        labelled = lists.withColumn("component", F.col("id")) if found is None else (
            lists.join(found.withColumnRenamed("node", "id"), "id", "left")
            .withColumn("component", F.coalesce("component", "id")))
        # Each edit of a copy brings in rare shingles. So the text that most others were
        # copied from has the most common ones, and the sets of a list with about its
        # size are compared with it. Sizes are divided elsewhere in each round.
        band = F.floor(F.log("n") / (math.log(100 / percent) or 1.0) + number / HUB_ROUNDS) if number < HUB_ROUNDS else F.lit(0)
        rank = F.struct((-F.col("common")).alias("rare"), F.xxhash64(F.lit(number), "a").alias("tie"))
        labelled = labelled.select("shingle", band.alias("band"), "common", F.col("id").alias("a"), F.col("at").alias("at_a"), F.col("n").alias("n_a"), F.col("component").alias("c_a"))
        mixed = labelled.groupBy("shingle", "band").agg(
            F.min("c_a").alias("low"), F.max("c_a").alias("high"),
            F.min(F.struct(rank.alias("rank"), "a", "at_a", "n_a", "c_a")).alias("hub")).where("low < high")
        if number < HUB_ROUNDS:
            others = mixed.select("shingle", "band", F.col("hub.a").alias("b"), F.col("hub.at_a").alias("at_b"), F.col("hub.n_a").alias("n_b"), F.col("hub.c_a").alias("c_b"))
        else:
            labelled = stored(labelled.join(mixed.select("shingle"), "shingle"), "mixed-lists")
            others = labelled.select("shingle", "band", *[F.col(f"{c}_a").alias(f"{c}_b") for c in ("at", "n", "c")], F.col("a").alias("b"))
        apart = F.col("c_a") != F.col("c_b") if number < HUB_ROUNDS else F.col("c_a") < F.col("c_b")
        pairs = stored(_met(labelled.join(others, ["shingle", "band"]).where(apart & fits), least), "pairs")
        sets = whole_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), docs, key, text, words)
        more = stored(similar_pairs(pairs, sets, percent), "links")
        links = more if links is None else links.unionByName(more)
        found = stored(components(links), "components")

    return with_components(signed, classes, found).select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


@text_job
def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number of four-word shingles, and its component of texts at least 85% alike."""
    return similar_sets(documents(spark, root))
