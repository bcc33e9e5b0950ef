"""Sets of word shingles: how texts become sets, exact comparison of pairs, and components of equal sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paratime.llm.texts import gram_hashes, hash_words, slices
from paratime.operators.joins import broadcast_if_small
from paratime.session import stored

BROADCAST_IDS = 1_000_000
# A set that more than one in so many texts have in common is common. There can't be more common sets than this.
COMMON_ONE_IN = 10_000


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    hashes, limits = hash_words(texts)
    grams = gram_hashes(hashes, words)
    out = []
    for a, b in zip(limits.tolist(), limits[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(grams[a : b - words + 1]))
        else:
            out.append(gram_hashes(hashes[a:b], b - a) if b > a else hashes[:0])
    return out


def set_digest(s: np.ndarray) -> bytes:
    """128 bits that tell a set from others; none for the empty set."""
    again = (s ^ (s >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return np.array([s.sum(), again.sum()], np.uint64).tobytes() if len(s) else b""


def whole_sets(needed: DataFrame, docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """The sets, as packed hashes, of the texts whose ids are ``needed``, stored."""

    @F.arrow_udf("binary")
    def whole(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for part in slices(texts) for s in shingle_sets(part, words)], pa.binary())

    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("body"))
    return stored(texts.join(broadcast_if_small(needed, BROADCAST_IDS), "id").select("id", whole("body").alias("set")), "shingle-sets")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets have a Jaccard similarity of ``percent`` or more."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right):
            a, b = (np.frombuffer(v.as_py(), np.uint64) for v in (x, y))
            both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    left, right = (sets.select(F.col("id").alias(c), F.col("set").alias(f"set_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").where(similar("set_a", "set_b")).select("a", "b")


def first_of_equal(signed: DataFrame) -> DataFrame:
    """One text for each distinct set: ``n``, ``digest``, the smallest id as ``first``, and how many have it."""
    return signed.where("n > 0").groupBy("n", "digest").agg(F.min("id").alias("first"), F.count("*").alias("texts"))


def with_components(signed: DataFrame, classes: DataFrame, found: DataFrame) -> DataFrame:
    """Add ``component`` to the texts, given the components ``found`` of the first texts of each set.

    Sets that many texts share are broadcast, so that no task gets all texts of
    one; there are at most COMMON_ONE_IN of them. The rest is joined.
    """
    keys = ["n", "digest"]
    labelled = stored(classes.join(found.withColumnRenamed("node", "first"), "first", "left").select(
        *keys, "texts", F.coalesce("component", "first").alias("component")), "components-of-sets")
    common_from = (labelled.agg(F.sum("texts")).first()[0] or 0) / COMMON_ONE_IN
    common = F.broadcast(labelled.where(F.col("texts") > common_from).drop("texts"))
    others = labelled.where(F.col("texts") <= common_from).drop("texts")
    return signed.join(common, keys).unionByName(
        signed.join(common.select(*keys), keys, "left_anti").join(others, keys, "left")
        .withColumn("component", F.coalesce("component", "id")))
