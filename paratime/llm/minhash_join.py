"""Near copies by MinHash signatures, found with a multi-index Hamming join.

A signature holds the lowest b bits of one minimum for each of several hash
functions; two of them differ in few places if the texts' shingle sets are
alike. Signatures are cut into chunks. If two differ in fewer places than
chunks times (errors + 1), some chunk has no more than the allowed errors
(pigeonhole). So each chunk is entered once for every place where it may err,
with that place left out, and all pairs within the distance meet in a bucket.

The members of a large group of near copies would all meet. So the full sets of
a bucket are first compared with that of its best connected member, the hub.
Take two sets that are alike, and one of them not alike to the hub: they have
some of their differences from the hub in common, and how many at least is known.
So only those sets are compared further that share one of the differences which
each of them lists. Every link is confirmed on the full sets.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from paratime.llm.components import components
from paratime.llm.shingles import first_of_equal, set_digest, shingle_sets, similar_pairs, whole_sets, with_components
from paratime.llm.texts import documents, mix, slices, text_job
from paratime.session import stored

CHUNK_VALUES = 5  # values in a chunk, of which one may differ
MISSED = 1e-6  # greatest chance that two texts just alike enough share no bucket
VALUE = np.uint16  # b = 16 bits of each minimum are kept


def chunks_for(percent: int) -> int:
    """How many chunks make sets of this similarity meet, but for a chance of MISSED."""
    same = percent / 100
    met = same**CHUNK_VALUES + CHUNK_VALUES * same ** (CHUNK_VALUES - 1) * (1 - same)
    return max(1, math.ceil(math.log(MISSED) / math.log(max(1 - met, MISSED))))


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` values for each set; empty sets have zeros."""
    out = np.zeros((len(sets), size), VALUE)
    full = [i for i, s in enumerate(sets) if len(s)]
    if full:
        joined = np.concatenate([sets[i] for i in full])
        starts = np.cumsum([0, *(len(sets[i]) for i in full)])[:-1]
        seeds = mix(np.arange(1, 2 * size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).reshape(2, -1)
        for k, (factor, added) in enumerate(zip(seeds[0] | np.uint64(1), seeds[1])):
            least = np.minimum.reduceat((joined ^ added) * factor, starts)
            out[full, k] = mix(least).astype(VALUE)
    return out


def bucket_keys(values: np.ndarray) -> np.ndarray:
    """For each signature the keys of its chunks, each without one of its values in turn."""
    chunks = values.reshape(len(values), -1, CHUNK_VALUES).astype(np.uint64)
    numbers = np.arange(chunks.shape[1], dtype=np.uint64)
    keys = []
    for gone in range(CHUNK_VALUES):
        rest = [chunks[:, :, k] for k in range(CHUNK_VALUES) if k != gone]
        # Four values of 16 bits are a key by themselves; the mixing keeps chunks and gaps apart.
        whole = reduce(lambda key, value: (key << np.uint64(16)) | value, rest)
        keys.append(mix(whole ^ mix(numbers * np.uint64(CHUNK_VALUES) + np.uint64(gone + 1))))
    return np.concatenate(keys, axis=1)


@F.arrow_udf(ArrayType(LongType()))
def buckets(column: pa.Array) -> pa.Array:
    """The bucket keys of each signature."""
    rows = column.to_pylist()
    values = np.frombuffer(b"".join(rows), VALUE).reshape(len(rows), -1)
    return pa.array(list(bucket_keys(values).view(np.int64)) if rows else [], pa.list_(pa.int64()))


def differences(x: np.ndarray, hub: np.ndarray, percent: int) -> tuple[bool, int, np.ndarray]:
    """Whether a set is linked with the hub, how many of its differences from it to list, and all of them.

    With a = (100 - percent) / (100 + percent), two sets are linked if they
    differ in at most a * (sum of their sizes) shingles. It follows that x
    shares all but a * (its size + the greatest size of a partner) of its
    differences with any partner, and, where the partner isn't linked with the
    hub, more than (1 - a) / 2 of them. If both list their first differences in
    one order, so many that fewer than the shared ones are left out, they list
    one in common.
    """
    found, a = np.setxor1d(x, hub, True), (100 - percent) / (100 + percent)
    linked = len(found) <= a * (len(x) + len(hub)) + 1e-9
    shared = max(len(found) - a * len(x) * (1 + 100 / percent), (1 - a) / 2 * len(found) if linked else 0)
    return linked, len(found) - max(1, math.ceil(shared - 1e-9)) + 1, found


def _signed(docs: DataFrame, key: str, text: str, words: int, size: int) -> DataFrame:
    """By text: size and digest of its shingle set, and its signature."""

    @F.arrow_udf("struct<n:bigint,digest:binary,signature:binary>")
    def sign(texts: pa.Array) -> pa.Array:
        rows = []
        for part in slices(texts):
            sets = shingle_sets(part, words)
            rows += [(len(s), set_digest(s), v.tobytes()) for s, v in zip(sets, signatures(sets, size))]
        columns = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()))], ["n", "digest", "signature"])

    return docs.select(F.col(key).alias("id"), sign(text).alias("s")).select("id", "s.*")


def with_count(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The rows with the number of rows that have the same keys.

    The planner doesn't know how many rows an explode makes. It would take their
    table for small and gather it on the driver to broadcast it. So this and the
    other joins of such rows are merge joins, which keep them on the executors.
    """
    return rows.join(rows.groupBy(*keys).agg(F.count("*").alias(name)).hint("merge"), keys)


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 85) -> DataFrame:
    """Components of texts linked by a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: the key, ``n_shingles`` (size of the
    set of ``words``-word shingles; A-Z count as a-z), ``component_id`` (the
    smallest key reachable by links, its own included) and ``kept`` (whether
    that is the row's own key). Null texts and texts without words have no
    shingles and no links. Rows with equal keys count as one document; a null
    key has a null component and is kept.
    """
    signed = stored(_signed(docs, key, text, words, chunks_for(percent) * CHUNK_VALUES), "minhash-signatures")
    classes = first_of_equal(signed)
    distinct = signed.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    entries = distinct.select("id", F.explode(buckets("signature")).alias("bucket"))
    met = stored(with_count(entries, ["bucket"], "texts").where("texts > 1"), "buckets")
    # The text that others were copied from shares more with each of them than they do with one another.
    degrees = met.groupBy("id").agg(F.sum(F.log2("texts")).alias("degree"))
    hubs = met.join(degrees.hint("merge"), "id").groupBy("bucket").agg(F.max(F.struct("degree", "id"))["id"].alias("hub"))
    pairs = stored(met.join(hubs.hint("merge"), "bucket").where("id != hub").select("id", "hub").distinct(), "hub-pairs")

    @F.arrow_udf("struct<n:int,linked:boolean,lists:int,differences:array<bigint>>")
    def compare(sets: pa.Array, hubs: pa.Array) -> pa.Array:
        found = [differences(*(np.frombuffer(v.as_py(), np.uint64) for v in pair), percent) for pair in zip(sets, hubs)]
        linked, lists, values = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array([len(v.as_py()) // 8 for v in sets], pa.int32()), pa.array(linked, pa.bool_()), pa.array(lists, pa.int32()), pa.array([v.view(np.int64) for v in values], pa.list_(pa.int64()))],
            ["n", "linked", "lists", "differences"])

    sets = whole_sets(pairs.select(F.explode(F.array("id", "hub")).alias("id")).distinct(), docs, key, text, words)
    compared = stored(
        pairs.join(sets, "id").join(sets.select(F.col("id").alias("hub"), F.col("set").alias("hub_set")), "hub")
        .select("id", "hub", compare("set", "hub_set").alias("found")).select("id", "hub", "found.*"), "hub-differences")
    links = compared.where("linked").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    first = stored(components(links), "components")
    each = compared.select("hub", "id", "n", "lists", F.explode("differences").alias("difference"))
    # Rare differences first, so that few sets meet in them.
    ranked = with_count(each, ["hub", "difference"], "sets").groupBy("hub", "id", "n", "lists").agg(
        F.sort_array(F.collect_list(F.struct("sets", "difference"))).alias("ranked"))
    listed = (ranked.join(first.withColumnRenamed("node", "id").hint("merge"), "id", "left")
              .select("hub", "id", "n", F.size("ranked").alias("all"), F.coalesce("component", "id").alias("component"),
                      F.posexplode(F.slice("ranked", F.lit(1), F.col("lists"))["difference"]).alias("at", "difference")))
    several = listed.groupBy("hub", "difference").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    listed = stored(listed.join(several.select("hub", "difference").hint("merge"), ["hub", "difference"]), "shared-differences")
    left, right = (listed.select("hub", "difference", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "all", "component", "at")]) for side in "ab")
    # From the first common difference on, both must have as many left as they share.
    shared = (F.col("all_a") + F.col("all_b") - F.lit((100 - percent) / (100 + percent)) * (F.col("n_a") + F.col("n_b"))) / 2 - 1e-6
    more = left.join(right.hint("merge"), ["hub", "difference"]).where(
        (F.col("component_a") < F.col("component_b")) & (F.least(F.col("all_a") - F.col("at_a"), F.col("all_b") - F.col("at_b")) >= shared)
    ).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
    found = stored(components(links.unionByName(similar_pairs(stored(more, "pairs"), sets, percent))), "components")
    return with_components(signed, classes, found).select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"))


@text_job
def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number of five-word shingles, its group of texts at least 85% alike, and whether it is the one to keep."""
    return near_copies(documents(spark, root))
