"""Bootstrap of grouped medians without copying rows.

The median of a resample is an order statistic of the group at a random rank:
drawing ``n`` rows with replacement is drawing ``n`` uniform positions, and the
middle one of those follows a beta distribution. So each replicate draws only
the rank (for even ``n`` the two ranks) that its median has among the group's
sorted values, and all ranks of all groups are looked up in one exact pass. The
cost grows with the rows plus the replicates, not with their product.

Draws depend on the seed, the group's keys and its size alone, so reruns and
repeated tasks agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paratime.operators.joins import broadcast_if_small
from paratime.session import stored

DEFAULT_REPLICATES = 200
DEFAULT_LEVEL = 0.95
DEFAULT_SEED = 20240101
BROADCAST_PARTS = 100_000


def median_ranks(n: int, replicates: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Zero-based ranks, among ``n`` sorted values, of the two middle values of
    each resample (the same rank twice when ``n`` is odd)."""
    rng = np.random.default_rng(seed)
    k = (n + 1) // 2
    low = rng.beta(k, n - k + 1, replicates)
    # The next greater position is the smallest of the n - k positions above.
    high = low if n % 2 else low + (1 - low) * rng.beta(1, n - k, replicates)
    return tuple(np.minimum(n - 1, (n * u).astype(np.int64)) for u in (low, high))


def _draws(replicates: int):
    @F.arrow_udf("struct<low:array<bigint>,high:array<bigint>>")
    def draw(sizes: pa.Array, seeds: pa.Array) -> pa.Array:
        pairs = [median_ranks(n, replicates, s % (1 << 64)) for n, s in zip(sizes.to_pylist(), seeds.to_pylist())]
        ranks = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array([p[i] for p in pairs], ranks) for i in (0, 1)], ["low", "high"])

    return draw


def replicate_medians(
    df: DataFrame,
    keys: list[str],
    value: str,
    replicates: int = DEFAULT_REPLICATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """``keys``, ``replicate`` and ``med``: the median of each resample of each group.

    Null and NaN values are ignored; groups without other values are left out.
    """
    named = df.withColumn("_g", F.struct(*keys))
    counts = named.select("_g", F.col(value).cast("double").alias("x")).where("x IS NOT NULL AND NOT isnan(x)").groupBy("_g", "x").agg(
        F.count(F.lit(1)).alias("n"))
    # Sorted over all partitions: each holds one range of values of a group, so
    # a large group is spread over many of them.
    ranged = stored(counts.repartitionByRange("_g", "x").withColumn("part", F.spark_partition_id()), "value-counts")
    in_group = Window.partitionBy("_g").orderBy("part")
    parts = ranged.groupBy("_g", "part").agg(F.sum("n").alias("rows")).withColumn(
        "before", F.sum("rows").over(in_group) - F.col("rows"))
    sizes = parts.groupBy("_g").agg(F.sum("rows").alias("size"))
    draws = stored(sizes.select("_g", _draws(replicates)("size", F.xxhash64(F.lit(seed), "_g")).alias("ranks")), "median-ranks")

    def between(ranks, start, rows):
        return F.filter(ranks, lambda r: (r >= start) & (r < start + rows))

    wanted = draws.select("_g", F.array_union("ranks.low", "ranks.high").alias("all"))
    hit = parts.join(wanted, "_g").select("_g", "part", "before", between(F.col("all"), F.col("before"), F.col("rows")).alias("hits"))
    hit = stored(hit.where(F.size("hits") > 0), "wanted-ranks")
    start = F.col("before") + F.sum("n").over(Window.partitionBy("_g", "part").orderBy("x")) - F.col("n")
    found = (
        ranged.join(broadcast_if_small(hit, BROADCAST_PARTS), ["_g", "part"])
        .withColumn("start", start)
        .select("_g", "x", F.explode(between(F.col("hits"), F.col("start"), F.col("n"))).alias("rank"))
        # At most two ranks for each replicate.
        .groupBy("_g").agg(F.map_from_entries(F.collect_list(F.struct("rank", "x"))).alias("value_at"))
    )
    return (
        draws.join(found, "_g")
        .select("_g", "value_at", F.posexplode(F.arrays_zip("ranks.low", "ranks.high")).alias("replicate", "rank"))
        .select("_g.*", "replicate", ((F.col("value_at")[F.col("rank.low")] + F.col("value_at")[F.col("rank.high")]) / 2).alias("med"))
    )


def median_intervals(
    df: DataFrame,
    keys: list[str],
    value: str,
    replicates: int = DEFAULT_REPLICATES,
    level: float = DEFAULT_LEVEL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Percentile bootstrap interval of each group's median: ``keys``,
    ``ci_low``, ``ci_high`` and ``replicates`` (how many were drawn)."""
    alpha = (1.0 - level) / 2.0
    return replicate_medians(df, keys, value, replicates, seed).groupBy(*keys).agg(
        F.percentile("med", F.lit(alpha)).alias("ci_low"),
        F.percentile("med", F.lit(1.0 - alpha)).alias("ci_high"),
        F.count(F.lit(1)).alias("replicates"),
    )
