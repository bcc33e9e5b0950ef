"""Exact quantiles with bounded memory.

The type-7 quantile of Hyndman and Fan (1996) interpolates linearly at the
zero-based position ``(n - 1) * p``: ``(1 - h) * x[k] + h * x[k + 1]`` with
``k = floor(pos)`` and ``h = pos - k``. Computing it needs two exact order
statistics.

When the value count is at most ``exact_limit``, the values are sorted in
one task (``sort_array(collect_list(x))``); that buffer is bounded by the
checked count, and only the values at the target ranks leave the task.
Above it, the target ranks are narrowed: ``percentile_approx`` (a bounded
sketch, merged map-side) proposes pivots close to the ranks, one counting
pass places each rank relative to the pivots, and the search continues inside
the open interval between the nearest pivots. Each round shrinks the candidate
set by about the sketch accuracy; when it fits ``exact_limit`` the few
remaining values are sorted in one task.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paratime.session import checkpoint_root, stored

DEFAULT_EXACT_LIMIT = 2_000_000
DEFAULT_ACCURACY = 10_000
MAX_ACCURACY = 2**31 - 1  # the largest the sketch takes


def usable_values(df: DataFrame, col: str) -> DataFrame:
    """The column as ``x``, without nulls and NaN (both count as missing)."""
    return df.select(F.col(col).cast("double").alias("x")).where(
        F.col("x").isNotNull() & ~F.isnan("x")
    )


def interpolate(lo: float, hi: float, h: float) -> float:
    if h == 0 or lo == hi:
        return lo
    return (1.0 - h) * lo + h * hi


def _in_bounds(lo: float | None, hi: float | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("x") > F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("x") < F.lit(hi))
    return cond


def order_statistics(
    values: DataFrame,
    n: int,
    ranks: list[int],
    exact_limit: int = DEFAULT_EXACT_LIMIT,
    accuracy: int = DEFAULT_ACCURACY,
) -> dict[int, float]:
    """Exact values at the given zero-based ranks of column ``x`` (``n`` values)."""
    pending = sorted(set(ranks))
    result: dict[int, float] = {}
    lo: float | None = None
    hi: float | None = None
    offset = 0
    m = n
    while True:  # every round leaves fewer values
        sub = values.where(_in_bounds(lo, hi))
        if m <= exact_limit:
            # Sorted in one task (bounded by the checked count); only the
            # picked values come back, not the sorted list.
            picked = (
                sub.agg(F.sort_array(F.collect_list("x")).alias("xs"))
                .select(
                    *[
                        F.element_at("xs", F.lit(r - offset + 1)).alias(f"r{i}")
                        for i, r in enumerate(pending)
                    ]
                )
                .first()
            )
            for i, r in enumerate(pending):
                result[r] = float(picked[f"r{i}"])
            return result
        delta = 2.0 / accuracy
        fracs = set()
        for r in pending:
            f = (r - offset) / max(m - 1, 1)
            for g in (f - 2 * delta, f - delta, f, f + delta, f + 2 * delta):
                fracs.add(min(1.0, max(0.0, g)))
        pivots_row = sub.agg(
            F.percentile_approx("x", sorted(fracs), accuracy).alias("p")
        ).first()["p"]
        pivots = sorted(set(float(v) for v in pivots_row))
        aggs = []
        for i, v in enumerate(pivots):
            aggs.append(F.count_if(F.col("x") < F.lit(v)).alias(f"lt{i}"))
            aggs.append(F.count_if(F.col("x") <= F.lit(v)).alias(f"le{i}"))
        counts = sub.agg(*aggs).first()
        lt = [counts[f"lt{i}"] for i in range(len(pivots))]
        le = [counts[f"le{i}"] for i in range(len(pivots))]
        still = []
        for r in pending:
            rr = r - offset
            hit = next((v for v, a, b in zip(pivots, lt, le) if a <= rr < b), None)
            if hit is None:
                still.append(r)
            else:
                result[r] = hit
        pending = still
        if not pending:
            return result
        lo_rank = min(pending) - offset
        hi_rank = max(pending) - offset
        below = [(v, b) for v, b in zip(pivots, le) if b <= lo_rank]
        above = [(v, a) for v, a in zip(pivots, lt) if a > hi_rank]
        new_lo, drop_low = below[-1] if below else (lo, 0)
        new_hi, keep_to = above[0] if above else (hi, m)
        new_m = keep_to - drop_low
        if new_m * 2 > m:
            accuracy = min(accuracy * 10, MAX_ACCURACY)
        lo, hi, offset, m = new_lo, new_hi, offset + drop_low, new_m


def exact_quantile(
    df: DataFrame,
    col: str,
    p: float,
    exact_limit: int = DEFAULT_EXACT_LIMIT,
    accuracy: int = DEFAULT_ACCURACY,
) -> tuple[int, float | None]:
    """``(n, quantile)`` of a column; nulls and NaN are skipped, None when n is 0."""
    # Only the value column is cached: the passes below read it, not the source.
    values = usable_values(df, col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = values.count()
        if n == 0:
            return 0, None
        pos = (n - 1) * p
        k = math.floor(pos)
        h = pos - k
        k2 = min(k + 1, n - 1)
        stats = order_statistics(values, n, [k, k2], exact_limit, accuracy)
        return n, interpolate(stats[k], stats[k2], h)
    finally:
        values.unpersist()


DIGIT_BITS = 16


def counted_order_statistic(counts: DataFrame, rank: int) -> int:
    """The value at a zero-based rank of a table of whole numbers ``x`` that each occur ``n`` times.

    The value is found 16 bits at a time, so no step orders more than 65,536 rows.
    """
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        so_far = F.sum("n").over(Window.orderBy("digits"))
        found = (
            counts.groupBy(F.shiftright("x", shift).alias("digits")).agg(F.sum("n").alias("n"))
            .withColumn("up_to", so_far).where(F.col("up_to") > rank).orderBy("digits").first()
        )
        rank -= found["up_to"] - found["n"]
        counts = counts.where(F.shiftright("x", shift) == found["digits"])
    return found["digits"]


def counted_quantile(counts: DataFrame, p: float, unit: float = 1.0) -> tuple[int, float | None]:
    """``(n, quantile)`` like :func:`exact_quantile`, of the values ``x / unit`` of a table of counts.

    Such tables add up: counts of new values join those of earlier ones, which aren't read again.
    """
    n = counts.agg(F.sum("n")).first()[0] or 0
    if n == 0:
        return 0, None
    pos = (n - 1) * p
    k = math.floor(pos)
    lo, hi = (counted_order_statistic(counts, r) / unit for r in (k, min(k + 1, n - 1)))
    return n, interpolate(lo, hi, pos - k)


def approx_quantile(df: DataFrame, col: str, p: float, accuracy: int = DEFAULT_ACCURACY):
    """``(n, value)`` in one bounded-memory pass: exact count, sketch quantile."""
    values = usable_values(df, col)
    row = values.agg(
        F.count("x").alias("n"), F.percentile_approx("x", F.lit(p), accuracy).alias("q")
    ).first()
    return int(row["n"]), (None if row["q"] is None else float(row["q"]))


# Pivots proposed per group and round by the grouped search; each round
# shrinks a group's candidate set by about GRID / 4.
GRID = 200


def _in_interval() -> Column:
    """Value strictly inside the row's open interval (null ends are unbounded)."""
    return (F.col("lo").isNull() | (F.col("x") > F.col("lo"))) & (
        F.col("hi").isNull() | (F.col("x") < F.col("hi"))
    )


def grouped_quantile(
    df: DataFrame,
    keys: list[str],
    value: str,
    p: float,
    exact_limit: int = DEFAULT_EXACT_LIMIT,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Exact type-7 quantile of ``value`` per group, with bounded task memory.

    Groups with at most ``exact_limit`` values use Spark's exact
    ``percentile``. At most ``N / exact_limit`` groups can be larger, so their
    search state is small enough to broadcast: each of their two target ranks
    is narrowed on its own, using a grid of sketch pivots and four counts per
    round (a rank is resolved when it falls on a pivot value, ties included),
    until its open interval holds at most ``exact_limit`` values, which are
    then sorted. Returns ``keys`` plus ``q``; groups without usable values are
    absent. Null keys form their own groups. Store ``df`` first: each round
    reads it. The search state is checkpointed to the session's checkpoint
    folder each round.
    """
    x = F.col(value).cast("double")
    vals = df.select(F.struct(*keys).alias("_g"), x.alias("x")).where(
        F.col("x").isNotNull() & ~F.isnan("x")
    )
    sizes = vals.groupBy("_g").agg(F.count("x").alias("n"))
    big = stored(sizes.where(F.col("n") > F.lit(exact_limit)), "large-groups")
    small = (
        vals.join(F.broadcast(big.select("_g")), "_g", "left_anti")
        .groupBy("_g")
        .agg(F.percentile("x", F.lit(p)).alias("q"))
    )
    if big.isEmpty():
        return small.select("_g.*", "q")

    pos = (F.col("n") - 1) * F.lit(p)
    targets = big.select(
        "_g", F.floor(pos).alias("k_lo"), F.ceil(pos).alias("k_hi"), (pos - F.floor(pos)).alias("h"), "n"
    )
    start = [
        F.lit(None).cast("double").alias("lo"),
        F.lit(None).cast("double").alias("hi"),
        F.lit(0).cast("bigint").alias("offset"),
        F.col("n").cast("bigint").alias("m"),
        F.lit(None).cast("double").alias("v"),
    ]
    state = targets.select("_g", F.lit("lo").alias("which"), F.col("k_lo").alias("rank"), *start).unionByName(
        targets.select("_g", F.lit("hi").alias("which"), F.col("k_hi").alias("rank"), *start)
    )
    state_cols = ["_g", "which", "rank", "lo", "hi", "offset", "m"]
    checkpoint_root(df.sparkSession)
    resolved = []
    while True:  # every round leaves out the pivots at least
        # The state is small (two rows per large group); checkpointing it
        # keeps each round's plan short instead of nesting every earlier round.
        state = state.checkpoint()
        resolved.append(state.where(F.col("v").isNotNull()))
        open_ = state.where(F.col("v").isNull()).drop("v")
        widest = open_.agg(F.max("m")).first()[0]
        if widest is None:
            break
        inside = vals.join(F.broadcast(open_), "_g").where(_in_interval())
        if widest <= exact_limit:
            gathered = inside.groupBy("_g", "which").agg(F.sort_array(F.collect_list("x")).alias("xs"))
            final = open_.join(gathered, ["_g", "which"], "left").select(
                *state_cols,
                F.element_at("xs", (F.col("rank") - F.col("offset") + 1).cast("int")).alias("v"),
            )
            resolved.append(final)
            break
        grid = [i / GRID for i in range(GRID + 1)]
        pivots = inside.groupBy("_g", "which").agg(
            F.percentile_approx("x", grid, accuracy).alias("piv")
        )
        frac = (F.col("rank") - F.col("offset")) / F.greatest(F.col("m") - 1, F.lit(1))
        i_lo = F.greatest(F.floor(frac * GRID) - 2, F.lit(0)).cast("int")
        i_hi = F.least(F.ceil(frac * GRID) + 2, F.lit(GRID)).cast("int")
        bracket = open_.join(pivots, ["_g", "which"]).select(
            *state_cols, F.get("piv", i_lo).alias("plo"), F.get("piv", i_hi).alias("phi")
        ).checkpoint()
        counted = (
            vals.join(F.broadcast(bracket), "_g")
            .where(_in_interval())
            .groupBy("_g", "which")
            .agg(
                F.count_if(F.col("x") < F.col("plo")).alias("lt_lo"),
                F.count_if(F.col("x") <= F.col("plo")).alias("le_lo"),
                F.count_if(F.col("x") < F.col("phi")).alias("lt_hi"),
                F.count_if(F.col("x") <= F.col("phi")).alias("le_hi"),
            )
        )
        b = bracket.join(counted, ["_g", "which"], "left").na.fill(0, ["lt_lo", "le_lo", "lt_hi", "le_hi"])
        r = F.col("rank") - F.col("offset")
        on_lo = (F.col("lt_lo") <= r) & (r < F.col("le_lo"))
        on_hi = (F.col("lt_hi") <= r) & (r < F.col("le_hi"))
        between = (F.col("le_lo") <= r) & (r < F.col("lt_hi"))
        below = r < F.col("lt_lo")
        state = b.select(
            "_g",
            "which",
            "rank",
            F.when(between, F.col("plo")).when(below, F.col("lo")).otherwise(F.col("phi")).alias("lo"),
            F.when(between, F.col("phi")).when(below, F.col("plo")).otherwise(F.col("hi")).alias("hi"),
            (F.col("offset") + F.when(between, F.col("le_lo")).when(below, 0).otherwise(F.col("le_hi")))
            .cast("bigint")
            .alias("offset"),
            F.when(between, F.col("lt_hi") - F.col("le_lo"))
            .when(below, F.col("lt_lo"))
            .otherwise(F.col("m") - F.col("le_hi"))
            .cast("bigint")
            .alias("m"),
            F.when(on_lo, F.col("plo")).when(on_hi, F.col("phi")).alias("v"),
        )

    found = resolved[0]
    for part in resolved[1:]:
        found = found.unionByName(part.select(*found.columns))
    picked = found.groupBy("_g").agg(
        F.max(F.when(F.col("which") == "lo", F.col("v"))).alias("v_lo"),
        F.max(F.when(F.col("which") == "hi", F.col("v"))).alias("v_hi"),
    )
    large = picked.join(targets.select("_g", "h"), "_g").select(
        "_g",
        F.when((F.col("h") == 0) | (F.col("v_lo") == F.col("v_hi")), F.col("v_lo"))
        .otherwise((1 - F.col("h")) * F.col("v_lo") + F.col("h") * F.col("v_hi"))
        .alias("q"),
    )
    return small.unionByName(large).select("_g.*", "q")
