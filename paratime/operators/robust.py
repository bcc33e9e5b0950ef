"""Robust standardisation of a value against its peer group.

The modified z-score (Iglewicz and Hoaglin, 1993) measures how far a value
lies from its group's median in units of the median absolute deviation:
``z = (x - median) / (1.4826 * MAD)``, where 1.4826 makes the MAD estimate
the standard deviation of normal data. When more than half of a group share
one value the MAD is 0; the mean absolute deviation then stands in,
``z = (x - median) / (1.2533 * meanAD)``. When that is 0 too, every value of
the group equals its median and ``z`` is 0. Missing values get no ``z``.

Both medians are exact and come from the bounded-memory grouped median, so a
peer group holding most of the rows is never sorted in one task. Group keys
match null-safely: rows with a missing key form one peer group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paratime.operators.summary import agg_with_median

MAD_SCALE = 1.4826
MEAN_AD_SCALE = 1.253314
# Modified z-scores above this in absolute value are usually called outliers.
OUTLIER_Z = 3.5


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def with_robust_z(df: DataFrame, keys: list[str], values: dict[str, str]) -> DataFrame:
    """Add the modified z-score of each ``values`` column (mapped to its output
    name) within its ``keys`` group.

    The columns are stacked into one long table first, so all of them share
    one pass for the medians and one for the deviations.
    """
    feats = [
        F.struct(F.lit(v).alias("_feature"), F.col(v).cast("double").alias("_x")) for v in values
    ]
    long = (
        df.select(*keys, F.explode(F.array(*feats)).alias("_kv"))
        .select(*keys, "_kv._feature", "_kv._x")
        .where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    )
    gkeys = [*keys, "_feature"]
    centre = agg_with_median(long, gkeys, "_x", {}, median_name="_med")
    dev = _join_null_safe(long, centre, gkeys).withColumn(
        "_absdev", F.abs(F.col("_x") - F.col("_med"))
    )
    spread = agg_with_median(
        dev, gkeys, "_absdev", {"_mean_ad": F.avg("_absdev")}, median_name="_mad"
    )
    stats = _join_null_safe(centre, spread, gkeys)
    # One row per peer group, with each feature's centre and spreads side by side.
    wide = stats.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col("_feature") == F.lit(v), F.col(c))).alias(f"_{c}_{i}")
            for i, v in enumerate(values)
            for c in ("_med", "_mad", "_mean_ad")
        ]
    )
    out = _join_null_safe(df, wide, keys)
    zs = {}
    for i, (v, name) in enumerate(values.items()):
        x = F.col(v).cast("double")
        med, mad, mean_ad = (F.col(f"_{c}_{i}") for c in ("_med", "_mad", "_mean_ad"))
        zs[name] = (
            F.when(x.isNull() | F.isnan(x), F.lit(None))
            .when(mad > 0, (x - med) / (F.lit(MAD_SCALE) * mad))
            .when(mean_ad > 0, (x - med) / (F.lit(MEAN_AD_SCALE) * mean_ad))
            .otherwise(F.lit(0.0))
            .cast("double")
        )
    helper = [f"_{c}_{i}" for i in range(len(values)) for c in ("_med", "_mad", "_mean_ad")]
    return out.withColumns(zs).drop(*helper)
