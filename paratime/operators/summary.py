"""Two-level duration statistics.

First the minutes of each unit (an interview) in each group (a section) are
totalled; then each group is summarised over its units. The first level is a
partially aggregated sum keyed by unit and group, so a very long interview
adds no skew; the second level runs over one row per unit and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paratime.operators.gaps import MICROS_PER_MINUTE
from paratime.operators.quantile import DEFAULT_EXACT_LIMIT, grouped_quantile
from paratime.session import stored


def minutes_sum(df: DataFrame) -> Column:
    """Total minutes, summed in exact microseconds when the input has them."""
    if "elapsed_us" in df.columns:
        return F.coalesce(F.sum("elapsed_us"), F.lit(0)) / F.lit(float(MICROS_PER_MINUTE))
    return F.coalesce(F.sum("elapsed_min"), F.lit(0.0))


def unit_totals(
    events: DataFrame, keys: list[str], extra: dict[str, Column] | None = None
) -> DataFrame:
    """``minutes`` and ``events`` per key; ``extra`` adds more aggregates."""
    aggs = [minutes_sum(events).alias("minutes"), F.count(F.lit(1)).alias("events")]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    return events.groupBy(*keys).agg(*aggs)


def agg_with_median(
    df: DataFrame,
    keys: list[str],
    value: str,
    aggs: dict[str, Column],
    median_name: str = "med",
    exact_limit: int = DEFAULT_EXACT_LIMIT,
    store_input: bool = True,
) -> DataFrame:
    """``groupBy(keys).agg(...)`` plus the exact median of ``value`` per group.

    ``df`` is stored (unless ``store_input`` is false, for inputs that are
    cheap to recompute, such as rows of a stored table) and
    its largest group measured. When that group holds at
    most ``exact_limit`` rows, one aggregation with Spark's exact ``median``
    does everything (its buffer is bounded by the measured size); beyond it,
    medians come from the bounded-memory grouped search and are joined back.
    Columns come out as ``keys``, then ``aggs`` in order, then the median.
    """
    if store_input:
        df = stored(df, "grouped-values")
    largest = df.groupBy(*keys).count().agg(F.max("count")).first()[0]
    named = [expr.alias(name) for name, expr in aggs.items()]
    if largest is None or largest <= exact_limit:
        return df.groupBy(*keys).agg(*named, F.median(value).alias(median_name))
    rest = df.groupBy(*keys).agg(*named) if named else df.select(*keys).distinct()
    medians = grouped_quantile(df, keys, value, 0.5, exact_limit=exact_limit).select(
        F.struct(*keys).alias("_g"), F.col("q").alias(median_name)
    )
    joined = rest.withColumn("_g", F.struct(*keys)).join(medians, "_g", "left")
    return joined.select(*keys, *aggs.keys(), median_name)


def group_stats(
    totals: DataFrame,
    keys: list[str],
    value: str = "minutes",
    stats: tuple[str, ...] = ("med", "sd", "min", "max", "n_obs"),
    approx_median_accuracy: int | None = None,
    exact_limit: int = DEFAULT_EXACT_LIMIT,
) -> DataFrame:
    """Exact median, sample deviation, min, max and unit count per group.

    Medians are exact with bounded task memory (:func:`agg_with_median`).
    With ``approx_median_accuracy`` the median comes from a sketch
    (``percentile_approx``; rank error at most n / accuracy) instead.
    """
    x = F.col(value)
    exprs = {
        "sd": F.stddev_samp(x),
        "min": F.min(x),
        "max": F.max(x),
        "n_obs": F.count(F.lit(1)),
        "mean": F.avg(x),
    }
    if "med" not in stats or approx_median_accuracy is not None:
        if "med" in stats:
            exprs["med"] = F.percentile_approx(x, 0.5, approx_median_accuracy).cast("double")
        return totals.groupBy(*keys).agg(*[exprs[s].alias(s) for s in stats])
    others = {s: exprs[s] for s in stats if s != "med"}
    out = agg_with_median(totals, keys, value, others, exact_limit=exact_limit)
    return out.select(*keys, *stats)
