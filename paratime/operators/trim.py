"""Outlier trimming of event gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paratime.operators.quantile import DEFAULT_EXACT_LIMIT, exact_quantile

TRIM_QUANTILE = 0.99


def trim_cutoff(
    gaps: DataFrame, col: str = "elapsed_min", p: float = TRIM_QUANTILE,
    exact_limit: int = DEFAULT_EXACT_LIMIT,
) -> tuple[int, float | None]:
    """``(n, cutoff)`` over all usable gaps, zero and negative included."""
    return exact_quantile(gaps, col, p, exact_limit=exact_limit)


def keep_usable(gaps: DataFrame, cutoff: float | None, col: str = "elapsed_min") -> DataFrame:
    """Rows with ``0 < gap < cutoff``; nothing survives without a cutoff."""
    x = F.col(col)
    if cutoff is None:
        return gaps.where(F.lit(False))
    return gaps.where(x.isNotNull() & ~F.isnan(x) & (x > 0) & (x < F.lit(cutoff)))
