"""Shared pieces of the text jobs: settings, stored tables and vectorised words."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paratime.session import apply_recommended_conf
from paratime.sources.tables import read_table

# Rows and bytes of one Arrow batch: long texts make small batches, so a
# Python worker holds tens of megabytes whatever the texts are like.
ARROW_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 * 1024 * 1024),
}


def text_job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a job ``(spark, root)`` over texts: settings are applied before it plans."""

    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, *args, **kwargs) -> DataFrame:
        apply_recommended_conf(spark)
        for key, value in ARROW_CONF.items():
            spark.conf.set(key, value)
        return fn(spark, root, *args, **kwargs)

    return run


def documents(spark: SparkSession, root: str) -> DataFrame:
    """Id and text of the ``documents`` table."""
    return read_table(spark, root, "documents").select("doc_id", "text")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, also where ``use`` reads it in a lambda.

    A column that a lambda refers to may be computed again for each element.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_SLICE_BYTES = 1 << 18
_KEPT_POWERS = 1 << 19  # enough for a slice of common texts; longer ones get a table of their own


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base to the powers from 0 to n-1 or beyond, modulo 2**64, and their inverses."""
    return _kept_powers() if n <= _KEPT_POWERS else _new_powers(n)


@functools.cache
def _kept_powers() -> tuple[np.ndarray, np.ndarray]:
    return _new_powers(_KEPT_POWERS)


def _new_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a finaliser of the xor-multiply kind)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_words(texts: list[bytes], separators: np.ndarray = _SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of several UTF-8 texts, and where each text's words start.

    Words are runs without separators (a flag for each byte, ASCII white space
    by default; the line feed must be one); A-Z count as a-z. The second
    array has one entry more than there are texts. The hash of a word is its
    polynomial in a fixed base modulo 2**64, taken from running sums over the
    joined bytes, so no Python code runs per word.
    """
    data = _LOWER[np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)]
    blank = separators[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * inverse[starts])
    limits = np.cumsum([1] + [len(t) + 1 for t in texts])
    return words, np.searchsorted(starts, limits)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n words (in order), one per position where a run fits."""
    size = max(0, len(words) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + words[k : k + size]
    return mix(out)


def slices(column: pa.Array) -> Iterator[list[bytes]]:
    """The texts of an Arrow string column as UTF-8, about 256 KB at a time; null is empty."""
    part, size = [], 0
    for value in column.cast(pa.large_binary()).fill_null(b"").to_pylist():
        part.append(value)
        size += len(value)
        if size >= _SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part
