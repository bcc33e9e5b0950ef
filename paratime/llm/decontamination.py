"""Benchmark passages in training texts, found by greedy string tiling.

Texts that share a short run of words with a benchmark item are tiled with it:
the longest common run of words is marked in both, then the longest among what
is left, and so on. Runs are compared by Karp-Rabin hashes of word windows. The
share of the item that gets covered tells a leak, in whatever order its parts
appear in the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paratime.llm.texts import documents, gram_hashes, hash_words, slices, text_job
from paratime.sources.tables import read_table

SEED_WORDS = 4  # shortest run that counts as a match
COVERED_FROM = 0.5
# Benchmark text is searched for in blocks of about this size, each broadcast.
BLOCK_BYTES = 16 << 20


@dataclass
class Items:
    """A block of benchmark items: their words, and which items hold each seed hash."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple]) -> Items:
        words, limits = hash_words([text for _, text in rows])
        parts = [words[a:b] for a, b in zip(limits, limits[1:])]
        grams = [np.unique(gram_hashes(w, min(SEED_WORDS, len(w)))) if len(w) else w for w in parts]
        seeds, holders = np.concatenate(grams), np.repeat(np.arange(len(rows)), [len(g) for g in grams])
        order = np.argsort(seeds, kind="stable")
        return cls([i for i, _ in rows], parts, seeds[order], holders[order])

    def candidates(self, words: np.ndarray, limits: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of text and item that share a seed, for texts whose words start at ``limits``."""
        pairs = set()
        for n in sorted({min(SEED_WORDS, len(w)) for w in self.words if len(w)}):
            grams = gram_hashes(words, n)
            first = np.searchsorted(self.seeds, grams)
            hits = np.flatnonzero(self.seeds[np.minimum(first, len(self.seeds) - 1)] == grams)
            texts = np.searchsorted(limits, hits, side="right") - 1
            hits, texts = (x[hits + n <= limits[texts + 1]] for x in (hits, texts))
            last = np.searchsorted(self.seeds, grams[hits], side="right")
            pairs |= {(t, int(i)) for t, a, b in set(zip(texts.tolist(), first[hits].tolist(), last.tolist()))
                      for i in self.holders[a:b]}
        return pairs


def _windows(words: np.ndarray, free: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs of n words in which no word is marked."""
    sums = np.concatenate([[0], np.cumsum(free)])
    starts = np.flatnonzero(sums[n:] - sums[:-n] == n)
    return starts, gram_hashes(words, n)[starts]


def coverage(item: np.ndarray, text: np.ndarray) -> float:
    """Share of an item's words that tiles of at least SEED_WORDS words cover.

    An item with fewer words is covered if the text has it whole.
    """
    free = [np.ones(len(item), bool), np.ones(len(text), bool)]
    shortest = min(SEED_WORDS, len(item))
    longest = min(len(item), len(text))
    while True:
        low, high, tile = shortest, longest, None
        while low <= high:  # any common run holds shorter ones, so the longest is found by halving
            n = (low + high) // 2
            (a, x), (b, y) = _windows(item, free[0], n), _windows(text, free[1], n)
            common, i, j = np.intersect1d(x, y, return_indices=True)
            if len(common):
                first = a[i].argmin()
                tile, low = (n, a[i][first], b[j][first]), n + 1
            else:
                high = n - 1
        if tile is None:
            return 1 - free[0].mean() if len(item) else 0.0
        longest, i, j = tile
        free[0][i : i + longest] = False
        free[1][j : j + longest] = False


def _blocks(benchmark: DataFrame, key: str, text: str) -> Iterator[list[tuple]]:
    """Benchmark rows with words, in lists of bounded size."""
    rows = benchmark.where(F.col(text).isNotNull() & F.col(key).isNotNull()).select(key, F.col(text).cast("binary"))
    part, size = [], 0
    for item, body in rows.toLocalIterator():
        part.append((item, bytes(body)))
        size += len(body)
        if size >= BLOCK_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


LEAKS = "array<struct<item:string,coverage:double>>"
_ARROW_LEAKS = pa.list_(pa.struct({"item": pa.string(), "coverage": pa.float64()}))


def _finder(shared):
    @F.arrow_udf(LEAKS)
    def leaks(texts: pa.Array) -> pa.Array:
        out, items = [], shared.value
        for part in slices(texts):
            words, limits = hash_words(part)
            own: list[list[dict]] = [[] for _ in part]
            for t, i in sorted(items.candidates(words, limits)):
                share = coverage(items.words[i], words[limits[t] : limits[t + 1]])
                if share >= COVERED_FROM:
                    own[t].append({"item": str(items.ids[i]), "coverage": float(share)})
            out += own
        return pa.array(out, _ARROW_LEAKS)

    return leaks


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "item_id",
               to: str = "leaks") -> DataFrame:
    """Add an array of the benchmark items each text covers to COVERED_FROM or more.

    Each entry has the item's key (as a string) and its coverage. Null and empty texts, and
    an empty benchmark, give empty arrays. Case and white space don't matter.
    """
    found = [F.array().cast(LEAKS)]
    for rows in _blocks(benchmark, key, text):
        found.append(_finder(docs.sparkSession.sparkContext.broadcast(Items.of(rows)))(text))
    return docs.withColumn(to, F.concat(*found))


@text_job
def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each document that holds most of a benchmark item, with the item and how much of it."""
    found = find_leaks(documents(spark, root), read_table(spark, root, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").cast("long").alias("item_id"), "leak.coverage")
