"""Text quality by nearest-neighbour voting over latent-semantic vectors.

Terms are hashed words and hashed runs of three character classes, so that both
what a text says and how it is written count. Labelled texts and a truncated
singular value decomposition of their weighted terms give the latent vectors.
Every text is compared with every labelled one, and the labels of its nearest
neighbours are averaged by their cosine similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paratime.llm.texts import documents, hash_words, slices, text_job
from paratime.sources.tables import read_table

# Fitting reads about this many labelled rows, chosen by a hash of their text.
LABELLED_ROWS = 4000
TERMS = 1024  # hash buckets for words, and as many for character runs
DIMENSIONS = 64
NEIGHBOURS = 25
GOOD_FROM = 0.3

# Character classes: digits, capitals, small letters (with all non-ASCII), and
# every other byte as itself.
_CLASS = np.arange(256, dtype=np.uint32)
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123], _CLASS[128:] = 48, 65, 97, 97


def term_counts(texts: list[bytes]) -> np.ndarray:
    """Counts of hashed words, character runs and directly repeated words, one row per text."""
    n = len(texts)
    words, limits = hash_words(texts)
    owner = np.repeat(np.arange(n), np.diff(limits))
    by_word = np.bincount(owner * TERMS + (words % np.uint64(TERMS)).astype(np.int64), minlength=n * TERMS)
    again = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
    chars = _CLASS[np.frombuffer(b"\n".join([*texts, b"", b"", b""]), np.uint8)]
    runs = (chars[:-2] * np.uint32(65599) + chars[1:-1]) * np.uint32(65599) + chars[2:]
    runs = (runs * np.uint32(2654435761)) >> np.uint32(22)  # the top ten bits
    owner = np.repeat(np.arange(n), [len(t) + 1 for t in texts])
    by_run = np.bincount(owner * TERMS + runs[: len(owner)], minlength=n * TERMS)
    return np.hstack([by_word.reshape(n, TERMS), by_run.reshape(n, TERMS), again[:, None]]).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class NeighbourVote:
    """Term weights, the projection to latent vectors, and the labelled vectors."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled texts."""
        near = _unit(_unit(np.log1p(term_counts(texts)) * self.weights) @ self.projection) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        nearest = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, nearest, axis=1), 1e-6)
        return np.clip((weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def fit(labelled: DataFrame, text: str = "text", label: str = "quality") -> NeighbourVote | None:
    """Learn from a bounded sample of the rows with label 0 or 1; None if there are none."""
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(text).alias("body"), F.col(label).alias("label"))
    total = rows.count()
    if not total:
        return None
    slots = 1 << 20
    take = F.pmod(F.xxhash64("body"), F.lit(slots)) < int(np.ceil(min(1.0, LABELLED_ROWS / total) * slots))

    @F.arrow_udf("array<float>")
    def counts(texts: pa.Array) -> pa.Array:
        found = np.vstack([term_counts(part) for part in slices(texts)])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()),
                                        pa.array(found.ravel()))

    # Twice the expected size bounds the sample when many texts are equal.
    sample = rows.where(take).limit(2 * LABELLED_ROWS).select("label", counts("body").alias("counts")).toArrow()
    if not sample.num_rows:
        return None
    found = np.log1p(sample["counts"].combine_chunks().values.to_numpy().reshape(sample.num_rows, -1))
    weights = np.log((1 + len(found)) / (1 + (found > 0).sum(axis=0))).astype(np.float32) + 0.1
    found = _unit(found * weights)
    _, axes = np.linalg.eigh(found.T @ found)
    projection = np.ascontiguousarray(axes[:, ::-1][:, :DIMENSIONS], np.float32)
    return NeighbourVote(weights, projection, _unit(found @ projection), sample["label"].to_numpy().astype(np.float32))


def score_quality(docs: DataFrame, model: NeighbourVote | None, text: str = "text", to: str = "score") -> DataFrame:
    """Add a score from 0 to 1, higher where label 1 is likelier.

    Null and empty texts are scored like any other, by their (empty) terms.
    Without a model every score is 0.5.
    """
    if model is None:
        return docs.withColumn(to, F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.score(part) for part in slices(texts))]))

    return docs.withColumn(to, score(text))


@text_job
def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its quality score, learned from the labels of four fifths of the ids."""
    docs = documents(spark, root).withColumn(
        "held_out", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0)
    labels = read_table(spark, root, "labels").select("doc_id", "quality")
    model = fit(docs.where(~F.col("held_out")).join(labels, "doc_id"))
    return score_quality(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
