"""Ranked search of all texts for many items at once, by a dual-tree search.

Texts and items are vectors over the items' terms: a text has the saturated
frequency of each term, an item the weight of each as often as it has it, and
the score is their product. Both are put into trees whose nodes hold the
greatest value of each coordinate below them. The product of two nodes bounds
the score of every item in one with every text in the other, so pairs of nodes
that can't reach the weakest score the items' results still need are left out
as a whole. At the leaves the same product is the exact score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from paratime.llm.texts import documents, hash_words, slices, text_job
from paratime.session import stored
from paratime.sources.tables import read_table

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
FAN = 16  # children of a node
LEVELS = 3
ITEM_WORDS = 1 << 16  # items are searched for in blocks of about so many words, each broadcast
TREE_CELLS = 1 << 22  # a tree of texts has at most so many coordinates at its leaves
SAMPLED_ONE_IN = 64  # texts that are searched first, to know which scores all others must reach


def _sums(owners: np.ndarray, terms: np.ndarray, distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, term and number of occurrences of each term of an owner, in order."""
    cells, counts = np.unique(owners * distinct + terms, return_counts=True)
    return cells // distinct, cells % distinct, counts


def _maxima(values: np.ndarray) -> np.ndarray:
    """The greatest values of each FAN rows."""
    return np.maximum.reduceat(values, np.arange(0, len(values), FAN), axis=0)


@dataclass
class Node:
    """Part of the items: its terms with their greatest weights, the nodes below, and which items it covers."""

    terms: np.ndarray
    weights: np.ndarray
    below: list[Node]
    items: np.ndarray


def item_tree(items: list[tuple[np.ndarray, np.ndarray]]) -> list[Node]:
    """The top nodes over items given as terms (common ones first) and weights."""
    order = sorted(range(len(items)), key=lambda i: tuple(items[i][0][:1]))  # those with the same common term are neighbours
    level = [Node(*items[i], [], np.array([i])) for i in order]
    for _ in range(LEVELS - 1):
        above = []
        for k in range(0, len(level), FAN):
            below = level[k : k + FAN]
            terms, places = np.unique(np.concatenate([n.terms for n in below]), return_inverse=True)
            weights = np.zeros(len(terms), np.int64)
            np.maximum.at(weights, places, np.concatenate([n.weights for n in below]))
            above.append(Node(terms, weights, below, np.concatenate([n.items for n in below])))
        level = above
    return level


class Results:
    """The best ``top`` texts found for each item, and the score that further ones must reach."""

    def __init__(self, floors: np.ndarray, top: int):
        self.floors, self.top, self.best = floors.copy(), top, {}

    def offer(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        if item in self.best:
            ids, scores = (np.concatenate(x) for x in zip(self.best[item], (ids, scores)))
        order = np.argsort(ids, kind="stable")
        order = order[np.argsort(-scores[order], kind="stable")][: self.top]
        self.best[item] = ids[order], scores[order]
        if len(order) == self.top:
            self.floors[item] = max(self.floors[item], scores[order[-1]])

    def search(self, nodes: list[Node], ids: np.ndarray, texts: np.ndarray) -> None:
        """Search a matrix of texts, one row each."""
        levels = [texts]
        for _ in range(LEVELS - 1):
            levels.insert(0, _maxima(levels[0]))
        for node in nodes:
            self._descend(node, levels, 0, np.arange(len(levels[0])), ids)

    def _descend(self, node: Node, levels: list[np.ndarray], level: int, rows: np.ndarray, ids: np.ndarray) -> None:
        most = levels[level][np.ix_(rows, node.terms)].astype(np.int64) @ node.weights
        reached = most >= max(1, self.floors[node.items].min())
        rows = rows[reached]
        if level == LEVELS - 1:
            if len(rows):
                self.offer(int(node.items[0]), ids[rows], most[reached])
        elif len(rows):
            children = (rows[:, None] * FAN + np.arange(FAN)).ravel()
            for below in node.below:
                self._descend(below, levels, level + 1, children[children < len(levels[level + 1])], ids)


def _vectors(docs: DataFrame, key: str, text: str, vocabulary: np.ndarray) -> DataFrame:
    """By text: its number of terms, and which terms of the vocabulary it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<n:bigint,terms:array<int>,counts:array<int>>")
    def count(texts: pa.Array) -> pa.Array:
        known, rows = shared.value, []
        for part in slices(texts):
            words, limits = hash_words(part, SEPARATORS)
            sizes = np.diff(limits)
            at = np.minimum(np.searchsorted(known, words), len(known) - 1)
            hit = known[at] == words
            owners, terms, counts = _sums(np.repeat(np.arange(len(part)), sizes)[hit], at[hit], len(known))
            ends = np.searchsorted(owners, np.arange(1, len(part)))
            rows += zip(sizes, np.split(terms.astype(np.int32), ends), np.split(counts.astype(np.int32), ends))
        n, terms, counts = zip(*rows) if rows else ((), (), ())
        ints = pa.list_(pa.int32())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(terms, ints), pa.array(counts, ints)], ["n", "terms", "counts"])

    found = docs.select(F.col(key).alias("id"), count(text).alias("v")).select("id", "v.*").where("n > 0")
    return stored(found, "term-vectors")


def _found(vectors: DataFrame, numbers: np.ndarray, nodes: list[Node], ranks: np.ndarray, floors: np.ndarray,
           totals: tuple[int, int], top: int) -> DataFrame:
    """The best texts of each task for each item, as ``item`` (its number), ``id`` and ``score``."""
    shared = vectors.sparkSession.sparkContext.broadcast((numbers, nodes, ranks, floors))
    texts_all, terms_all = totals
    rows_at_once = max(FAN, TREE_CELLS // max(1, len(ranks)))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, nodes, ranks, floors = shared.value
        results, kind = Results(floors, top), None
        for batch in batches:
            kind = batch.column(0).type
            for start in range(0, batch.num_rows, rows_at_once):
                ids, n, terms, counts = (c.to_numpy(zero_copy_only=False) if k < 2 else c for k, c in enumerate(batch.slice(start, rows_at_once)))
                owners = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy(zero_copy_only=False))
                places, tf = ranks[terms.flatten().to_numpy(zero_copy_only=False)], counts.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                length = 75 + 25 * n * texts_all // terms_all
                values = np.zeros((len(ids), len(ranks)), np.int32)
                values[owners, places] = 1_000_000_000 * tf // (1000 * tf + 12 * length[owners])
                # Texts with the same commonest term, mostly of one language, are neighbours.
                order = np.argsort((values > 0).argmax(axis=1), kind="stable")
                results.search(nodes, ids[order], values[order])
        for item, (ids, scores) in results.best.items():
            yield pa.record_batch([pa.array(np.full(len(ids), numbers[item])), pa.array(ids, kind), pa.array(scores)], ["item", "id", "score"])

    return vectors.mapInArrow(search, f"item bigint, id {vectors.schema['id'].dataType.simpleString()}, score bigint")


def _best(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(docs: DataFrame, key: str, text: str, items: list[tuple[int, bytes]], top: int) -> DataFrame:
    words, limits = hash_words([body for _, body in items], SEPARATORS)
    vocabulary = np.unique(words)
    vectors = _vectors(docs, key, text, vocabulary)
    n_texts, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    texts_with = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        texts_with[row["term"]] = row["count"]
    ranks = np.empty(len(vocabulary), np.int64)
    ranks[np.argsort(-texts_with, kind="stable")] = np.arange(len(vocabulary))  # common terms first
    weights = np.floor(1000 * np.log((2 * n_texts + 2) / (2 * texts_with + 1))).astype(np.int64)
    owners, terms, counts = _sums(np.repeat(np.arange(len(items)), np.diff(limits)), ranks[np.searchsorted(vocabulary, words)], len(vocabulary))
    ends = np.searchsorted(owners, np.arange(1, len(items)))
    each = list(zip(np.split(terms, ends), np.split(weights[np.argsort(ranks)][terms] * counts, ends)))
    numbers, nodes, floors = np.array([number for number, _ in items]), item_tree(each), np.zeros(len(items), np.int64)
    search = lambda rows: _best(_found(rows.where("id IS NOT NULL"), numbers, nodes, ranks, floors, (n_texts, n_terms), top), top)
    for row in search(vectors.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLED_ONE_IN)) == 0)).where(F.col("rank") == top).collect():
        floors[numbers == row["item"]] = row["score"]
    return stored(search(vectors), "ranked-texts")


def ranked_texts(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                 item_key: str = "item_id", item_text: str = "text", top: int = 20) -> DataFrame:
    """The ``top`` texts with the highest scores above 0 for each item.

    Returns the item's key, ``rank`` (from 1), the text's key and ``score``;
    equal scores are ranked by key. A term's weight falls with the number of
    texts that have it, and its frequency in a text counts less the higher it is
    and the longer the text. Only A-Z are lower-cased. Null and empty texts and
    items have no terms and no results. Repeated items have results each,
    repeated texts are ranked each, and texts without a key count but are not
    returned.
    """
    numbered = stored(items.select(F.col(item_key).alias("item_key"), F.col(item_text).cast("binary").alias("body"))
                      .withColumn("item", F.monotonically_increasing_id()), "items")
    found = docs.sparkSession.createDataFrame([], StructType([
        StructField("item", LongType()), StructField("id", docs.schema[key].dataType), StructField("score", LongType()), StructField("rank", IntegerType())]))
    block, size = [], 0
    for row in numbered.toLocalIterator():
        block.append((row["item"], bytes(row["body"] or b"")))
        size += len(hash_words([block[-1][1]], SEPARATORS)[0])
        if size >= ITEM_WORDS:
            found = found.unionByName(_search_block(docs, key, text, block, top))
            block, size = [], 0
    if size:
        found = found.unionByName(_search_block(docs, key, text, block, top))
    return found.join(numbered, "item").select(F.col("item_key").alias(item_key), "rank", F.col("id").alias(key), "score")


@text_job
def benchmark_searches(spark: SparkSession, root: str) -> DataFrame:
    """For each benchmark item the 20 documents that match its terms best."""
    return ranked_texts(documents(spark, root), read_table(spark, root, "benchmark"))
