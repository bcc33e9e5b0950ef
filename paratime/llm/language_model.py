"""A bigram language model whose counts live in a log-frequency Bloom filter.

Counts of words and word pairs are rounded down to steps of a geometric scale,
and one whose count reaches step s is entered under all steps up to s. A count is
read back by probing one step after the other until one is missing. The filter
has a fixed greatest size and is broadcast, as are the exact counts of frequent
words. Exact sums over single words need the other words' counts joined. Where
the training texts have more words and pairs than the filter can hold, it has
those from some count up, and the rest is joined with the stored counts too.

Words are known by 64-bit hashes throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paratime.llm.texts import documents, gram_hashes, hash_words, mix, slices, text_job
from paratime.session import stored

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, and before its first word
ADDED = 0.1  # added to every word count
PAIR_WEIGHT = 0.2  # share of a probability that word pairs give, the rest is from single words

SEGMENT_BITS = 14  # leading bits of a gram's hash that name its segment of the filter
BITS_PER_ENTRY = 12
GREATEST_BYTES = 160 << 20
FREQUENT_WORDS = 1 << 19  # at most so many words have their exact counts broadcast
TOKENS_AT_ONCE = 1 << 21
GRAMS_AT_ONCE = 1 << 18


def _steps(single: int, share: int) -> np.ndarray:
    """Counts at which a scale goes up: by one up to ``single``, then by a ``share``-th each."""
    steps = [*range(1, single + 1)]
    while steps[-1] < 1 << 60:
        steps.append(steps[-1] + max(1, steps[-1] // share))
    return np.array(steps)


# By 1 for single words (the frequent ones aren't in the filter) and 2 for pairs.
STEPS = {1: _steps(64, 8), 2: _steps(5, 4)}
# A rounded count stands for the middle of its step.
MIDDLES = {n: np.concatenate([[0.0], np.sqrt(s[:-1] * (s[1:] - 1.0))]) for n, s in STEPS.items()}


def _place(grams: np.ndarray, step: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word of its segment and the four bits there that an entry sets."""
    h = mix(grams + np.uint64(step * 0xA0761D6478BD642F % (1 << 64)))
    bits = np.zeros(len(h), np.uint64)
    for shift in (40, 46, 52, 58):
        bits |= np.uint64(1) << ((h >> np.uint64(shift)) & np.uint64(63))
    return (((h & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64), bits


def _segments(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - SEGMENT_BITS)).astype(np.int64)


@dataclass
class Model:
    """The filter and its lowest count, the exact counts of frequent words, and the number of tokens and of distinct ones.

    A filter from count 1 on is complete. Pairs and words that only the stored
    counts have exactly were seen less than ``stored_below`` times.
    """

    segments: np.ndarray
    lowest: int
    stored_below: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    tokens: int
    distinct: int

    @property
    def complete(self) -> bool:
        return self.lowest == 1

    @property
    def denominator(self) -> float:
        return self.tokens + ADDED * (self.distinct + 1)

    def counts(self, n: int, grams: np.ndarray) -> np.ndarray:
        """Rounded counts of words or pairs, read by probing step after step; 0 for those that the filter doesn't have."""
        steps, left, size = np.zeros(len(grams), np.int64), np.arange(len(grams)), self.segments.shape[1]
        segment, flat = _segments(grams) * size, self.segments.ravel()
        for step in range(_step(n, self.lowest), len(STEPS[n])):
            at, bits = _place(grams[left], step, size)
            left = left[flat[segment[left] + at] & bits == bits]
            if not len(left):
                break
            steps[left] = step
        return MIDDLES[n][steps]

    def exact(self, words: np.ndarray) -> np.ndarray:
        """Counts of frequent words, -1 for all others."""
        if not len(self.frequent):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[at] == words, self.frequent_counts[at], -1)

    def pair_gains(self, tokens: np.ndarray, before: np.ndarray, single: np.ndarray, context: np.ndarray):
        """What word pairs add to log10 probabilities, and which pairs the stored counts must settle.

        ``single`` and ``context`` are counts of each token and the one before
        it, not above 0 where not known. A probability is that of the single
        word times 1 - PAIR_WEIGHT, times 1 + the pair's count times a factor.
        Returns the gains, the pairs' hashes, the factors (without the counts
        not known) and whether a pair is open.
        """
        grams = _pairs(tokens, before)
        seen, known = self.counts(2, grams), (single > 0) & (context > 0)
        factor = PAIR_WEIGHT / (1 - PAIR_WEIGHT) * self.denominator / (
            np.where(context > 0, context, 1) * np.where(single > 0, single + ADDED, 1))
        gains = np.where(known, np.log10(1 + factor * np.minimum(seen, np.minimum(single, context))), 0)
        # What a complete filter misses was never seen.
        return gains, grams, factor, ~((seen > 0) & known) & (not self.complete)


def _step(n: int, count: int) -> int:
    """The step that a count of words or pairs reaches."""
    return int(np.searchsorted(STEPS[n], count, side="right"))


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of several texts, each with its end; the token before each; each text's number of tokens."""
    words, limits = hash_words(texts)
    tokens = np.insert(words, limits[1:], END)
    return tokens, np.concatenate([[END], tokens[:-1]]), np.diff(limits) + 1


def _pairs(tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def count_grams(docs: DataFrame, text: str = "text") -> DataFrame:
    """Counts of all words (``n`` = 1) and of all word pairs (``n`` = 2), those of a filter segment together."""
    schema = pa.schema({"n": pa.int32(), "gram": pa.int64(), "seen": pa.int64()})

    def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for n, grams in enumerate(map(np.concatenate, zip(*parts)), 1):
            found, seen = np.unique(grams, return_counts=True)
            yield pa.record_batch([np.full(len(found), n, np.int32), found.view(np.int64), seen], schema=schema)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for part in slices(batch.column(0)):
                tokens, before, _ = _tokens(part)
                parts.append((tokens, _pairs(tokens, before)))
                size += len(tokens)
                if size >= TOKENS_AT_ONCE:
                    yield from summed(parts)
                    parts, size = [], 0
        if parts:
            yield from summed(parts)

    found = docs.select(text).mapInArrow(count, "n int, gram bigint, seen bigint")
    return (found.withColumn("segment", F.shiftrightunsigned("gram", 64 - SEGMENT_BITS).cast("int")).repartition("segment")
            .groupBy("segment", "n", "gram").agg(F.sum("seen").alias("seen")).drop("segment"))


def fit(grams: DataFrame) -> Model:
    """Build the model from stored gram counts."""
    # Counts below 16 are told apart, greater ones by their power of two.
    level = F.when(F.col("seen") < 16, F.col("seen")).otherwise(F.expr("shiftleft(1L, length(bin(seen)) - 1)"))
    sizes = grams.groupBy("n", level.alias("level")).agg(F.count("*").alias("grams"), F.sum("seen").alias("seen")).collect()
    words = [r for r in sizes if r["n"] == 1]
    levels = sorted({1, *(r["level"] for r in sizes)})
    levels.append(2 * levels[-1])
    often = next(x for x in levels if sum(r["grams"] for r in words if r["level"] >= x) <= FREQUENT_WORDS)

    def entries(lowest: int) -> int:
        """Most entries that pairs and infrequent words seen ``lowest`` times or more can need."""
        return sum(r["grams"] * (_step(r["n"], r["level"] if r["level"] < 16 else 2 * r["level"] - 1) - _step(r["n"], lowest) + 1)
                   for r in sizes if r["level"] >= lowest and (r["n"] == 2 or r["level"] < often))

    lowest = next(x for x in levels if entries(x) <= GREATEST_BYTES * 8 // BITS_PER_ENTRY)
    size = 16 + math.ceil(entries(lowest) * BITS_PER_ENTRY / 64 / (1 << SEGMENT_BITS))

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[int, int] = {}  # segments that the task has met, and their rows in ``bits``
        bits, waiting = np.zeros((0, size), np.uint64), []

        def enter() -> None:
            nonlocal bits
            rows = pa.Table.from_batches(waiting)
            n, names, seen = (rows[c].to_numpy() for c in ("n", "gram", "seen"))
            names = names.view(np.uint64)
            met, place = np.unique(_segments(names), return_inverse=True)
            for segment in met.tolist():
                own.setdefault(segment, len(own))
            bits = np.concatenate([bits, np.zeros((len(own) - len(bits), size), np.uint64)])
            start = np.array([own[x] for x in met.tolist()])[place] * size
            for kind in STEPS:
                reached = np.where(n == kind, np.searchsorted(STEPS[kind], seen, side="right"), 0)
                for step in range(_step(kind, lowest), int(reached.max(initial=0)) + 1):
                    these = reached >= step
                    at, set_bits = _place(names[these], step, size)
                    np.bitwise_or.at(bits.reshape(-1), start[these] + at, set_bits)
            waiting.clear()

        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= GRAMS_AT_ONCE:
                enter()
        if waiting:
            enter()
        for segment, row in own.items():
            yield pa.record_batch([pa.array([segment]), pa.array([bits[row].tobytes()])], ["segment", "bits"])

    segments = np.zeros((1 << SEGMENT_BITS, size), np.uint64)
    kept = grams.where((F.col("seen") >= lowest) & ((F.col("n") == 2) | (F.col("seen") < often)))
    for row in kept.select("n", "gram", "seen").mapInArrow(fill, "segment bigint, bits binary").toLocalIterator():
        segments[row["segment"]] |= np.frombuffer(row["bits"], np.uint64)

    frequent = grams.where((F.col("n") == 1) & (F.col("seen") >= often)).select("gram", "seen").toArrow()
    names = frequent["gram"].to_numpy().view(np.uint64)
    order = np.argsort(names)
    return Model(segments, lowest, max(lowest, often), names[order], frequent["seen"].to_numpy()[order],
                 sum(r["seen"] for r in words), sum(r["grams"] for r in words))


# Open pairs have the places of their words in ``rare``, or -1 for words whose count is in the factor.
OPEN = pa.struct({"gram": pa.int64(), "factor": pa.float32(), "context": pa.int32(), "single": pa.int32()})
SCORES = ("struct<n_tokens:bigint,n_known:bigint,base_score:double,gain:double,rare:array<bigint>,"
          "open:array<struct<gram:bigint,factor:float,context:int,single:int>>>")


def _open_pairs(scored: DataFrame, rare: DataFrame, counts: DataFrame) -> DataFrame:
    """What the pairs that an incomplete filter leaves open add to each row's score."""
    count_at = lambda place, added: F.when(place < 0, 1.0).otherwise(F.get("counts", place) + added)
    return (
        scored.where(F.size("found.open") > 0).select("row", "found.open").join(rare.select("row", "counts"), "row", "left")
        .select("row", F.explode(F.transform("open", lambda x: F.struct(
            x["gram"].alias("gram"),
            (x["factor"] / F.nullif(count_at(x["context"], 0.0), F.lit(0.0)) / count_at(x["single"], ADDED)).cast("float").alias("factor")))).alias("pair"))
        .select("row", "pair.*").where("factor IS NOT NULL")
        .join(counts.where("n = 2").select("gram", "seen"), "gram")
        .groupBy("row").agg(F.sum(F.log10(1 + F.col("factor") * F.col("seen"))).alias("more"))
    )


def score_texts(docs: DataFrame, grams: DataFrame, text: str = "text", to: str = "lm") -> DataFrame:
    """Add a struct of scores, given the gram counts of the training texts.

    It holds ``n_tokens`` (words and the end), ``n_known`` (those in training
    texts), ``base_score`` (log10 probability by exact single-word counts) and
    ``score`` (the model's log10 probability). A null or empty text has one
    token, its end. Only words and pairs that the model doesn't hold are joined
    with the counts, so no join key is hot.
    """
    spark = docs.sparkSession
    model = fit(grams)
    shared, denominator = spark.sparkContext.broadcast(model), model.denominator

    @F.arrow_udf(SCORES)
    def score(texts: pa.Array) -> pa.Array:
        columns: list[list[np.ndarray]] = [[] for _ in range(7)]
        opened = [pa.array([], OPEN)]
        for part in slices(texts):
            tokens, before, sizes = _tokens(part)
            owner, ends = np.repeat(np.arange(len(part)), sizes), np.cumsum(sizes)
            exact = shared.value.exact(tokens)
            known = exact > 0
            base = np.where(known, np.log10((np.maximum(exact, 0) + ADDED) / denominator), 0)
            by_text = lambda values: np.bincount(owner, values, len(part))
            # The first word follows an end; the text's own end stands for it.
            previous = np.arange(len(tokens)) - 1
            previous[ends - sizes] = ends - 1
            counts = exact.astype(float)
            if shared.value.complete:
                counts[~known] = shared.value.counts(1, tokens[~known])
            gains, grams, factor, is_open = shared.value.pair_gains(tokens, before, counts, counts[previous])
            rare = by_text(~known).astype(np.int64)
            place = np.where(known, -1, np.cumsum(~known) - 1 - (np.cumsum(rare) - rare)[owner]).astype(np.int32)
            opened.append(pa.StructArray.from_arrays(
                [pa.array(grams[is_open].view(np.int64)), pa.array(factor[is_open].astype(np.float32)),
                 pa.array(place[previous][is_open]), pa.array(place[is_open])], fields=list(OPEN)))
            found = (sizes, by_text(known).astype(np.int64), by_text(base), by_text(gains), rare,
                     tokens[~known].view(np.int64), by_text(is_open).astype(np.int64))
            for column, values in zip(columns, found):
                column.append(values)
        n, known, base, gain, rare, names, n_open = (np.concatenate(c) if c else np.zeros(0, np.int64) for c in columns)
        lists = lambda lengths, values: pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.array(gain, pa.float64()),
             lists(rare, pa.array(names)), lists(n_open, pa.concat_arrays(opened))],
            ["n_tokens", "n_known", "base_score", "gain", "rare", "open"])

    # Rows are numbered and stored, so that the numbers stay when tasks are repeated.
    others = [c for c in docs.columns if c not in (text, to)]
    scored = stored(docs.select(F.struct(F.lit(0), *others).alias("doc"), score(text).alias("found"))
                    .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    counts = grams.where(F.col("seen") < model.stored_below)
    seen = F.coalesce("seen", F.lit(0))
    words = scored.select("row", F.posexplode("found.rare").alias("at", "gram")).join(counts.where("n = 1").select("gram", "seen"), "gram", "left")
    sums = [F.count("seen").alias("known"), F.sum(F.log10((seen + ADDED) / denominator)).alias("base")]
    if model.complete:
        more = words.groupBy("row").agg(*sums).withColumn("more", F.lit(0.0))
    else:
        rare = stored(words.groupBy("row").agg(*sums, F.array_sort(F.collect_list(F.struct("at", seen.alias("seen")))).getField("seen").alias("counts")), "rare-words")
        more = rare.drop("counts").join(_open_pairs(scored, rare, counts), "row", "full")
    found, none = F.col("found"), F.lit(0)
    base = found["base_score"] + F.coalesce("base", none)
    gain = found["gain"] + F.coalesce("more", none) + found["n_tokens"] * math.log10(1 - PAIR_WEIGHT)
    return scored.join(more, "row", "left").select(*[F.col("doc")[c].alias(c) for c in others], F.struct(
        found["n_tokens"].alias("n_tokens"), (found["n_known"] + F.coalesce("known", none)).alias("n_known"),
        base.alias("base_score"), (base + gain).alias("score"), F.lit(model.tokens).cast("long").alias("train_tokens")).alias(to))


@text_job
def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its log10 probability, by words alone and by the model, learned from nine tenths of the ids."""
    docs = documents(spark, root).withColumn(
        "held_out", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)) == 0)
    grams = stored(count_grams(docs.where(~F.col("held_out"))), "gram-counts")
    return score_texts(docs, grams).select(
        "doc_id", "held_out", "lm.n_tokens", "lm.n_known", "lm.train_tokens", "lm.base_score", "lm.score")
