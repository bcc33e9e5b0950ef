"""Language identification by cross-parsing against labelled text.

A suffix automaton of a language's labelled text accepts exactly the strings
that occur in it. A text is parsed into the longest phrases each automaton
accepts; the language whose text needs the fewest phrases, in bits per
character, wins. Many texts are parsed side by side: each automaton is a table
from state and character to the next state, and one step moves all texts on.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paratime.llm.texts import text_job
from paratime.sources.tables import read_table

# Fitting reads at most this many labelled rows of each language, and at most
# this many characters of them.
ROWS_PER_LANGUAGE = 64
CHARS_PER_LANGUAGE = 40_000
# Texts are parsed in blocks of this many characters; no phrase crosses a block end.
BLOCK = 1024
BLOCKS_AT_ONCE = 2048
# A worker parses about so many characters at a time.
CHARS_AT_ONCE = 1 << 19
UNDETERMINED = "und"


def normalise(text: str) -> str:
    """Lower-case letters, with each run of anything else as one space."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Edges of the smallest automaton that accepts the substrings of ``text`` (state 0 starts)."""
    edges: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for char in text:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        node = last
        while node >= 0 and char not in edges[node]:
            edges[node][char] = new
            node = link[node]
        if node >= 0:
            target = edges[node][char]
            if length[target] != length[node] + 1:
                copy = len(edges)
                edges.append(dict(edges[target]))
                length.append(length[node] + 1)
                link.append(link[target])
                link[target] = copy
                while node >= 0 and edges[node].get(char) == target:
                    edges[node][char] = copy
                    node = link[node]
                target = copy
            link[new] = target
        last = new
    return edges


class Parser:
    """Parses texts into the phrases of one or more labelled texts, many texts at a time."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.alphabet = sorted(set("".join(samples.values())) | {" "})
        self.tables = [self._table(suffix_automaton(samples[x])) for x in self.languages]
        self.bits = np.log2([max(2, len(samples[x])) for x in self.languages])

    def _table(self, edges: list[dict[str, int]]) -> np.ndarray:
        """Next state times two, plus one where a new phrase begins; code 0 is any unknown character."""
        width = len(self.alphabet) + 1
        codes = {c: i + 1 for i, c in enumerate(self.alphabet)}
        begin = np.ones(width, np.int32)
        for c, target in edges[0].items():
            begin[codes[c]] = 2 * target + 1
        table = np.tile(begin, (len(edges), 1))
        for state, out in enumerate(edges):
            for c, target in out.items():
                table[state, codes[c]] = 2 * target + (state == 0)
        return table

    @functools.cached_property
    def codes(self) -> np.ndarray:
        """Code of each code point: letters by their lower case, anything else as a space."""
        out = np.full(0x110000, self.alphabet.index(" ") + 1, np.uint8 if len(self.alphabet) < 255 else np.uint16)
        for i in range(0x110000):
            if (c := chr(i)).isalpha():
                low = c.lower()
                out[i] = 0 if low not in self._letters else self._letters[low]
        return out

    @functools.cached_property
    def _letters(self) -> dict[str, int]:
        return {c: i + 1 for i, c in enumerate(self.alphabet) if c != " "}

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Characters of each text as parsed, and phrases by language (rows) and text."""
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes, owner = self.codes[points], np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
        space = self.alphabet.index(" ") + 1
        keep = np.ones(len(codes), bool)  # a run of spaces counts once
        keep[1:] = (codes[1:] != space) | (codes[:-1] != space) | (owner[1:] != owner[:-1])
        codes, owner = codes[keep], owner[keep]
        sizes = np.bincount(owner, minlength=len(texts))
        firsts = np.cumsum(sizes) - sizes
        blocks = -(-sizes // BLOCK)
        text_of = np.repeat(np.arange(len(texts)), blocks)
        nth = np.arange(len(text_of)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = firsts[text_of] + nth * BLOCK
        lengths = np.minimum(BLOCK, sizes[text_of] - nth * BLOCK)
        order = np.argsort(-lengths, kind="stable")  # so that the texts still running stay in front
        found = np.zeros((len(self.languages), len(texts)), np.int64)
        for at in range(0, len(order), BLOCKS_AT_ONCE):
            part = order[at : at + BLOCKS_AT_ONCE]
            begin, size = starts[part], lengths[part]
            running = np.searchsorted(-size, -np.arange(size[0]), side="left")
            steps = [codes[begin[:n] + i] for i, n in enumerate(running)]
            for k, table in enumerate(self.tables):
                state, count = np.zeros(len(part), np.int32), np.zeros(len(part), np.int64)
                flat, width = table.ravel(), table.shape[1]
                for n, step in zip(running, steps):
                    after = flat[state[:n] * width + step]
                    count[:n] += after & 1
                    state[:n] = after >> 1
                found[k] += np.bincount(text_of[part], count, len(texts)).astype(np.int64)
        return sizes, found

    def known_letters(self, texts: list[str]) -> np.ndarray:
        """Share of each text's letters that occur in any labelled text."""
        codes = self.codes[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
        letters = np.bincount(owner[codes != self.alphabet.index(" ") + 1], minlength=len(texts))
        return 1 - np.bincount(owner[codes == 0], minlength=len(texts)) / np.maximum(1, letters)

    def identify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language with the fewest bits per character, and how far ahead it is (0 to 1)."""
        sizes, found = self.phrases(texts)
        cost = found * self.bits[:, None] / np.maximum(1, sizes)
        best = cost.argmin(axis=0)
        rest = np.sort(cost, axis=0)
        ahead = 1 - rest[0] / np.maximum(rest[1], 1e-9) if len(cost) > 1 else np.ones(len(texts))
        return [self.languages[i] for i in best], np.clip(ahead, 0, 1)


def fit(labelled: DataFrame, text: str = "text", label: str = "lang") -> Parser | None:
    """Learn from a bounded sample: rows chosen by a hash of their text, so that reruns agree.

    Each language gets at most ROWS_PER_LANGUAGE rows and CHARS_PER_LANGUAGE
    characters. Rows without a label or a letter are ignored; None if none is left.
    """
    rows = (
        labelled.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}"))
        .select(F.col(label).alias("label"), F.xxhash64(text).alias("rank"), F.col(text).alias("body"))
        .groupBy("label", F.pmod("rank", F.lit(ROWS_PER_LANGUAGE)).alias("slot"))
        .agg(F.min_by(F.substring("body", 1, CHARS_PER_LANGUAGE), "rank").alias("body"))
        .orderBy("label", "slot")
    )
    samples: dict[str, list[str]] = {}
    for row in rows.toLocalIterator():
        samples.setdefault(row["label"], []).append(normalise(row["body"]))
    share = {x: CHARS_PER_LANGUAGE // len(parts) for x, parts in samples.items()}
    return Parser({x: " ".join(_fill(parts, share[x])) for x, parts in samples.items()}) if samples else None


def _fill(parts: list[str], share: int) -> Iterable[str]:
    """Parts cut to one share each, with what short ones leave given to the rest."""
    spare = 0
    for part in sorted(parts, key=len):
        room = share + spare
        yield part[:room]
        spare = max(0, room - len(part))


def portions(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of an Arrow string column, CHARS_AT_ONCE characters or one text at a time; null is empty."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= CHARS_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def identify(docs: DataFrame, parser: Parser | None, text: str = "text", to: str = "language",
             least_known: float = 0.0) -> DataFrame:
    """Add a struct of ``lang`` and ``score`` (how far the winner is ahead, 0 to 1).

    Null texts, texts without a letter, and all texts if nothing was learned,
    are undetermined ("und") with score 0. So are texts of whose letters less
    than the share ``least_known`` occur in labelled text. On ties the first
    code wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    @F.arrow_udf("struct<lang:string,score:double>")
    def guess(texts: pa.Array) -> pa.Array:
        names, ahead = [], [np.zeros(0)]
        for bodies in portions(texts):
            found, lead = shared.value.identify(bodies)
            if least_known > 0:
                foreign = shared.value.known_letters(bodies) < least_known
                found, lead = [UNDETERMINED if f else x for x, f in zip(found, foreign)], np.where(foreign, 0.0, lead)
            names += found
            ahead.append(lead)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(ahead))], ["lang", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if parser is None:
        return docs.withColumn(to, unknown)
    return docs.withColumn(to, F.when(F.col(text).rlike(r"\p{L}"), guess(text)).otherwise(unknown))


@text_job
def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its predicted language, learned from the labels of four fifths of the ids."""
    docs = read_table(spark, root, "documents").withColumn(
        "held_out", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0)
    parser = fit(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), parser).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")
