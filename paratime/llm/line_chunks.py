"""Removal of passages that repeat across documents, by content-defined chunks of lines.

A passage is a run of whole lines with PASSAGE_WORDS words or more. A hash
rolls over the hashes of neighbouring lines, and within every run that just
holds so many words its least value sets a boundary. Copies of a passage thus
share their boundaries, whatever surrounds them. The chunks around a boundary
are matched by hash, and those that reach farthest up and down are compared
byte for byte before their lines go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paratime.llm.texts import documents, let, text_job
from paratime.session import stored

PASSAGE_WORDS = 50
MATCH = ["boundary", "hash"]


def _limits(line_of: Column) -> Column:
    """First and last line of each chunk as one long, given the line number of every word."""
    last = PASSAGE_WORDS - 1
    starts_or_ends_a_line = lambda w: (
        ~F.get(line_of, w).eqNullSafe(F.get(line_of, w - 1)) | ~F.get(line_of, w + last).eqNullSafe(F.get(line_of, w + last + 1)))
    chunks = F.transform(
        F.filter(F.sequence(F.lit(0), F.size(line_of) - PASSAGE_WORDS), starts_or_ends_a_line),
        lambda w: F.shiftleft(F.get(line_of, w).cast("long"), 32) + F.get(line_of, w + last))
    return F.when(F.size(line_of) >= PASSAGE_WORDS, F.array_distinct(chunks))


def chunks_of(text: Column) -> Column:
    """The chunks of a text: numbers of their first, last and boundary lines, and hashes of boundary and lines."""

    def chunk(hashes: Column, rolled: Column, limits: Column) -> Column:
        first, last = F.shiftright(limits, 32).cast("int"), limits.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")
        inner = F.when(first == last, F.slice(hashes, first + 1, 1)).otherwise(F.slice(rolled, first + 1, last - first))
        return let(inner, lambda values: let(F.array_min(values), lambda least: F.struct(
            first.alias("first"), last.alias("last"), (first + F.array_position(values, least).cast("int") - 1).alias("at"),
            least.alias("boundary"), F.xxhash64(F.slice(hashes, first + 1, last - first + 1)).alias("hash"))))

    # No line needs to count for more words than make a passage.
    words = lambda line: F.least(F.regexp_count(line, F.lit(r"\S+")), F.lit(PASSAGE_WORDS))
    limits = lambda lines: let(F.flatten(F.transform(lines, lambda line, i: F.array_repeat(i, words(line)))), _limits)
    rolled = lambda hashes: F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))
    return let(F.split(text, "\n"), lambda lines: let(F.transform(lines, lambda line: F.xxhash64(line)), lambda hashes: let(
        rolled(hashes), lambda pairs: F.transform(limits(lines), lambda run: chunk(hashes, pairs, run)))))


def _differing(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """Hashes under which the lines of copies and originals are not the same bytes.

    ``docs`` has the columns ``id`` and ``text``. Only the least and the
    greatest text under each hash are kept, so a passage with any number of
    copies is compared in little room.
    """
    originals = copies.select("original.id", "original.first", (F.col("original.first") + F.col("last") - F.col("first")).alias("last"), *MATCH)
    places = copies.select("id", "first", "last", *MATCH).unionByName(originals.distinct())
    by_text = places.groupBy(F.col("id").alias("place")).agg(F.collect_list(F.struct("first", "last", *MATCH)).alias("places"))
    own = lambda lines, p: F.slice(lines, p["first"] + 1, p["last"] - p["first"] + 1)
    bodies = docs.join(by_text, F.col("id").eqNullSafe(F.col("place"))).select(F.inline(let(
        F.split("text", "\n"), lambda lines: F.transform("places", lambda p: F.struct(
            *[p[c].alias(c) for c in MATCH], own(lines, p).alias("lines"))))))
    # Of rows that share a key, only those that hold the chunk count.
    held = F.xxhash64(F.transform("lines", lambda line: F.xxhash64(line))) == F.col("hash")
    body = F.array_join("lines", "\n")
    return bodies.where(held).groupBy(*MATCH).agg(F.min(body).alias("least"), F.max(body).alias("greatest")).where(
        "least != greatest").select(*MATCH)


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines of passages that have an earlier equal, as rows of the text's key and a sorted array of line numbers.

    Earlier is by key, then by position. A passage that overlaps its first
    occurrence is no repeat of it. Should different passages ever share their
    hashes, they stay.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    chunks = stored(texts.select("id", F.inline(chunks_of(F.col("text")))), "line-chunks")
    repeated = chunks.groupBy(*MATCH).agg(F.count("*").alias("n"), F.min(F.struct("id", "first")).alias("original")).where("n > 1")
    copies = chunks.join(repeated, MATCH).where(
        ~F.col("id").eqNullSafe(F.col("original.id")) | (F.col("first") > F.col("original.first") + F.col("last") - F.col("first")))
    # All chunks of a boundary hold its line, so the outermost two cover the rest.
    chunk = F.struct("first", "last", *MATCH, "original")
    outermost = stored(copies.groupBy("id", "at").agg(
        F.array_distinct(F.array(F.min_by(chunk, "first"), F.max_by(chunk, "last"))).alias("chunks")
    ).select("id", F.inline("chunks")), "repeated-chunks")
    same = outermost.join(_differing(texts, outermost), MATCH, "left_anti")
    numbers = F.flatten(F.collect_list(F.sequence("first", "last")))
    return same.groupBy("id").agg(F.sort_array(F.array_distinct(numbers)).alias("repeated")).withColumnRenamed("id", key)


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", to: str = "removed_chunks") -> DataFrame:
    """Take repeated passages out of the texts and add how many pieces each row lost.

    The first occurrence of a passage stays. A text that loses everything is
    empty. Null texts stay null, rows without a key stay as they are, and rows
    that share a key count as one document.
    """
    found = repeated_lines(docs, key, text).select(F.col(key).alias("id"), "repeated")
    # The other columns travel in a struct, so none can clash with those used here.
    rows = docs.select(F.col(key).alias("own_id"), F.col(text).alias("own_text"), F.struct(*docs.columns).alias("row"))
    gone = F.coalesce(F.col("repeated"), F.array().cast("array<int>"))
    kept = let(F.split("own_text", "\n"), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i)))
    pieces = F.size(F.filter(gone, lambda i, k: ~F.get(gone, k - 1).eqNullSafe(i - 1)))
    cut = F.when(F.size(gone) > 0, F.array_join(kept, "\n")).otherwise(F.col("own_text"))
    return rows.join(found, F.col("own_id") == F.col("id"), "left").select(F.struct(
        *[cut.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c != to], pieces.alias(to)).alias("out")).select("out.*")


@text_job
def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the passages that an earlier document, or part, has already."""
    return drop_repeated_lines(documents(spark, root))
