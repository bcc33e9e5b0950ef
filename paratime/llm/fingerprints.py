"""SimHash fingerprints of texts, and the search for near ones.

Each pair of neighbouring words is a term. The 64 bits of its hash vote for or
against the bits of the fingerprint, with the length of its word as weight.
Votes are counted in 32 sums of two 32-bit lanes each, so a text costs one
aggregation and no arrays of counters.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paratime.llm.texts import documents, let, text_job
from paratime.session import stored

BITS = 64
LANES = 0x0000000100000001
BLOCKS = 6
QUERY_STEP = 20


def _votes() -> list[Column]:
    """Weight for each bit, two to a sum: bit j in the low half, bit j + 32 in the high half."""
    return [F.sum(F.shiftrightunsigned("hash", j).bitwiseAND(F.lit(LANES)) * F.col("weight")).alias(f"votes_{j}")
            for j in range(BITS // 2)]


def _fingerprint() -> Column:
    """Bits whose votes are more than half of all weight."""
    bits = []
    for j in range(BITS // 2):
        votes = F.col(f"votes_{j}")
        low, high = votes.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(votes, 32)
        bits += [F.when(v * 2 > F.col("weight"), F.shiftleft(F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))
                 for v, b in ((low, j), (high, j + 32))]
    return reduce(Column.bitwiseOR, bits)


def fingerprints(texts: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """One row per distinct combination of the other columns and text, with the text's fingerprint (long).

    The text itself is left out. Case and the kind of white space don't
    matter. Null, empty and blank texts have fingerprint 0.
    """
    keys = [c for c in texts.columns if c not in (text, to)]
    # The other columns travel in a struct, so none can clash with those used here.
    hashed = texts.select(F.struct(F.lit(0), *keys).alias("row"), F.inline(let(
        F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"),
        lambda words: F.transform(words, lambda w, i: F.struct(
            F.xxhash64(w, F.get(words, i - 1)).alias("hash"), F.length(w).cast("long").alias("weight"))),
    )))
    votes = hashed.groupBy("row").agg(*_votes(), F.sum("weight").alias("weight"))
    return votes.select(*[F.col("row")[c].alias(c) for c in keys], _fingerprint().alias(to))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def near_fingerprints(queries: DataFrame, rows: DataFrame, radius: int = 3, column: str = "fingerprint") -> DataFrame:
    """All pairs of a distinct fingerprint of ``queries`` and one of ``rows`` at most ``radius`` bits apart.

    The bits are cut into BLOCKS blocks. Two fingerprints within the radius
    agree on all but ``radius`` blocks at least, so one table for each choice
    of the other blocks, keyed by their bits, holds every near pair in some
    bucket. Returns ``query``, ``near`` and ``distance``.
    """
    edges = [round(i * BITS / BLOCKS) for i in range(BLOCKS + 1)]
    masks = [sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen)
             for chosen in combinations(range(BLOCKS), BLOCKS - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]

    def tables(df: DataFrame, name: str) -> DataFrame:
        keyed = F.array(*[F.struct(F.lit(i).alias("table"), F.col(name).bitwiseAND(F.lit(m)).alias("bits"))
                          for i, m in enumerate(signed)])
        return df.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct().select(
            name, F.explode(keyed).alias("bucket")).select(name, "bucket.*")

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("near")))
    return (tables(queries, "query").join(tables(rows, "near"), ["table", "bits"]).where(distance <= radius)
            .select("query", "near", distance.alias("distance")).distinct())


def with_next(rows: DataFrame, key: str, column: str, to: str) -> DataFrame:
    """Add ``column`` of the row with the next greater ``key``; the last row gets that of the first.

    Rows are dealt into ranges of the key at approximate quantiles. The first
    row of each range is also put at the end of the range before it, so each
    range is ordered by itself.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / parts) for i in range(parts)])
    bounds = sorted(set(rows.agg(F.percentile_approx(key, shares, 10 * parts)).first()[0] or []))
    if not bounds:
        return rows.withColumn(to, F.col(column))
    limits = F.array(*map(F.lit, bounds))
    # Halving steps that count the bounds up to the key.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    part = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(limits, at + step - 1) <= F.col(key), at + step).otherwise(at)) - 1
    dealt = rows.withColumn("_part", part).withColumn("_end", F.lit(0))
    ends = dealt.where(F.col(key).isin(bounds)).withColumn("_part", F.pmod(F.col("_part") - 1, F.lit(len(bounds)))).withColumn("_end", F.lit(1))
    order = Window.partitionBy("_part").orderBy("_end", key, F.xxhash64(column))
    return dealt.unionByName(ends).withColumn(to, F.lead(column).over(order)).where("_end = 0").drop("_part", "_end")


def near_documents(queries: DataFrame, rows: DataFrame, radius: int = 3) -> DataFrame:
    """Each query row with the number of rows at most ``radius`` bits from it, and their smallest id.

    Both tables have ``doc_id`` and ``fingerprint``. Equal fingerprints are
    searched once, so the number of copies of a text doesn't matter. The
    columns added are ``near_documents`` and ``near_first``; a query that is
    among the rows counts itself.
    """
    groups = rows.groupBy(F.col("fingerprint").alias("near")).agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    found = near_fingerprints(queries, rows, radius).join(groups, "near").groupBy(F.col("query").alias("fingerprint")).agg(
        F.sum("n").alias("near_documents"), F.min("first").alias("near_first"))
    return queries.join(found, "fingerprint", "left")


@text_job
def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Per document: fingerprints of its text and of an edited text, and how alike they are.

    The edited text has its last quarter replaced by the beginning of the next
    document, to show how far a fingerprint follows a change. Documents whose id
    is divisible by QUERY_STEP are also looked up among all: ``near_documents``
    of them, the first being ``near_first``, have nearly the same fingerprint.
    """
    docs = documents(spark, root).withColumn("text", F.coalesce("text", F.lit("")))
    edited = with_next(docs, "doc_id", "text", "next").select(
        "doc_id", "text", F.length("text").cast("long").alias("n_chars"),
        F.expr("concat(left(text, length(text) - length(text) div 4), left(next, length(text) div 4))").alias("edited"))
    both = edited.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                         F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("text")),
                                           F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("version"))
    found = fingerprints(both.select("doc_id", "n_chars", "edited_sha256", "version.*"))
    by_version = lambda e: F.max(F.when(F.col("is_edited") == e, F.col("fingerprint")))
    each = stored(found.groupBy("doc_id", "n_chars", "edited_sha256").agg(
        by_version(False).alias("own"), by_version(True).alias("edited")), "fingerprints")
    as_text = lambda c: F.lower(F.lpad(F.hex(c), BITS // 4, "0"))
    compared = with_next(each, "doc_id", "own", "next")
    all_rows = each.select("doc_id", F.col("own").alias("fingerprint"))
    near = near_documents(all_rows.where(F.col("doc_id") % QUERY_STEP == 0), all_rows).drop("fingerprint").distinct()
    return compared.join(near, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("edited").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
        "near_documents", "near_first")
