"""Byte-level BPE encoding and decoding by a rank file.

Long texts are cut into overlapping chunks that are pre-tokenised in parallel.
Two neighbouring chunks are stitched at the first boundary that both found in
their overlap: from a common boundary on, both would go on alike, because a
pre-token depends only on what follows its start. No stitch comes right after
white space, which is split in another way where a text ends. The pieces
between stitches are then encoded in parallel. Decoding concatenates the raw bytes of the ids.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paratime.llm.texts import documents, text_job
from paratime.session import stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK = 1 << 16
OVERLAP = 1 << 9
# The longest contraction of the split pattern has three characters, and every
# other choice is settled one character after a boundary.
LOOKAHEAD = 4


def rank_file(folder: str | None = None) -> bytes:
    """The rank file's content, from ``folder`` or the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


@functools.lru_cache(maxsize=2)
def _bytes_of_ids(ranks: bytes) -> pa.Array:
    table = {int(b): base64.b64decode(a) for a, b in map(bytes.split, ranks.splitlines())}
    return pa.array([table.get(i) for i in range(max(table) + 1)], pa.binary())


def piece_ends(text: str) -> list[int]:
    """Ends of the pre-tokens of ``text`` that no longer text could move, and that a text may end at."""
    return [e for e in (m.end() for m in regex.finditer(SPLIT, text))
            if e <= len(text) - LOOKAHEAD and not text[e - 1].isspace()]


def stitches(edges: list[dict], chunk: int) -> list[int]:
    """Offsets where a text may be cut: common boundaries of neighbouring chunks.

    ``edges`` has for each chunk, in order, its ``head`` (ends within the
    overlap with the chunk before) and ``tail`` (ends within the overlap with
    the next one), both counted from the chunk's start. Where two chunks share
    no boundary, that chunk's own boundaries can't be trusted, so nothing after
    it is cut; the rest stays one piece, which is slower but right.
    """
    cuts = []
    for k in range(1, len(edges)):
        common = {e - chunk for e in edges[k - 1]["tail"]} & set(edges[k]["head"])
        if not common:
            break
        cuts.append(k * chunk + min(common))
    return cuts


def _encoder(ranks):
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value)
        ids = [encoding.encode_to_numpy(t.as_py() or "") for t in texts]
        offsets = np.cumsum([0, *map(len, ids)])
        flat = np.concatenate([np.zeros(0, np.uint32), *ids]).view(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))

    # Else a plan that uses the ids twice, as for decoding, may compute them twice.
    return encode.asNondeterministic()


def encode(docs: DataFrame, ranks: bytes, text: str = "text", to: str = "token_ids",
           chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Add the token ids of each row's whole text as the array column ``to``.

    A null or empty text gets an empty array. All columns stay; one already
    called ``to`` is replaced. No special tokens are recognised.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    encoder, is_long = _encoder(shared), F.coalesce(F.length(text), F.lit(0)) > chunk + overlap
    short = docs.where(~is_long).withColumn(to, encoder(text))

    # Long texts get a number that stays the same when tasks are repeated.
    long = stored(docs.where(is_long).select(F.struct(*docs.columns).alias("doc"))
                  .withColumn("row", F.monotonically_increasing_id()), "long-texts")
    body = long.select("row", F.col("doc")[text].alias("body"))

    @F.arrow_udf("struct<head:array<int>,tail:array<int>>")
    def edges(chunks: pa.Array) -> pa.Array:
        ends = [piece_ends(c.as_py()) for c in chunks]
        return pa.array([{"head": [e for e in own if e <= overlap], "tail": [e for e in own if e >= chunk]}
                         for own in ends], pa.struct({"head": pa.list_(pa.int32()), "tail": pa.list_(pa.int32())}))

    @F.arrow_udf("array<int>")
    def cuts(found: pa.Array) -> pa.Array:
        return pa.array([stitches([x["edges"] for x in f.as_py()], chunk) for f in found], pa.list_(pa.int32()))

    ends = (
        body.select("row", "body", F.explode(F.expr(f"sequence(0, (length(body) - 1) div {chunk})")).alias("k"))
        .select("row", "k", F.expr(f"substring(body, k * {chunk} + 1, {chunk + overlap})").alias("part"))
        .repartition("row", "k")
        .select("row", "k", edges("part").alias("edges"))
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("k", "edges"))).alias("found"))
        .select("row", cuts("found").alias("cuts"))
    )
    ids = (
        body.join(ends, "row")
        .withColumn("at", F.concat(F.array(F.lit(0)), "cuts", F.array(F.length("body"))))
        .select("row", "body", "at", F.explode(F.expr("sequence(1, size(at) - 1)")).alias("k"))
        .select("row", "k", F.expr("substring(body, at[k - 1] + 1, at[k] - at[k - 1])").alias("piece"))
        .repartition("row", "k")
        .select("row", "k", encoder("piece").alias("ids"))
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("k", "ids"))).alias("parts"))
        .select("row", F.flatten(F.col("parts.ids")).alias("found_ids"))
    )
    return short.unionByName(long.join(ids, "row").select(
        *[F.col("found_ids").alias(to) if c == to else F.col("doc")[c].alias(c) for c in short.columns]))


def decode(rows: DataFrame, ranks: bytes, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the bytes that the ids of each row stand for, as the binary column ``to``."""
    shared = rows.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def join(lists: pa.Array) -> pa.Array:
        # The bytes of all ids lie one after another; a row's bytes end where its ids do.
        lists = lists.fill_null([]) if lists.null_count else lists
        flat = _bytes_of_ids(shared.value).take(lists.flatten())
        _, ends, data = flat.buffers()
        sizes = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
        edges = np.frombuffer(ends, np.int32)[: len(flat) + 1][sizes] if len(flat) else np.zeros(len(sizes), np.int32)
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(edges.tobytes()), data])

    return rows.withColumn(to, join(ids))


@text_job
def token_id_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number of BPE tokens, digest of its ids, digest of what they decode to."""
    ranks = rank_file()
    rows = decode(encode(documents(spark, root), ranks), ranks)
    return rows.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
