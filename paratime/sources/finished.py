"""Results that jobs share and resume from, each kept for one state of its input.

A result lies in a folder named after a fingerprint of the input files, so every
job finds what an earlier one finished, and changed input gives new results.
Each attempt writes a folder of its own, which counts once a ledger names it: a
job that was stopped, or two that run at the same time, never leave double rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paratime import __version__
from paratime.session import checkpoint_root


def input_fingerprint(spark: SparkSession, root: str, tables: list[str]) -> str:
    """A name for the present files of some tables: it changes with any path, size or time of change.

    Only file listings are read. The library's version counts too, since
    another one may compute other results.
    """
    files = [spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root.rstrip('/')}/{name}.parquet")
             .select("path", "length", "modificationTime") for name in tables]
    each = F.xxhash64("path", "length", "modificationTime", F.lit(__version__))
    n, total = reduce(DataFrame.unionByName, files).agg(F.count("*"), F.sum(each.cast("decimal(38,0)"))).first()
    return f"{n}-{int(total or 0) % (1 << 64):016x}"


def result_folder(spark: SparkSession, name: str, root: str, tables: list[str]) -> str:
    """Where the results named ``name`` of these tables' present files lie in the shared folder."""
    return f"{checkpoint_root(spark)}/paratime/{name}-{input_fingerprint(spark, root, tables)}"


def finished_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first attempt that the ledger of a folder names as finished, or None."""
    try:
        return spark.read.schema("path string").parquet(f"{folder}/ledger").agg(F.min("path")).first()[0]
    except AnalysisException:
        return None


def once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """The path of a finished result in ``folder``; ``write`` makes it where there is none."""
    found = finished_attempt(spark, folder)
    if found is None:
        path = f"{folder}/{uuid.uuid4().hex}"
        write(path)
        spark.range(1, numPartitions=1).select(F.lit(path).alias("path")).write.mode("append").parquet(f"{folder}/ledger")
        found = finished_attempt(spark, folder)
    return found


def stored_once(spark: SparkSession, folder: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table in ``folder``, built and written first where no earlier job finished it."""
    return spark.read.parquet(once(spark, folder, lambda path: build().write.option("compression", "zstd").parquet(path)))
