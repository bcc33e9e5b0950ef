"""Export-file trees: find event files at any depth and stack them by column name.

Exports put one ``paradata.tab`` (tab-separated, header line) per version and
region folder; backups and other files sit beside them. Files may order their
columns differently or lack some. Spark's CSV reader binds columns by
position, so files are grouped by header line and each group is read with its
own column names before stacking with ``unionByName``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paratime.functions.paths import EVENT_FILE_NAME
from paratime.operators.events import RAW_COLUMNS

RAW_TYPES = {
    "interview__id": "string",
    "order": "bigint",
    "event": "string",
    "responsible": "string",
    "role": "int",
    "timestamp_utc": "timestamp_ntz",
    "tz_offset": "string",
    "parameters": "string",
    "export_file": "string",
}

READ_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def discover_export_files(
    spark: SparkSession, root: str, file_name: str = EVENT_FILE_NAME, regex: str | None = None
) -> list[str]:
    """Paths of event files below ``root`` at any depth.

    By default only files named exactly ``file_name`` are taken (so backups
    such as ``paradata.tab.bak`` are skipped); ``regex`` selects by a regular
    expression over the full path instead. Only file metadata is read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if regex is None:
        reader = reader.option("pathGlobFilter", file_name)
    files = reader.load(root).select("path")
    if regex is not None:
        files = files.where(F.col("path").rlike(regex))
    return sorted(r["path"] for r in files.collect())


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    return tuple(spark.read.options(**READ_OPTIONS).csv(path).columns)


def read_export_files(spark: SparkSession, paths: list[str], root: str | None = None) -> DataFrame:
    """Stack event files by column name; absent columns are null, repeats kept.

    ``export_file`` is the path relative to ``root`` when the files do not
    carry it. A malformed order or timestamp fails the job (ANSI casts).
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        groups.setdefault(_header(spark, path), []).append(path)
    prefix = None
    if root is not None:
        prefix = root.rstrip("/") + "/"
    out = None
    for header, group in sorted(groups.items()):
        schema = ", ".join(f"`{name}` string" for name in header)
        df = spark.read.options(**READ_OPTIONS).schema(schema).csv(group)
        if "export_file" not in header:
            source = F.input_file_name()
            if prefix is not None:
                rel = F.regexp_replace(source, r"^.*?" + _escape(prefix.lstrip("/")), "")
                source = rel
            df = df.withColumn("export_file", source)
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        return spark.createDataFrame([], ", ".join(f"`{c}` {t}" for c, t in RAW_TYPES.items()))
    for name in RAW_COLUMNS:
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast("string"))
    extra = [c for c in out.columns if c not in RAW_TYPES]
    typed = [F.col(f"`{c}`").cast(t).alias(c) for c, t in RAW_TYPES.items()]
    return out.select(*typed, *[F.col(f"`{c}`") for c in extra])


def _escape(text: str) -> str:
    import re

    return re.escape(text)


def read_export_tree(
    spark: SparkSession, root: str, file_name: str = EVENT_FILE_NAME, regex: str | None = None
) -> DataFrame:
    """Find and stack every event file below ``root``."""
    return read_export_files(spark, discover_export_files(spark, root, file_name, regex), root)
