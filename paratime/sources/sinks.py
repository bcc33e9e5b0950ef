"""Sinks: tab-separated exports and stored result tables.

Writes go through Spark's commit protocol: a folder is complete exactly when
its ``_SUCCESS`` marker exists, which is what resumable runs test for.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paratime.session import stored

MISSING = "NA"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# A field after its tab: quoted, with inner quotes doubled, or plain.
FIELD = r'\t("[^"]*+(?:""[^"]*+)*+"|[^\t]*+)'


def _as_field(df: DataFrame, name: str) -> Column:
    """A column as text: nulls are a plain NA, and a value that reads NA is quoted to stay apart from them."""
    kind = df.schema[name].dataType.typeName()
    value = F.col(f"`{name}`")
    text = F.date_format(value, TIME_FORMAT) if kind.startswith("timestamp") else value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), MISSING).when(text.rlike(r'[\t\n\r"]') | (text == MISSING), quoted).otherwise(text)


def write_tsv(df: DataFrame, path: str) -> None:
    """Tab-separated text with a header, nulls as ``NA``, in files packed by gzip.

    Fields holding tabs, line breaks or quotes are quoted with inner quotes
    doubled, and so is the text ``NA`` itself. Each task writes its own part
    file, which begins with the header line; a table without rows gives an
    empty file. Records that take several lines get part files of their own, so
    that in all others each line can be read by itself.
    """
    fields = [_as_field(df, c) for c in df.columns]
    # No record reads like the header.
    fields[0] = F.when(fields[0] == df.columns[0], F.concat(F.lit('"'), fields[0], F.lit('"'))).otherwise(fields[0])
    line = F.concat_ws("\t", *fields).alias("value")
    texts = [f"`{c}`" for c, kind in df.dtypes if kind == "string"]
    several = F.contains(F.concat_ws("", *texts), F.lit("\n"))
    records = df.where(~several).select(line).union(df.where(several).select(line).repartition("value"))
    # The low 33 bits number the rows of a task.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    header = F.lit("\t".join(df.columns) + "\n")
    records.select(F.when(first, F.concat(header, "value")).otherwise(F.col("value")).alias("value")).write.mode("overwrite").text(
        path, compression="gzip")


def _quotes() -> Column:
    return F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))


def _joined_lines(lines: DataFrame) -> DataFrame:
    """Records of files in which some take several lines: a line belongs to the
    record before it while a quote is open, so lines are put in order within each file."""
    in_file = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quotes = _quotes()
    begins = (F.col("quotes") - quotes) % 2 == 0
    return (
        lines.withColumn("quotes", F.sum(quotes).over(in_file))
        .withColumn("record", F.sum(begins.cast("long")).over(in_file))
        .groupBy("file", "record")
        .agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "value")))["value"], "\n").alias("value"))
    )


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a folder written by :func:`write_tsv`.

    ``schema`` names the columns as they were written. Only files with records of
    several lines are shuffled, to put these together.
    """
    columns = StructType.fromDDL(schema)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line")).alias("at"), "value")
    several = F.broadcast(stored(lines.where(_quotes() % 2 == 1).select("file").distinct(), "files-to-join"))
    records = lines.join(several, "file", "left_anti").select("value").union(
        _joined_lines(lines.join(several, "file", "left_semi")).select("value")).where(F.col("value") != "\t".join(columns.names))
    quoted = F.regexp_extract_all(F.concat(F.lit("\t"), "value"), F.lit(FIELD), F.lit(1))
    fields = records.select(F.when(F.contains("value", F.lit('"')), quoted).otherwise(F.split("value", "\t")).alias("fields"))

    def value(i: int) -> Column:
        field = F.col("fields")[i]
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(field == MISSING, None).when(field.startswith('"'), inner).otherwise(field)

    return fields.select(*[value(i).cast(c.dataType).alias(c.name) for i, c in enumerate(columns)])


def write_result_table(df: DataFrame, path: str) -> None:
    """Store a result table (with its rank column) as Parquet."""
    df.write.mode("overwrite").parquet(path)


def in_display_order(result: DataFrame, order: list[str]) -> DataFrame:
    """A stored result table sorted by rank (nulls last), then ``order``."""
    return result.orderBy(F.col("rank").asc_nulls_last(), *order)


def read_result_table(spark: SparkSession, path: str, order: list[str]) -> DataFrame:
    """Load a stored result table in display order."""
    return in_display_order(spark.read.parquet(path), order)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a folder was written to the end (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False
