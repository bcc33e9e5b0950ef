"""A stored fact table that is kept current as export files arrive.

Files may arrive one by one in any order, late tails after the rest. A delivery
only adds files to the store, under a name of its own:

* the rows of the new files that count for timing (others are dropped before it);
* the interviews they touch, which tell later deliveries where to look;
* all timed events of these interviews, as a new version that takes the place of
  earlier ones, so that late events fall into their interview's order;
* how often each gap length now occurs, from which the outlier cutoff follows
  without another pass over all gaps.

A ledger names the delivery last. What a stopped one left behind is never read,
and the same files can be delivered again: those that are done add nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paratime.functions.paths import is_late
from paratime.operators.events import RAW_COLUMNS, event_class, taken_events, with_payload
from paratime.operators.gaps import MICROS_PER_MINUTE, with_gaps
from paratime.operators.quantile import counted_quantile
from paratime.operators.sections import attach_sections, with_version
from paratime.operators.trim import TRIM_QUANTILE, keep_usable
from paratime.plans.pipeline import ENRICHED_COLUMNS
from paratime.plans.runs import ENRICHED_SCHEMA
from paratime.session import survey_job
from paratime.sources.finished import result_folder
from paratime.sources.questionnaire import lookup_map, section_map
from paratime.sources.tables import PARADATA, QUESTIONNAIRES, SurveyTables
from paratime.streaming.event_stream import PARADATA_SCHEMA

SCHEMAS = {
    "files": "export_file string",
    "rows": PARADATA_SCHEMA,
    "interviews": "interview__id string",
    "events": ENRICHED_SCHEMA + ", elapsed_us bigint",
    "gap_counts": "x bigint, n bigint",
}


class IncrementalLoader:
    """The store in ``store_dir``, a shared folder. One loader at a time may deliver to it.

    Events get their sections from ``questionnaires`` when they are delivered.
    """

    def __init__(self, spark: SparkSession, store_dir: str, questionnaires: DataFrame):
        self.spark = spark
        self.store_dir = store_dir.rstrip("/")
        self.lookup = lookup_map(section_map(questionnaires))

    def deliveries(self) -> list[str]:
        """Names of the finished deliveries, in their order."""
        try:
            ledger = self.spark.read.schema("delivery string").parquet(f"{self.store_dir}/ledger")
            return sorted(r["delivery"] for r in ledger.collect())
        except AnalysisException:
            return []

    def _read(self, table: str, deliveries: list[str]) -> DataFrame:
        schema = f"{SCHEMAS[table]}, delivery string"
        if not deliveries:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(schema).parquet(f"{self.store_dir}/{table}")
        return stored.where(F.col("delivery").isin(deliveries))

    def _write(self, table: str, delivery: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self.store_dir}/{table}/delivery={delivery}")
        return self._read(table, [delivery])

    def deliver(self, rows: DataFrame) -> None:
        """Take in the rows of one or more whole export files."""
        done = self.deliveries()
        name = f"{len(done):09}-{uuid.uuid4().hex}"
        files = self._write("files", name, rows.select("export_file").distinct().join(
            self.done_files(), "export_file", "left_anti"))
        if files.isEmpty():
            return
        timing = taken_events(rows.select(*RAW_COLUMNS)).where(event_class(F.col("event")).isNotNull())
        new = self._write("rows", name, timing.join(
            files.select("export_file"), "export_file", "left_semi").select(*RAW_COLUMNS))
        touched = self._write("interviews", name, new.select("interview__id").distinct()).select("interview__id")

        # Only the deliveries that hold these interviews are read again.
        versions = self._read("interviews", done).join(touched, "interview__id", "left_semi")
        held = [r["delivery"] for r in versions.select("delivery").distinct().collect()]
        latest = versions.groupBy("interview__id").agg(F.max("delivery").alias("delivery"))
        replaced = self._read("events", held).join(latest, ["interview__id", "delivery"], "left_semi")
        whole = self._read("rows", held).join(touched, "interview__id", "left_semi").unionByName(new)
        # The version takes the place of the long export path before the log is shuffled.
        timed = with_payload(with_gaps(with_version(whole).select(
            "interview__id", "order", "event", "timestamp_utc", "parameters", "questionnaire_version")))
        events = self._write("events", name, attach_sections(timed, self.lookup).select(*ENRICHED_COLUMNS, "elapsed_us"))

        changes = [self._read("gap_counts", done[-1:]).select("x", "n")] + [
            df.where("elapsed_us IS NOT NULL").groupBy(F.col("elapsed_us").alias("x")).agg((sign * F.count(F.lit(1))).alias("n"))
            for df, sign in ((replaced, -1), (events, 1))]
        counts = changes[0].unionByName(changes[1]).unionByName(changes[2])
        self._write("gap_counts", name, counts.groupBy("x").agg(F.sum("n").alias("n")).where("n > 0"))
        self.spark.range(1, numPartitions=1).select(F.lit(name).alias("delivery")).write.mode("append").parquet(
            f"{self.store_dir}/ledger")

    def done_files(self) -> DataFrame:
        """Export files taken in so far."""
        return self._read("files", self.deliveries()).select("export_file")

    def fact(self) -> DataFrame:
        """The fact table: each interview's latest version, without the gaps that are outliers now."""
        done = self.deliveries()
        _, cutoff = counted_quantile(self._read("gap_counts", done[-1:]), TRIM_QUANTILE, float(MICROS_PER_MINUTE))
        versions = self._read("interviews", done)
        latest = versions.groupBy("interview__id").agg(F.max("delivery").alias("latest"))
        replaced = versions.join(latest, "interview__id").where("delivery < latest").select("interview__id", "delivery")
        usable = keep_usable(self._read("events", done), cutoff)
        return usable.join(replaced, ["interview__id", "delivery"], "left_anti").select(*ENRICHED_COLUMNS)


@survey_job
def incremental_event_load(spark: SparkSession, root: str) -> DataFrame:
    """Deliver the export files in their two arrival waves (regular files, then
    the late tails) and return the stored fact table.

    Called again after a stop, it goes on with the files that are not done.
    """
    t = SurveyTables(spark, root)
    loader = IncrementalLoader(spark, result_folder(spark, "deliveries", root, [PARADATA, QUESTIONNAIRES]), t.questionnaires)
    late = is_late(F.col("export_file"))
    loader.deliver(t.paradata.where(~late))
    loader.deliver(t.paradata.where(late))
    return loader.fact()
