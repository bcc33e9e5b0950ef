"""The shared fact table: timed, trimmed answer events tagged with their section.

Steps: take rows of the event files the default scan reads, drop passive
events and time the rest, take the exact 0.99 quantile of all gaps as the
outlier cutoff, keep gaps strictly between 0 and the cutoff, parse payloads,
and attach each event's section from the questionnaire version named in its
export path. The windowed gaps, with the payload still unparsed, the cutoff and
the fact table are each stored once for the present event files. So payloads are
parsed only for kept rows, and however many jobs need the fact table, the log is
timed once. Columns that follow from others are not stored: minutes come from
microseconds, and the fact table has the parts of a payload in place of the whole.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from paratime.operators.events import taken_events, with_payload
from paratime.operators.gaps import with_gaps, with_minutes
from paratime.operators.quantile import DEFAULT_EXACT_LIMIT
from paratime.operators.sections import attach_sections, with_version
from paratime.operators.trim import keep_usable, trim_cutoff
from paratime.sources.finished import once, result_folder, stored_once
from paratime.sources.questionnaire import lookup_map, section_map
from paratime.sources.sinks import write_tsv
from paratime.sources.tables import PARADATA, QUESTIONNAIRES, SurveyTables

ENRICHED_COLUMNS = [
    "interview__id",
    "order",
    "event",
    "variable",
    "value",
    "row",
    "timestamp_utc",
    "elapsed_min",
    "section",
]

GAP_COLUMNS = [
    "interview__id",
    "order",
    "event",
    "timestamp_utc",
    "variable",
    "row",
    "elapsed_us",
    "elapsed_min",
]

# Columns the timing step needs plus those later jobs read.
_TIMED_INPUT = [
    "interview__id",
    "order",
    "event",
    "responsible",
    "timestamp_utc",
    "parameters",
    "export_file",
]


def timed_events(paradata: DataFrame) -> DataFrame:
    """Active events of the taken files, with gaps and parsed payloads."""
    raw = taken_events(paradata).select(*_TIMED_INPUT)
    return with_payload(with_gaps(raw))


class Enriched:
    """The timed log and the fact table of one event log, each step stored in ``folder``.

    A step is computed when something first asks for it, and not at all where
    the folder has it finished.
    """

    def __init__(self, paradata: DataFrame, questionnaires: DataFrame, folder: str, exact_limit: int = DEFAULT_EXACT_LIMIT):
        self.spark, self.folder, self.exact_limit = paradata.sparkSession, folder, exact_limit
        self.paradata, self.questionnaires = paradata, questionnaires

    @cached_property
    def timed(self) -> DataFrame:
        """Active events with their gaps, payloads not yet parsed.

        The version is read from the export path before the shuffle, so the
        long path string is neither shuffled nor stored.
        """
        taken = lambda: with_version(taken_events(self.paradata).select(*_TIMED_INPUT)).drop("export_file")
        return with_minutes(stored_once(self.spark, f"{self.folder}/gaps", lambda: with_gaps(taken()).drop("elapsed_min")))

    @cached_property
    def trim(self) -> Row:
        """``n``, the number of gaps, and ``cutoff``, from which on they are outliers."""
        find = lambda: self.spark.createDataFrame([trim_cutoff(self.timed, exact_limit=self.exact_limit)], "n bigint, cutoff double")
        return stored_once(self.spark, f"{self.folder}/cutoff", find).first()

    @property
    def kept(self) -> DataFrame:
        return with_payload(keep_usable(self.timed, self.trim["cutoff"]))

    @cached_property
    def events(self) -> DataFrame:
        """The fact table."""
        return with_minutes(stored_once(self.spark, f"{self.folder}/events", lambda: attach_sections(
            self.kept, lookup_map(section_map(self.questionnaires))).drop("parameters", "elapsed_min")))

    def public(self) -> DataFrame:
        return self.events.select(*ENRICHED_COLUMNS)

    def exported(self) -> str:
        """The folder of the fact table as tab-separated text."""
        return once(self.spark, f"{self.folder}/text", lambda path: write_tsv(self.public(), path))


def enriched_from_root(spark: SparkSession, root: str) -> Enriched:
    """The fact table that all jobs over the same event files share."""
    t = SurveyTables(spark, root)
    return Enriched(t.paradata, t.questionnaires, result_folder(spark, "timed-log", root, [PARADATA, QUESTIONNAIRES]))
