"""Facts read from export-file paths such as ``export/v3/north/paradata.tab``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name of the event files a default scan takes; anything else (backups
# ending '.bak', notes) is skipped.
EVENT_FILE_NAME = "paradata.tab"
BACKUP_SUFFIX = ".bak"
# Export folder holding tails of interviews that arrive after the regular files.
LATE_FOLDER = "/late/"


def is_taken(path: Column, file_name: str = EVENT_FILE_NAME) -> Column:
    """True when the path ends exactly in the event file name."""
    return path.endswith(file_name)


def is_backup(path: Column) -> Column:
    return path.endswith(BACKUP_SUFFIX)


def is_late(path: Column) -> Column:
    """True for files in a late-arrival folder."""
    return path.contains(LATE_FOLDER)


def version_from_path(path: Column) -> Column:
    """Integer after '/v' in the path; null if absent."""
    digits = F.nullif(F.regexp_extract(path, r"/v([0-9]+)", 1), F.lit(""))
    return digits.try_cast("int")


def region_from_path(path: Column) -> Column:
    """Folder directly after the version folder; null if absent."""
    return F.nullif(F.regexp_extract(path, r"/v[0-9]+/([^/]+)/", 1), F.lit(""))
