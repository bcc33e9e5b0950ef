"""Interview quality screening: timing anomaly scores against peer interviews.

Fabricated or careless interviews tend to show in their timing: far less
time than peers on the same questionnaire, a pace per answer nobody else
keeps, or many answers given within a second or two of the previous event.
Each interview's timing features are standardised against the interviews of
the same questionnaire version and mode with modified z-scores, and the
largest absolute score is the interview's anomaly score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paratime.operators.robust import OUTLIER_Z, with_robust_z
from paratime.plans.pipeline import enriched_from_root
from paratime.session import stored, survey_job
from paratime.sources.tables import SurveyTables

# Kept gaps below this many seconds count as fast answers.
FAST_ANSWER_SECONDS = 2
PEER_KEYS = ["questionnaire_version", "mode"]

ANOMALY_COLUMNS = [
    "interview__id",
    "questionnaire_version",
    "mode",
    "responsible",
    "minutes",
    "answers",
    "fast_share",
    "z_minutes",
    "z_pace",
    "z_fast",
    "score",
    "flagged",
]


def interview_timing_features(events: DataFrame, interviews: DataFrame) -> DataFrame:
    """Per interview with kept events: minutes, answers, pace and fast-answer share.

    The version is the interview list's, else the one named by the export
    path of its events; mode and interviewer come from the interview list.
    """
    fast = F.col("elapsed_us") < F.lit(FAST_ANSWER_SECONDS * 1_000_000)
    per = events.groupBy("interview__id").agg(
        (F.sum("elapsed_us") / F.lit(60_000_000.0)).alias("minutes"),
        F.count(F.lit(1)).alias("answers"),
        F.count_if(fast).alias("_fast"),
        F.min("questionnaire_version").alias("_path_version"),
    )
    listed = interviews.select(
        "interview__id",
        F.col("questionnaire_version").alias("_list_version"),
        "mode",
        "responsible",
    )
    j = per.join(listed, "interview__id", "left")
    return j.select(
        "interview__id",
        F.coalesce("_list_version", "_path_version").alias("questionnaire_version"),
        "mode",
        "responsible",
        "minutes",
        "answers",
        (F.col("minutes") / F.col("answers")).alias("pace"),
        (F.col("_fast") / F.col("answers")).alias("fast_share"),
    )


def anomaly_scores(features: DataFrame, peers: list[str] = PEER_KEYS) -> DataFrame:
    """Modified z-scores of log minutes, log pace and fast share within peers.

    ``score`` is the largest absolute z-score; ``flagged`` marks scores above
    the usual outlier bound of 3.5.
    """
    f = stored(
        features.withColumns(
            {"_log_minutes": F.log(F.col("minutes")), "_log_pace": F.log(F.col("pace"))}
        ),
        "timing-features",
    )
    f = with_robust_z(
        f, peers, {"_log_minutes": "z_minutes", "_log_pace": "z_pace", "fast_share": "z_fast"}
    )
    score = F.greatest(F.abs("z_minutes"), F.abs("z_pace"), F.abs("z_fast"))
    return f.withColumn("score", score).withColumn(
        "flagged", F.coalesce(F.col("score") > F.lit(OUTLIER_Z), F.lit(False))
    )


@survey_job
def interview_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every interview with kept answer time, scored for unusual timing against
    interviews of the same questionnaire version and mode, highest first."""
    t = SurveyTables(spark, root)
    features = interview_timing_features(enriched_from_root(spark, root).events, t.interviews)
    return (
        anomaly_scores(features)
        .orderBy(F.col("score").desc_nulls_last(), "interview__id")
        .select(*ANOMALY_COLUMNS)
    )
