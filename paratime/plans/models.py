"""Models of interview timing: expected interview length and interviewer profiles.

Both are fitted with Spark ML, so fitting scales with the cluster: the
regression solves normal equations from statistics summed map-side, and
k-means assigns points in parallel and sums new centres per iteration.
Category labels are looked up once (their count is bounded by the survey
design, not by the log), and splits and starting points come from fixed seeds
so reruns give the same model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paratime.operators.summary import agg_with_median
from paratime.plans.durations import durations_per_interview, section_totals
from paratime.plans.pipeline import enriched_from_root
from paratime.session import stored, survey_job
from paratime.sources.tables import SurveyTables

SEED = 20240101
# Share of interviews held out from fitting to measure accuracy.
HOLDOUT_SHARE = 0.2
CATEGORICAL = ["questionnaire_version", "region", "mode"]
LENGTH_COLUMNS = [
    "interview__id",
    "questionnaire_version",
    "household_size",
    "region",
    "mode",
    "split",
    "minutes",
    "predicted_minutes",
]


def clean_label(col) -> F.Column:
    """Trimmed, lower-case label; empty labels count as missing."""
    return F.nullif(F.lower(F.trim(col)), F.lit(""))


def length_features(durations: DataFrame, interviews: DataFrame) -> DataFrame:
    """Listed interviews with kept answer time, their design facts and a split.

    The split is a fixed function of a hash of the interview id, so it does
    not depend on partitioning and an interview stays on its side on reruns.
    """
    listed = interviews.select(
        "interview__id",
        F.col("questionnaire_version").cast("string").alias("questionnaire_version"),
        "household_size",
        clean_label(F.col("region")).alias("region"),
        clean_label(F.col("mode")).alias("mode"),
    )
    j = durations.where(F.col("minutes") > 0).select("interview__id", "minutes").join(
        listed, "interview__id"
    )
    u = F.xxhash64(F.lit(SEED), F.col("interview__id")).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(
        float(1 << 53)
    )
    return j.withColumns(
        {
            "split": F.when(u < F.lit(HOLDOUT_SHARE), F.lit("test")).otherwise(F.lit("train")),
            "_hh": F.coalesce(F.col("household_size").cast("double"), F.lit(0.0)),
            "_hh_missing": F.col("household_size").isNull().cast("double"),
            "_log_minutes": F.log(F.col("minutes")),
        }
    )


def length_pipeline() -> Pipeline:
    """One-hot design facts plus household size (0 with a missing flag when
    unknown), regressed on log minutes: effects on length are multiplicative."""
    idx = [f"_{c}_idx" for c in CATEGORICAL]
    hot = [f"_{c}_hot" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=idx, handleInvalid="keep"),
            OneHotEncoder(inputCols=idx, outputCols=hot, handleInvalid="keep"),
            VectorAssembler(inputCols=[*hot, "_hh", "_hh_missing"], outputCol="_features"),
            LinearRegression(
                featuresCol="_features",
                labelCol="_log_minutes",
                predictionCol="_log_predicted",
                solver="normal",
                regParam=1e-6,
            ),
        ]
    )


def fit_and_predict(features: DataFrame) -> DataFrame:
    """Fit on the training side, predict minutes for every interview."""
    features = stored(features, "length-features")
    model = length_pipeline().fit(features.where(F.col("split") == "train"))
    return model.transform(features).withColumn(
        "predicted_minutes", F.exp(F.col("_log_predicted"))
    )


def length_accuracy(predictions: DataFrame) -> DataFrame:
    """Per split: interviews, mean absolute error of log minutes, and the same
    error for a constant guess (the training mean of log minutes)."""
    log_minutes = F.log(F.col("minutes"))
    guess = predictions.where(F.col("split") == "train").agg(F.avg(log_minutes)).first()[0]
    return predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("interviews"),
        F.avg(F.abs(F.log("predicted_minutes") - log_minutes)).alias("mae_log"),
        F.avg(F.abs(F.lit(guess) - log_minutes)).alias("constant_guess_mae_log"),
    )


@survey_job
def interview_length_model(spark: SparkSession, root: str) -> DataFrame:
    """Every listed interview with kept answer time: its total minutes and the
    minutes a regression on questionnaire version, household size, region and
    mode predicts, fitted on the interviews outside the held-out split."""
    t = SurveyTables(spark, root)
    durations = durations_per_interview(enriched_from_root(spark, root).events)
    return fit_and_predict(length_features(durations, t.interviews)).select(*LENGTH_COLUMNS)


DEFAULT_CLUSTERS = 4
PROFILE_COLUMNS = ["responsible", "interviews", "sections", "cluster", "distance"]


def interviewer_profiles(totals: DataFrame) -> DataFrame:
    """Per interviewer and section: log of the interviewer's median minutes over
    the section's median across all interviews (0 means typical).

    ``totals`` holds ``responsible``, ``interview__id``, ``section`` and
    ``minutes`` (one row per interview and section). Both medians are exact
    and skew-safe.
    """
    totals = stored(totals.where(F.col("minutes") > 0), "section-totals")
    overall = agg_with_median(totals, ["section"], "minutes", {}, median_name="_section_med")
    own = agg_with_median(
        totals,
        ["responsible", "section"],
        "minutes",
        {"_interviews": F.count(F.lit(1))},
        median_name="_own_med",
    )
    return own.join(overall, "section").select(
        "responsible",
        "section",
        "_interviews",
        F.log(F.col("_own_med") / F.col("_section_med")).alias("log_ratio"),
    )


def profile_vectors(profiles: DataFrame) -> DataFrame:
    """One row per interviewer: ``features`` with a coordinate per section
    (0 where the interviewer has no interviews in it), ``sections`` covered."""
    profiles = stored(profiles, "profiles")
    # Section titles come from the questionnaires, so they don't grow with the interviews.
    sections = sorted(r["section"] for r in profiles.select("section").distinct().collect())
    ratios = profiles.groupBy("responsible").agg(
        F.map_from_entries(F.collect_list(F.struct("section", "log_ratio"))).alias("ratio"),
        F.count(F.lit(1)).alias("sections"),
    )
    coordinates = F.transform(F.lit(sections).cast("array<string>"), lambda s: F.coalesce(F.col("ratio")[s], F.lit(0.0)))
    return ratios.select(
        "responsible", array_to_vector(coordinates).alias("features"), "sections"
    )


def cluster_profiles(
    vectors: DataFrame, k: int = DEFAULT_CLUSTERS, seed: int = SEED
) -> tuple[DataFrame, list[list[float]]]:
    """k-means over the profile vectors: each row with ``cluster`` and
    ``distance`` (Euclidean, to its centre), plus the centres."""
    vectors = stored(vectors, "profile-vectors")
    n = vectors.count()
    if n == 0:
        return vectors.withColumns(
            {"cluster": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")}
        ), []
    model = KMeans(
        k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster"
    ).fit(vectors)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    spark = vectors.sparkSession
    centre_df = spark.createDataFrame(
        [(i, c) for i, c in enumerate(centres)], "cluster int, centre array<double>"
    )
    assigned = model.transform(vectors).join(F.broadcast(centre_df), "cluster")
    diff = F.zip_with(vector_to_array("features"), F.col("centre"), lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    return assigned.withColumn("distance", distance).drop("centre"), centres


@survey_job
def interviewer_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Interviewers grouped by k-means over their per-section timing profiles:
    how much longer or shorter than usual each of them takes in each section."""
    t = SurveyTables(spark, root)
    totals = section_totals(enriched_from_root(spark, root).events).join(
        t.interviews.select("interview__id", "responsible"), "interview__id"
    )
    profiles = interviewer_profiles(totals)
    interviews = totals.groupBy("responsible").agg(
        F.count_distinct("interview__id").alias("interviews")
    )
    assigned, _ = cluster_profiles(profile_vectors(profiles))
    return (
        assigned.join(interviews, "responsible")
        .select(*PROFILE_COLUMNS)
        .orderBy("cluster", "responsible")
    )
