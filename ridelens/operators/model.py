"""Will a new rider come back within a week? A model from first-day behaviour.

New riders are non-null ids absent from the carried registry; a rider's
first day is the date of its earliest trip start. Features use only the
trips that started on that first day and only id-free attributes of them;
the label is whether the rider has a trip dated 1 to 7 days later. Training
and scoring run as Spark ML pipelines, so features, fitting and scoring are
distributed like every other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import skew_aware_lookup

FEATURES = [
    "n_trips",
    "n_round_trips",
    "n_stations",
    "mean_log_duration",
    "max_log_duration",
    "is_subscriber",
    "has_zip",
    "first_hour",
    "is_weekend",
    "commute_share",
]

# How many days after the first day a return still counts.
RETURN_WINDOW_DAYS = 7


def first_days(trips: DataFrame, carried_ids: DataFrame) -> DataFrame:
    """``user_id, first_day`` of every new rider."""
    firsts = (
        trips.where(F.col("user_id").isNotNull() & F.col("start_timestamp").isNotNull())
        .groupBy("user_id")
        .agg(F.to_date(F.min("start_timestamp")).alias("first_day"))
    )
    known = carried_ids.select("user_id").where(F.col("user_id").isNotNull())
    return firsts.join(known, "user_id", "left_anti")


def first_day_features(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Per new rider, features from the trips that started on its first day."""
    timed = trips.where(F.col("start_timestamp").isNotNull())
    day_trips = skew_aware_lookup(timed, riders.select("user_id", "first_day"), "user_id", "inner").where(
        F.to_date("start_timestamp") == F.col("first_day")
    )
    kind = F.lower(F.trim(F.col("subscriber_type")))
    hour = F.hour("start_timestamp")
    commute = hour.between(7, 9) | hour.between(16, 18)
    log_duration = F.log1p(F.greatest(F.col("duration_sec"), F.lit(0.0)))
    return day_trips.groupBy("user_id", "first_day").agg(
        F.count(F.lit(1)).cast("double").alias("n_trips"),
        F.sum((F.col("start_station_id") == F.col("end_station_id")).cast("int")).cast("double").alias("n_round_trips"),
        F.count_distinct("start_station_id").cast("double").alias("n_stations"),
        F.coalesce(F.avg(log_duration), F.lit(0.0)).alias("mean_log_duration"),
        F.coalesce(F.max(log_duration), F.lit(0.0)).alias("max_log_duration"),
        F.max((kind == F.lit("subscriber")).cast("double")).alias("is_subscriber"),
        F.max(F.col("zip_code").isNotNull().cast("double")).alias("has_zip"),
        F.min(hour).cast("double").alias("first_hour"),
        F.max(F.dayofweek("first_day").isin(1, 7).cast("double")).alias("is_weekend"),
        F.avg(commute.cast("double")).alias("commute_share"),
    ).fillna(0.0, subset=FEATURES)


def return_labels(trips: DataFrame, riders: DataFrame, window_days: int = RETURN_WINDOW_DAYS) -> DataFrame:
    """``user_id, label``: 1 when the rider has a trip dated 1 to ``window_days`` after its first day."""
    later = (
        trips.where(F.col("start_timestamp").isNotNull())
        .select("user_id", F.to_date("start_timestamp").alias("d"))
        .distinct()
        .join(riders, "user_id")
        .where(F.datediff("d", "first_day").between(1, window_days))
        .select("user_id")
        .distinct()
        .withColumn("returned", F.lit(1.0))
    )
    return riders.join(later, "user_id", "left").select(
        "user_id", F.coalesce(F.col("returned"), F.lit(0.0)).alias("label")
    )


def pipeline() -> Pipeline:
    """Standardized features into a regularized logistic regression."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )


def fit(training: DataFrame) -> PipelineModel:
    """Fit the pipeline on rows with ``FEATURES`` and ``label``."""
    return pipeline().fit(training)


def score(model: PipelineModel, riders: DataFrame) -> DataFrame:
    """``user_id, first_day, p_return`` for rows with ``FEATURES``."""
    scored = model.transform(riders)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("user_id", "first_day", p.alias("p_return"))
