"""Train the rider return model on early cohorts and score later new riders."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..operators import model
from ..sources import storage, tables

TRAIN_FIRST, TRAIN_LAST = "2025-04-01", "2025-04-21"
SCORE_FIRST, SCORE_LAST = "2025-04-22", "2025-05-05"


def _between(df: DataFrame, first, last) -> DataFrame:
    return df.where(F.col("first_day").between(F.lit(as_date(first)), F.lit(as_date(last))))


def train_and_store(
    spark: SparkSession, tables_dir: str, model_path: str, first=TRAIN_FIRST, last=TRAIN_LAST
) -> PipelineModel:
    """Fit on new riders first seen from ``first`` to ``last`` and save the model."""
    trips = tables.trips(spark, tables_dir)
    riders = _between(model.first_days(trips, tables.registry_table(spark, tables_dir)), first, last)
    training = model.first_day_features(trips, riders).join(model.return_labels(trips, riders), "user_id")
    # the scaler and the regression both pass over the training rows; keep them
    # instead of rebuilding the features (a lost block is recomputed)
    training = training.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = model.fit(training)
    finally:
        training.unpersist()
    fitted.write().overwrite().save(model_path)
    return fitted


def score_riders(
    spark: SparkSession, tables_dir: str, fitted: PipelineModel, first=SCORE_FIRST, last=SCORE_LAST
) -> DataFrame:
    """``user_id, first_day, p_return`` for new riders first seen from ``first`` to ``last``."""
    trips = tables.trips(spark, tables_dir)
    riders = _between(model.first_days(trips, tables.registry_table(spark, tables_dir)), first, last)
    return model.score(fitted, model.first_day_features(trips, riders))


def return_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the early cohorts, store the model, reload it and score the later cohorts."""
    path = storage.fresh_location(spark, "rider-return-model")
    train_and_store(spark, tables_dir, path)
    return score_riders(spark, tables_dir, PipelineModel.load(path))


def labels_for(spark: SparkSession, tables_dir: str, first=SCORE_FIRST, last=SCORE_LAST) -> DataFrame:
    """True labels of the scored riders (for measuring the model, never output by it)."""
    trips = tables.trips(spark, tables_dir)
    riders = _between(model.first_days(trips, tables.registry_table(spark, tables_dir)), first, last)
    return model.return_labels(trips, riders)
