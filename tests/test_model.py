"""The rider return model: early cohorts only in training, useful ranking on later ones."""

from __future__ import annotations

from conftest import data_dir
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ridelens.plans import model


def test_held_out_auc_and_stored_model(spark, scratch):
    d = data_dir("sf0.01")
    path = f"{scratch}/model"
    model.train_and_store(spark, d, path)
    scores = model.score_riders(spark, d, PipelineModel.load(path))
    assert scores.columns == ["user_id", "first_day", "p_return"]
    bounds = scores.agg(F.min("first_day"), F.max("first_day"), F.min("p_return"), F.max("p_return")).first()
    assert str(bounds[0]) >= "2025-04-22" and str(bounds[1]) <= "2025-05-05"
    assert 0.0 <= bounds[2] and bounds[3] <= 1.0
    joined = scores.join(model.labels_for(spark, d), "user_id")
    assert joined.count() == scores.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_return", labelCol="label").evaluate(joined)
    assert auc >= 0.65
