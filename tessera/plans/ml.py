"""Classification jobs over ``ml_records(lab, color, value1, value2)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from py4j.protocol import Py4JJavaError

from tessera.operators import ml as M
from tessera.session import checkpoint_dir, new_output_dir
from tessera.sources.tables import read_table


def _records(spark: SparkSession, base: str) -> DataFrame:
    return M.complete_rows(read_table(spark, base, "ml_records"))


def model_path(spark: SparkSession, base: str, name: str = "tuned_pipeline") -> str:
    """Stable location, under the shared folder, of the model tuned on the tables at ``base``."""
    root = checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    tag = hashlib.sha1(os.path.abspath(base).encode("utf-8")).hexdigest()[:12]
    return os.path.join(os.path.dirname(root.rstrip("/")), "tessera-models", f"{name}-{tag}")


def formula_features(spark: SparkSession, base: str) -> DataFrame:
    df = _records(spark, base)
    return M.formula_stage().fit(df).transform(df).select(
        "lab", "color", "value1", "value2", "label", "features")


def _fit_train(spark: SparkSession, base: str):
    train, test = M.split(_records(spark, base))
    model = M.fit_classifier(train)
    return model, train, test


def train_logistic_formula(spark: SparkSession, base: str) -> DataFrame:
    model, _, test = _fit_train(spark, base)
    scored = M.with_probability(model.transform(test))
    return scored.select("lab", "color", "value1", "value2", "label", "prediction",
                         F.col("p1").alias("probability"))


def evaluate_classifier_auc(spark: SparkSession, base: str) -> DataFrame:
    model, _, test = _fit_train(spark, base)
    scored = model.transform(test).cache()
    row = (M.auc(scored, "rawPrediction"), M.auc(scored, "prediction"), scored.count())
    scored.unpersist()
    return spark.createDataFrame([row], "auc_raw DOUBLE, auc_hard DOUBLE, test_rows BIGINT")


def tune_and_save(spark: SparkSession, base: str, path: str | None = None):
    """Tune on the training split, save the tuned model (overwriting) and report."""
    train, test = M.split(_records(spark, base))
    model, candidates = M.tune(train)
    M.save(model, path or model_path(spark, base))
    return candidates, M.auc(model.transform(test))


def tune_classifier(spark: SparkSession, base: str) -> DataFrame:
    candidates, test_auc = tune_and_save(spark, base)
    out = new_output_dir(spark, "tune_classifier")
    spark.createDataFrame([("test_auc", test_auc), ], "metric STRING, value DOUBLE") \
        .coalesce(1).write.json(out)
    return spark.createDataFrame(
        candidates,
        "formula STRING, elastic_net DOUBLE, reg_param DOUBLE, validation_auc DOUBLE, chosen BOOLEAN")


def score_with_saved_model(spark: SparkSession, base: str) -> DataFrame:
    """Score every record with the saved tuned model, loaded by its own kind.

    When no model has been saved yet, the tuning job runs first and saves one.
    """
    path = model_path(spark, base)
    try:
        model = M.load_pipeline(path)
    except (Py4JJavaError, AnalysisException):
        tune_and_save(spark, base, path)
        model = M.load_pipeline(path)
    return M.prediction_columns(model.transform(_records(spark, base)))
