"""Classification with formula features: pipelines, evaluation, tuning and persistence.

Formula stage, logistic regression and evaluator are those of ``pyspark.ml``.  Each is fitted
after the data is split, so no statistic of held-out rows leaks into fitting.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import RFormula, StringIndexer, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# the default formula: every column, plus colour interactions with both values
FORMULA = "lab ~ . + color:value1 + color:value2"
# tuning candidates: formulas, elastic-net mixing and regularization strength
TUNE_FORMULAS = ("lab ~ . + color:value1", "lab ~ . + color:value1 + color:value2")
TUNE_ELASTIC_NET = (0.0, 0.5, 1.0)
TUNE_REG_PARAM = (0.1, 2.0)


def formula_stage(formula: str = FORMULA, handle_invalid: str = "error") -> RFormula:
    return RFormula(formula=formula, labelCol="label", featuresCol="features",
                    handleInvalid=handle_invalid)


def on_indexed_label(formula: str) -> str:
    """The same formula over a numeric ``label`` column indexed from ``lab``.

    ``lab ~ . + t`` becomes ``label ~ . - lab + t``: the expansion of ``.`` is unchanged,
    and the label is no longer indexed by the formula stage.
    """
    response, terms = (part.strip() for part in formula.split("~", 1))
    if response != "lab":
        raise ValueError(f"formula must predict lab: {formula}")
    return f"label ~ {terms} - lab"


def label_stage() -> StringIndexer:
    """``lab`` indexed by descending frequency (ties alphabetical): the commoner label is 0."""
    return StringIndexer(inputCol="lab", outputCol="label", stringOrderType="frequencyDesc")


def complete_rows(df: DataFrame) -> DataFrame:
    return df.na.drop(how="any")


def split(df: DataFrame, train: float = 0.7, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    a, b = df.randomSplit([train, 1.0 - train], seed=seed)
    return a, b


def fit_features(train: DataFrame, formula: str = FORMULA) -> PipelineModel:
    """Label index and formula features learned from ``train``; adds ``label`` and ``features``.

    Rows scored later may hold colours that training never saw.  The formula stage keeps them by
    giving the colour and its interactions one slot more each; those slots are cut off again, so
    the vector is the one :func:`formula_stage` gives and an unseen colour is all zeros in it.
    """
    label = label_stage().fit(train)
    stage = formula_stage(on_indexed_label(formula), "keep").setFeaturesCol("all_slots")
    indexed = label.transform(train)
    wide = stage.fit(indexed)
    described = wide.transform(indexed).schema["all_slots"].metadata["ml_attr"]["attrs"]
    names = [a["name"] for a in sorted((a for kind in described.values() for a in kind), key=lambda a: a["idx"])]
    seen = [i for i, name in enumerate(names) if "__unknown" not in name]
    rarest = max(i for i in seen if names[i].startswith("color_") and ":" not in names[i])
    slots = VectorSlicer(inputCol="all_slots", outputCol="features", indices=[i for i in seen if i != rarest])
    return PipelineModel([label, wide, slots])


def fit_classifier(train: DataFrame, formula: str = FORMULA, **settings: float) -> PipelineModel:
    """Formula features, then a logistic regression with ``settings``."""
    features = fit_features(train, formula)
    return PipelineModel([*features.stages, LogisticRegression(**settings).fit(features.transform(train))])


def with_probability(scored: DataFrame) -> DataFrame:
    """Add ``p1``, the predicted probability of label 1.0."""
    return scored.withColumn("p1", vector_to_array("probability")[1])


def auc(scored: DataFrame, score_col: str = "rawPrediction") -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored)


def tune(train: DataFrame, ratio: float = 0.75, seed: int = 42,
         formulas: Sequence[str] = TUNE_FORMULAS, elastic_net: Sequence[float] = TUNE_ELASTIC_NET,
         reg_param: Sequence[float] = TUNE_REG_PARAM) -> tuple[PipelineModel, list[tuple[str, float, float, float, bool]]]:
    """The best candidate by validation AUC, refitted on all of ``train``, and every candidate's
    (formula, elastic_net, reg_param, validation_auc, chosen); the first best is chosen.

    Features are fitted once per formula on the fitting part; the regressions on them are
    fitted concurrently.
    """
    settings = list(product(elastic_net, reg_param))
    fitting, validation = split(train, ratio, seed)
    areas: list[float] = []
    for formula in formulas:
        features = fit_features(fitting, formula)
        ready, check = (features.transform(part).select("label", "features").persist() for part in (fitting, validation))

        def area(setting: tuple[float, float]) -> float:
            model = LogisticRegression(elasticNetParam=setting[0], regParam=setting[1]).fit(ready)
            return auc(model.transform(check))

        with ThreadPool(len(settings)) as pool:
            areas += pool.map(inheritable_thread_target(train.sparkSession)(area), settings)
        ready.unpersist()
        check.unpersist()
    tried = list(product(formulas, settings))
    best = areas.index(max(areas))
    formula, (mixing, strength) = tried[best]
    model = fit_classifier(train, formula, elasticNetParam=mixing, regParam=strength)
    return model, [(f, *s, a, i == best) for i, ((f, s), a) in enumerate(zip(tried, areas))]


def save(model, path: str) -> None:
    """Save, replacing whatever is at ``path``."""
    model.write().overwrite().save(path)


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def prediction_columns(scored: DataFrame) -> DataFrame:
    return with_probability(scored).select(
        "lab", "color", "value1", "value2", "prediction", F.col("p1").alias("probability"))
