"""The four-topic text classifier: fit, apply, evaluate, save and reload.

Tokens: the text lower-cased and split on single white-space characters.
Features: term counts hashed into 65,536 buckets, scaled by IDF fitted on the
training rows only. Model: one binary logistic regression per topic (10
iterations at most, tolerance 1e-6, intercept, standardised, unregularised by default);
the prediction is the topic with the largest margin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, OneVsRest
from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.operators.features import NUM_FEATURES
from topicflow.operators.taxonomy import CATEGORY_NAMES, category_name
from topicflow.sources.batches import new_attempt

TEXT_COL = "all_text"
LABEL_COL = "label"


def build_pipeline(num_features: int = NUM_FEATURES, max_iter: int = 10, tol: float = 1e-6,
                   parallelism: int = 1, reg_param: float = 0.0) -> Pipeline:
    """Tokenizer -> HashingTF -> IDF -> one-vs-rest logistic regression.

    `parallelism` fits so many per-topic models at a time. Each fit is itself a
    distributed job and caches its own copy of the features, so by default only one
    copy has to fit into memory.
    """
    lr = LogisticRegression(
        maxIter=max_iter, tol=tol, fitIntercept=True, standardization=True, regParam=reg_param, elasticNetParam=0.0
    )
    return Pipeline(
        stages=[
            Tokenizer(inputCol=TEXT_COL, outputCol="words"),
            HashingTF(inputCol="words", outputCol="rawFeatures", numFeatures=num_features),
            IDF(inputCol="rawFeatures", outputCol="features", minDocFreq=0),
            OneVsRest(classifier=lr, labelCol=LABEL_COL, featuresCol="features", parallelism=parallelism),
        ]
    )


def tokenize(df: DataFrame, text_col: str = TEXT_COL, out_col: str = "words") -> DataFrame:
    """Classifier tokens: lower-cased, split on each white-space character, punctuation kept."""
    return Tokenizer(inputCol=text_col, outputCol=out_col).transform(df)


def check_classes(train: DataFrame, expected=tuple(sorted(CATEGORY_NAMES))) -> None:
    """Fail when the training rows lack one of the classes (the model would not know it)."""
    present = {int(r[0]) for r in train.select(LABEL_COL).distinct().collect() if r[0] is not None}
    missing = sorted(set(expected) - present)
    if missing:
        raise ValueError(f"training rows lack classes {missing}")


def train_classifier(train: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline on rows with `all_text` and a double `label`."""
    check_classes(train)
    return build_pipeline(**params).fit(train.select(TEXT_COL, LABEL_COL))


def fit_candidates(train: DataFrame, reg_params: Sequence[float]) -> list[PipelineModel]:
    """One fitted pipeline per L2 strength; the features, fitted once, are the same in all."""
    check_classes(train)
    rows = train.select(TEXT_COL, LABEL_COL)
    features = Pipeline(stages=build_pipeline().getStages()[:-1]).fit(rows)
    prepared = features.transform(rows).select("features", LABEL_COL).persist()
    try:
        last = [build_pipeline(reg_param=r).getStages()[-1].fit(prepared) for r in reg_params]
    finally:
        prepared.unpersist()
    return [PipelineModel([*features.stages, topics]) for topics in last]


def classify(model: PipelineModel, df: DataFrame, out_col: str = "predicted_category") -> DataFrame:
    """Add the predicted topic name; `df` needs `all_text`. Model columns are dropped."""
    scored = model.transform(df)
    return scored.withColumn(out_col, category_name(F.col("prediction").cast("int"))).drop(
        "words", "rawFeatures", "features", "rawPrediction"
    )


def evaluate(predictions: DataFrame, label: str = LABEL_COL, prediction: str = "prediction") -> DataFrame:
    """One row: rows, accuracy and test error (1 - accuracy)."""
    hit = (F.col(label) == F.col(prediction)).cast("double")
    acc = F.avg(hit)
    return predictions.agg(F.count(F.lit(1)).alias("rows"), acc.alias("accuracy"), (F.lit(1.0) - acc).alias("test_error"))


# Loaded pipelines by (application, saved folder); a saved version never changes.
_LOADED: dict[tuple[str, str], PipelineModel] = {}


def save_model(model: PipelineModel, path: str, tables: dict[str, DataFrame] | None = None) -> str:
    """Save the fitted pipeline as the newest version under `path`; returns its folder.

    `tables` are stored with it, each in a folder of its name.

    Loading `path` takes the newest version, so a save supersedes the last model without
    deleting it. The version is listed once all of its stages are written; one whose save
    broke off is never loaded.
    """
    spark = SparkSession.getActiveSession()
    version = new_attempt()
    target = f"{path.rstrip('/')}/version={version}"
    model.write().save(target)
    for name, table in (tables or {}).items():
        table.write.parquet(f"{target}/{name}")
    spark.range(1).select(F.lit(version).alias("complete")).write.mode("append").parquet(f"{path.rstrip('/')}/complete")
    _LOADED[(spark.sparkContext.applicationId, target)] = model
    return target


def model_versions(path: str) -> list[str]:
    """Completely saved versions under `path`, oldest first."""
    try:
        listed = SparkSession.getActiveSession().read.schema("complete string").parquet(f"{path.rstrip('/')}/complete")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return []
        raise
    return sorted(r["complete"] for r in listed.collect())


def load_model(path: str) -> PipelineModel:
    """The newest version saved under `path` (or the model saved at `path` itself).

    Versions are immutable, so a version already loaded in this application is
    reused instead of being read again.
    """
    return load_version(path)[0]


def load_version(path: str) -> tuple[PipelineModel, str]:
    """The newest model under `path` and the name of its version, which grows with time.

    A model that was saved at `path` itself has no version; its name is empty.
    """
    version = (model_versions(path) or [""])[-1]
    folder = f"{path.rstrip('/')}/version={version}" if version else path
    key = (SparkSession.getActiveSession().sparkContext.applicationId, folder)
    if key not in _LOADED:
        _LOADED[key] = PipelineModel.load(folder)
    return _LOADED[key], version
