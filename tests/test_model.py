"""The topic classifier: accuracy floor on held-out rows, class check, reload, and
features that agree with the fitted pipeline's own stages."""

import pytest
from pyspark.ml.feature import HashingTF, IDF
from pyspark.sql import functions as F

from topicflow.functions.text import classifier_tokens
from topicflow.operators import classifier as CL
from topicflow.operators import features as FT
from topicflow.plans.classification import training_job, training_rows
from topicflow.session import read_table


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    tables = f"{data_dir}/sf0.01"
    path = str(tmp_path_factory.mktemp("model") / "topic-classifier")
    metrics = training_job(read_table(spark, tables, "archive"), read_table(spark, tables, "taxonomy"), path).first()
    return tables, path, metrics


def test_accuracy_floor_and_complete_split(spark, trained):
    tables, _, metrics = trained
    assert metrics.accuracy >= 0.9
    assert abs(metrics.test_error - (1 - metrics.accuracy)) < 1e-12
    assert metrics.train_rows + metrics.test_rows == read_table(spark, tables, "archive").count()


def test_reloaded_model_predicts_the_same(spark, trained, tmp_path):
    from pyspark.ml import PipelineModel
    from topicflow.operators.curate import train_test_split

    tables, path, _ = trained
    rows = train_test_split(training_rows(read_table(spark, tables, "archive"), read_table(spark, tables, "taxonomy")), 0.8, 0)
    fitted = CL.train_classifier(rows.where("side = 'train'"))
    folder = CL.save_model(fitted, str(tmp_path / "m"))
    fresh = PipelineModel.load(folder)
    test = rows.where("side = 'test'")
    a = CL.classify(fitted, test).select("id", "prediction").collect()
    b = CL.classify(fresh, test).select("id", "prediction").collect()
    assert a == b
    names = {r.predicted_category for r in CL.classify(CL.load_model(path), test).collect()}
    assert names <= {"sport", "ent", "pol", "oth"}


def test_missing_class_fails(spark):
    df = spark.createDataFrame([("a b", 0.0), ("c d", 1.0)], "all_text string, label double")
    with pytest.raises(ValueError):
        CL.check_classes(df)


def test_idf_and_tfidf_match_mllib(spark, data_dir):
    served = read_table(spark, f"{data_dir}/sf0.01", "served").select("id", "all_text").dropDuplicates(["id"])
    docs = served.where(F.col("all_text").isNotNull())
    tf = FT.hashed_term_counts(docs)
    idf = {r.bucket: (r.doc_freq, r.idf) for r in FT.idf_weights(tf, docs).collect()}
    words = docs.select(classifier_tokens("all_text").alias("w"))
    fitted = IDF(inputCol="v", outputCol="x").fit(HashingTF(inputCol="w", outputCol="v", numFeatures=1 << 16).transform(words))
    ml_idf, ml_df = fitted.idf.toArray(), fitted.docFreq
    for bucket, (doc_freq, weight) in idf.items():
        assert doc_freq == ml_df[bucket]
        assert abs(weight - ml_idf[bucket]) < 1e-12
    weights = FT.tfidf_vectors(tf, FT.idf_weights(tf, docs))
    sums = tf.groupBy("id").agg(F.sum("tf").alias("n")).join(
        docs.select("id", F.size(classifier_tokens("all_text")).alias("tokens")), "id")
    assert sums.where(F.col("n") != F.col("tokens")).count() == 0
    assert weights.count() == tf.count()


def test_prediction_drift_counts_add_up(spark, data_dir):
    from topicflow.plans.classification import prediction_drift

    tables = f"{data_dir}/sf0.01"
    rows = prediction_drift(spark, tables).collect()
    served = read_table(spark, tables, "served").dropDuplicates(["id"]).where("predicted_category IS NOT NULL")
    assert sum(r.posts for r in rows) == served.count()
    assert all(0 <= r.changed <= r.posts for r in rows)


def test_idf_is_fitted_on_training_rows_only(trained):
    _, path, metrics = trained
    idf_stage = CL.load_model(path).stages[2]
    assert idf_stage.numDocs == metrics.train_rows


def test_one_copy_of_the_features_is_cached_at_a_time():
    """Topics that are trained together would each keep a copy of all features in memory."""
    assert CL.build_pipeline().getStages()[-1].getParallelism() == 1
