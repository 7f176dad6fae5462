"""Digit classification jobs: training table, label index, split, one tree,
depth tuning, the whole training job and the holdout score."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import learning as L
from sluice.session import scratch_dir
from sluice.sources.tables import read_table


def digit_training_table(spark: SparkSession, root: str) -> DataFrame:
    return L.training_table(read_table(spark, root, "digit_pixels"), read_table(spark, root, "digit_labels"))


def index_digit_labels(spark: SparkSession, root: str) -> DataFrame:
    return L.label_index(digit_training_table(spark, root))


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    return L.with_split(digit_training_table(spark, root)).select("image_id", "split")


def _sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    table = L.to_vectors(L.with_split(digit_training_table(spark, root)))
    columns = ["image_id", "target", "vector"]
    return table.filter(F.col("split") == "train").select(*columns), table.filter(F.col("split") == "test").select(*columns)


PREDICTIONS = "image_id bigint, target int, prediction int"
DEPTH_SCORES = "max_depth int, mean_weighted_precision double, is_best boolean"
PARAMS = "param string, value string"


def fit_decision_tree(spark: SparkSession, root: str) -> DataFrame:
    """One default tree (depth 5) fitted on the train side; test predictions.
    With no complete labelled training image there is nothing to fit."""
    train, test = _sides(spark, root)
    if train.isEmpty():
        return spark.createDataFrame([], PREDICTIONS)
    pipeline, _ = L.tree_pipeline(depth=5)
    model = pipeline.fit(train)
    return L.predict_targets(model, test).select("image_id", "target", "prediction")


def tune_tree_depth(spark: SparkSession, root: str) -> DataFrame:
    train, _ = _sides(spark, root)
    if train.isEmpty():
        return spark.createDataFrame([], DEPTH_SCORES)
    scores = L.depth_scores(L.tune_depth(train))
    return spark.createDataFrame(scores, DEPTH_SCORES)


def train_classifier_job(spark: SparkSession, root: str, model_path: str):
    """Pair, split, tune the depth with the winner refitted on the whole train side,
    save the fitted pipeline (label indexing included) at ``model_path`` and
    return (model, parameter table, test side); the model is None when no
    complete labelled training image exists."""
    train, test = _sides(spark, root)
    if train.isEmpty():
        return None, spark.createDataFrame([], PARAMS), test
    model = L.tune_depth(train).bestModel  # refitted on the whole train side
    model.write().save(model_path)
    params = spark.createDataFrame(L.tree_params(model), PARAMS)
    return model, params, test


def train_classifier(spark: SparkSession, root: str) -> DataFrame:
    _, params, _ = train_classifier_job(spark, root, scratch_dir(spark, "digit-model"))
    return params


def score_with_model(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Test rows and the weighted precision of ``model`` on them."""
    scored = L.predict_targets(model, test).select("target", "prediction")
    return L.weighted_precision(scored).select(F.col("rows").alias("test_rows"), "weighted_precision")


def score_holdout_job(spark: SparkSession, root: str, model_path: str) -> DataFrame:
    """Score the held-out images with the pipeline a training run saved at
    ``model_path`` (label indexing included), without training again."""
    _, test = _sides(spark, root)
    return score_with_model(PipelineModel.load(model_path), test)


def score_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Score every test image once with the tuned, refitted model."""
    model, _, test = train_classifier_job(spark, root, scratch_dir(spark, "digit-model"))
    if model is None:
        return spark.createDataFrame([(test.count(), None)], "test_rows bigint, weighted_precision double")
    return score_with_model(model, test)


def label_new_images(spark: SparkSession, root: str) -> DataFrame:
    """Predicted targets of the images without a label, from the tuned model. Images
    with a missing pixel have none."""
    pixels, labels = read_table(spark, root, "digit_pixels"), read_table(spark, root, "digit_labels")
    model, _, _ = train_classifier_job(spark, root, scratch_dir(spark, "digit-model"))
    new = L.unlabelled(pixels, labels)
    if model is None:
        return new.select("image_id", F.lit(None).cast("int").alias("prediction"))
    whole = F.forall("features", lambda x: x.isNotNull())
    predicted = L.predict_targets(model, new.where(whole)).select("image_id", "prediction")
    return predicted.unionByName(new.where(~whole).select("image_id", F.lit(None).cast("int").alias("prediction")))
