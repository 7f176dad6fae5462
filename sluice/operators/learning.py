"""Decision-tree classification of labelled images on MLlib.

Features and labels are paired by a real key (never by position); the split
is a keyed hash so it does not depend on partitioning; label indexing, vector
assembly and the tree live in one Pipeline so every fit (including each
cross-validation fold) indexes labels from its own training rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIXELS = 784
SEED = 42
DEPTHS = (5, 10, 15)
FOLDS = 3


def pixel_columns(n: int = PIXELS) -> list[str]:
    return [f"pixel{i}" for i in range(1, n + 1)]


def packed_pixels(pixels: DataFrame, n_pixels: int = PIXELS) -> DataFrame:
    """Images with their pixels packed in order."""
    return pixels.select(
        F.col("image_id").cast("bigint").alias("image_id"),
        F.array(*[F.col(c).cast("int") for c in pixel_columns(n_pixels)]).alias("features"),
    )


def unlabelled(pixels: DataFrame, labels: DataFrame, n_pixels: int = PIXELS) -> DataFrame:
    """Images without a label, or with a null one, with their pixels packed."""
    return packed_pixels(pixels, n_pixels).join(labels.where("target is not null").select("image_id"), "image_id", "left_anti")


def training_table(pixels: DataFrame, labels: DataFrame, n_pixels: int = PIXELS) -> DataFrame:
    """Images paired with their labels on ``image_id``; rows with a null
    target or any null pixel are left out; pixels packed in order."""
    packed = packed_pixels(pixels, n_pixels).filter(F.forall("features", lambda x: x.isNotNull()))
    targets = labels.select(F.col("image_id").cast("bigint").alias("image_id"), F.col("target").cast("int").alias("target"))
    return packed.join(targets.filter(F.col("target").isNotNull()), "image_id").select("image_id", "target", "features")


def label_index(table: DataFrame, target: str = "target") -> DataFrame:
    """Class index per distinct target: most frequent first, ties by the
    target's decimal text. The window runs over one row per class."""
    counts = table.groupBy(target).agg(F.count(F.lit(1)).alias("count"))
    order = Window.orderBy(F.desc("count"), F.col(target).cast("string"))
    return counts.select(
        target, (F.row_number().over(order) - 1).cast("double").alias("label_index"), "count"
    )


def _unit_hash(key: Column | str, salt: str) -> Column:
    """A number in [0, 1) from the md5 of '<key>:<salt>'."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat_ws(":", k.cast("string"), F.lit(salt)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(1 << 32))


def split_side(key: Column | str, seed: int = SEED, train_weight: float = 0.7) -> Column:
    """'train' or 'test' from a hash of the key and the seed alone, so reruns,
    repartitioning and reordering give the same split."""
    return F.when(_unit_hash(key, str(seed)) < F.lit(train_weight), "train").otherwise("test")


def fold_of(key: Column | str, folds: int = FOLDS, seed: int = SEED) -> Column:
    """Cross-validation fold 0..folds-1 from a hash of the key and seed."""
    return F.floor(_unit_hash(key, f"fold:{seed}") * folds).cast("int")


def with_split(table: DataFrame, seed: int = SEED) -> DataFrame:
    return table.withColumn("split", split_side("image_id", seed))


def to_vectors(table: DataFrame) -> DataFrame:
    """Add ``vector``: the pixel list as an MLlib dense vector."""
    return table.withColumn("vector", array_to_vector(F.transform("features", lambda x: x.cast("double"))))


def tree_pipeline(depth: int = 5, seed: int = SEED) -> tuple[Pipeline, DecisionTreeClassifier]:
    """Index labels (most frequent first) and fit a gini tree with 32 bins
    on ``vector``."""
    # Targets unseen by a fit (possible in small cross-validation folds) get
    # their own index instead of failing the scoring.
    indexer = StringIndexer(
        inputCol="target", outputCol="label", stringOrderType="frequencyDesc", handleInvalid="keep"
    )
    tree = DecisionTreeClassifier(
        labelCol="label", featuresCol="vector", impurity="gini", maxDepth=depth, maxBins=32, seed=seed
    )
    return Pipeline(stages=[indexer, tree]), tree


def predict_targets(model: PipelineModel, table: DataFrame) -> DataFrame:
    """Predictions as target values (not class indices)."""
    labels = model.stages[0].labels
    scored = model.transform(to_vectors(table) if "vector" not in table.columns else table)
    back = IndexToString(inputCol="prediction", outputCol="predicted_target", labels=labels)
    return back.transform(scored).withColumn("prediction", F.col("predicted_target").cast("int"))


def weighted_precision(df: DataFrame, target: str = "target", prediction: str = "prediction") -> DataFrame:
    """One row: rows, and the sum over true classes c of (n_c / N) *
    precision_c, precision_c = t_c / p_c (0 when c is never predicted).

    One scan: every row adds to its true class (n, t) and to its predicted
    class (p), then one per-class aggregation (partial, map-side) and a
    final one-row aggregation over the classes.
    """
    hit = (F.col(prediction) == F.col(target)).cast("long")
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    contributions = F.array(
        F.struct(F.col(target).alias("c"), one.alias("n"), F.coalesce(hit, zero).alias("t"), zero.alias("p")),
        F.struct(F.col(prediction).alias("c"), zero.alias("n"), zero.alias("t"), one.alias("p")),
    )
    per_class = (
        df.select(F.explode(contributions).alias("e"))
        .groupBy(F.col("e.c").alias("c"))
        .agg(F.sum("e.n").alias("n_c"), F.sum("e.t").alias("t_c"), F.sum("e.p").alias("p_c"))
        .filter(F.col("n_c") > 0)
    )
    precision = F.when(F.col("p_c") > 0, F.col("t_c") / F.col("p_c")).otherwise(F.lit(0.0))
    return per_class.agg(
        F.sum("n_c").cast("bigint").alias("rows"),
        (F.sum(F.col("n_c") * precision) / F.sum("n_c")).alias("weighted_precision"),
    )


def tune_depth(
    train: DataFrame,
    depths: Sequence[int] = DEPTHS,
    folds: int = FOLDS,
    seed: int = SEED,
    parallelism: int = 3,
    key: str = "image_id",
) -> CrossValidatorModel:
    """Three-fold cross-validation of the tree depth, scoring weighted
    precision on label indices. The grid is bound to the tree inside the
    pipeline, so each grid point really changes the fitted depth. Folds come
    from a hash of ``key``, so they do not depend on how rows are laid out."""
    pipeline, tree = tree_pipeline(seed=seed)
    grid = ParamGridBuilder().addGrid(tree.maxDepth, list(depths)).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="weightedPrecision")
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        numFolds=folds,
        seed=seed,
        parallelism=parallelism,
        foldCol="_fold",
    )
    # Folds are sampled from the input once per fold and every grid point
    # scans them; keep the input computed once while the search runs.
    kept = train.withColumn("_fold", fold_of(key, folds, seed)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cv.fit(kept)
    finally:
        kept.unpersist()


def depth_scores(cv: CrossValidatorModel) -> list[tuple[int, float, bool]]:
    """(depth, mean weighted precision, is best); ties go to the smaller depth."""
    depths = [next(v for p, v in m.items() if p.name == "maxDepth") for m in cv.getEstimatorParamMaps()]
    pairs = sorted(zip(depths, cv.avgMetrics))
    best = max(pairs, key=lambda p: (p[1], -p[0]))[0]
    return [(int(d), float(m), d == best) for d, m in pairs]


def tree_params(model: PipelineModel) -> list[tuple[str, str]]:
    """Parameters of the fitted tree as (name, text value)."""
    tree = model.stages[-1]
    return [
        ("max_depth", str(tree.getOrDefault("maxDepth"))),
        ("impurity", str(tree.getOrDefault("impurity"))),
        ("max_bins", str(tree.getOrDefault("maxBins"))),
        ("min_instances_per_node", str(tree.getOrDefault("minInstancesPerNode"))),
        ("min_info_gain", str(float(tree.getOrDefault("minInfoGain")))),
    ]
