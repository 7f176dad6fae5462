import random

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from sluice.operators import learning as L
from sluice.plans import learning as plans


def _brute_weighted_precision(pairs):
    n = len(pairs)
    total = 0.0
    for c in {t for t, _ in pairs}:
        n_c = sum(1 for t, _ in pairs if t == c)
        p_c = sum(1 for _, p in pairs if p == c)
        t_c = sum(1 for t, p in pairs if t == c and p == c)
        total += (n_c / n) * (t_c / p_c if p_c else 0.0)
    return total


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_weighted_precision_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    pairs = [(rng.randint(0, 4), rng.randint(0, 6)) for _ in range(200)]
    pairs.append((9, 8))  # a class that is never predicted, and a prediction that is never a target
    df = spark.createDataFrame(pairs, "target int, prediction int")
    row = L.weighted_precision(df).collect()[0]
    assert row["rows"] == len(pairs)
    assert row["weighted_precision"] == pytest.approx(_brute_weighted_precision(pairs))


def test_perfect_predictions_score_one(spark):
    df = spark.createDataFrame([(i % 3, i % 3) for i in range(30)], "target int, prediction int")
    assert L.weighted_precision(df).collect()[0]["weighted_precision"] == pytest.approx(1.0)


def test_label_index_agrees_with_string_indexer(spark):
    rows = [(1,)] * 5 + [(2,)] * 3 + [(10,)] * 3 + [(3,)] * 1
    df = spark.createDataFrame(rows, "target int")
    ours = {r["target"]: r["label_index"] for r in L.label_index(df).collect()}
    model = StringIndexer(inputCol="target", outputCol="label", stringOrderType="frequencyDesc").fit(df)
    theirs = {int(v): float(i) for i, v in enumerate(model.labels)}
    assert ours == theirs == {1: 0.0, 10: 1.0, 2: 2.0, 3: 3.0}


def test_pairing_ignores_order_and_drops_incomplete(spark):
    pixels = spark.createDataFrame([(1, 5, 6), (2, None, 1), (3, 7, 8), (4, 0, 0)], "image_id bigint, pixel1 int, pixel2 int")
    labels = spark.createDataFrame([(3, 1), (1, 0), (2, 1), (4, None), (9, 2)], "image_id bigint, target int")
    got = sorted(tuple(r) for r in L.training_table(pixels.repartition(3), labels.repartition(2), n_pixels=2).collect())
    assert got == [(1, 0, [5, 6]), (3, 1, [7, 8])]


def test_split_is_stable_and_near_seventy_percent(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "image_id")
    a = ids.withColumn("s", L.split_side("image_id"))
    b = ids.repartition(7).withColumn("s", L.split_side("image_id"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.filter(F.col("s") == "train").count() / 20000
    assert 0.68 <= share <= 0.72


def _learnable(spark, n=600):
    # A made-up two-pixel task the tree can learn: the class is which pixel is brighter.
    rng = random.Random(7)
    rows = []
    for i in range(n):
        a, b = rng.randint(0, 255), rng.randint(0, 255)
        rows.append((i, 1 if a > b else 0, [a, b, rng.randint(0, 255)]))
    return spark.createDataFrame(rows, "image_id bigint, target int, features array<int>")


def test_tree_learns_and_predicts_targets(spark):
    table = L.to_vectors(L.with_split(_learnable(spark)))
    train, test = table.filter("split = 'train'"), table.filter("split = 'test'")
    pipeline, _ = L.tree_pipeline(depth=5)
    model = pipeline.fit(train)
    pred = L.predict_targets(model, test)
    acc = pred.filter(F.col("prediction") == F.col("target")).count() / pred.count()
    assert acc > 0.8
    assert {r["prediction"] for r in pred.select("prediction").distinct().collect()} <= {0, 1}


def test_tuning_reports_each_depth_once(spark):
    table = L.to_vectors(_learnable(spark, 300))
    scores = L.depth_scores(L.tune_depth(table, depths=(1, 4)))
    assert [d for d, _, _ in scores] == [1, 4]
    assert sum(1 for *_, best in scores if best) == 1
    assert scores[1][1] > scores[0][1]
    again = L.depth_scores(L.tune_depth(table.repartition(5), depths=(1, 4)))
    assert again == scores


def test_folds_are_balanced(spark):
    ids = spark.range(0, 9000).withColumnRenamed("id", "image_id")
    sizes = [r["count"] for r in ids.groupBy(L.fold_of("image_id")).count().collect()]
    assert len(sizes) == 3 and all(2800 <= n <= 3200 for n in sizes)


def test_jobs_on_tables(spark, sf001):
    preds = plans.fit_decision_tree(spark, sf001)
    test_rows = plans.split_train_test(spark, sf001).filter("split = 'test'").count()
    assert preds.count() == test_rows
    targets = {r["target"] for r in plans.digit_training_table(spark, sf001).select("target").distinct().collect()}
    assert {r["prediction"] for r in preds.select("prediction").distinct().collect()} <= targets


def test_training_job_acceptance(spark, data_root, tmp_out):
    root = f"{data_root}/sf0.1"
    model, params, test = plans.train_classifier_job(spark, root, f"{tmp_out}/model")
    got = dict((r["param"], r["value"]) for r in params.collect())
    assert got["max_depth"] in {"5", "10", "15"}
    assert (got["impurity"], got["max_bins"], got["min_instances_per_node"], got["min_info_gain"]) == ("gini", "32", "1", "0.0")
    train, _ = plans._sides(spark, root)
    scores = L.depth_scores(L.tune_depth(train))
    assert int(got["max_depth"]) == next(d for d, _, best in scores if best)
    assert max(m for _, m, _ in scores) >= 0.6
    scored = L.predict_targets(model, test).select("target", "prediction")
    result = L.weighted_precision(scored).collect()[0]
    assert result["rows"] == test.count() >= 150
    assert result["weighted_precision"] >= 0.6
    from pyspark.ml import PipelineModel

    assert PipelineModel.load(f"{tmp_out}/model").stages[0].labels == model.stages[0].labels
    reloaded = plans.score_holdout_job(spark, root, f"{tmp_out}/model").collect()[0]
    assert (reloaded["test_rows"], reloaded["weighted_precision"]) == (result["rows"], result["weighted_precision"])
