"""Isolation forest: path lengths on a fixed tree, exact offsets, ranking, persistence, quantiles."""

import numpy as np
import pandas as pd
import pytest

from vetting.functions.quantiles import exact_quantile
from vetting.operators.forest import IsolationForest, IsolationForestModel, average_path_length, fit_and_score


def test_average_path_length():
    c = average_path_length([0, 1, 2, 3, 256])
    assert list(c[:3]) == [0.0, 0.0, 1.0]
    assert abs(c[3] - (2 * (np.log(2) + 0.5772156649) - 4 / 3)) < 1e-12
    assert abs(c[4] - (2 * (np.log(255) + 0.5772156649) - 2 * 255 / 256)) < 1e-12


def test_hand_built_tree_scores(spark):
    # One tree: root splits feature 0 at 5; left leaf holds 1 row, right leaf 3 rows.
    nodes = pd.DataFrame({"tree_id": [0, 0, 0], "node_id": [0, 1, 2], "feature": [0, -1, -1],
                          "threshold": [5.0, 0.0, 0.0], "left_child": [1, -1, -1], "right_child": [2, -1, -1],
                          "size": [4, 1, 3], "depth": [0, 1, 1]})
    model = IsolationForestModel(nodes=nodes, features=["x"], sample_size=4, n_trees=1, contamination=0.25,
                                 seed=1, offset=-0.5)
    df = spark.createDataFrame([(1.0,), (9.0,), (None,)], "x double")
    got = [r.mean_path_length for r in model.path_lengths(df).collect()]
    c3 = float(average_path_length([3])[0])
    assert got == [1.0, 1.0 + c3, 1.0]
    scored = model.transform(df).collect()
    c4 = float(average_path_length([4])[0])
    assert abs(scored[0].anomaly_score - (-(2 ** (-1.0 / c4)) + 0.5)) < 1e-12


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(3)
    normal = rng.normal(0, 1, size=(3000, 2))
    far = np.array([[8.0, 8.0], [-9.0, 7.0], [10.0, -8.0]])
    data = np.vstack([normal, far])
    pdf = pd.DataFrame({"id": np.arange(len(data)), "a": data[:, 0], "b": data[:, 1]})
    return spark.createDataFrame(pdf)


def test_far_points_rank_first_and_about_one_percent_is_flagged(spark, planted):
    forest = IsolationForest(["a", "b"], n_trees=50, sample_size=128, contamination=0.01, seed=7, key=["id"])
    model, scored = fit_and_score(planted, forest)
    pdf = scored.toPandas().sort_values("anomaly_score")
    assert set(pdf.id.head(3)) == {3000, 3001, 3002}
    flagged = (pdf.anomaly == -1).sum()
    n = len(pdf)
    assert abs(flagged - (0.01 * (n - 1) + 1)) <= 1
    assert abs(model.offset - np.percentile(pdf.anomaly_score.to_numpy() + model.offset, 1)) < 1e-12
    assert model.nodes.groupby("tree_id").depth.max().max() <= 7


def test_same_seed_same_forest_whatever_the_partitioning(spark, planted):
    forest = IsolationForest(["a", "b"], n_trees=20, sample_size=64, contamination=0.01, seed=11, key=["id"])
    one = forest.fit(planted.coalesce(1))
    many = forest.fit(planted.repartition(6))
    cols = ["tree_id", "node_id", "feature", "threshold", "size", "depth"]
    a = one.nodes[cols].sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    b = many.nodes[cols].sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)
    assert one.offset == many.offset


def test_save_and_load_give_identical_scores(spark, planted, scratch):
    forest = IsolationForest(["a", "b"], n_trees=10, sample_size=32, contamination=0.02, seed=5, key=["id"])
    model = forest.fit(planted)
    model.save(spark, scratch)
    loaded = IsolationForestModel.load(spark, scratch)
    before = model.transform(planted).select("id", "anomaly_score", "anomaly").orderBy("id").collect()
    after = loaded.transform(planted).select("id", "anomaly_score", "anomaly").orderBy("id").collect()
    assert before == after and loaded.offset == model.offset and loaded.features == model.features


@pytest.mark.parametrize("tied", [500, 30_000])
@pytest.mark.parametrize("q", [0.0, 0.01, 0.5, 0.99, 1.0])
def test_exact_quantile_matches_numpy_also_among_ties(spark, q, tied):
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.normal(size=4000), np.full(tied, 0.25)])
    df = spark.createDataFrame(pd.DataFrame({"v": values}))
    assert exact_quantile(df, "v", q, accuracy=100) == pytest.approx(np.percentile(values, q * 100), abs=0)


def test_equal_rows_are_drawn_one_by_one(spark):
    """Half of the rows are alike; their keys still spread them over the trees."""
    df = spark.range(4000).selectExpr("id", "IF(id % 2 = 0, 0.0D, CAST(id AS DOUBLE)) AS a")
    model = IsolationForest(["a"], ["id"], n_trees=20, sample_size=64).grow(df)
    assert (model.nodes.groupby("tree_id")["size"].apply(lambda s: s[1:].max()) >= 16).all()
    with pytest.raises(ValueError):
        IsolationForest(["a"], [])


def test_ml_estimator_in_a_pipeline_and_its_persistence(spark, planted, scratch):
    from pyspark.ml import Pipeline, PipelineModel

    from vetting.operators.forest_ml import IsolationForestDetector, IsolationForestDetectorModel

    detector = IsolationForestDetector(inputCols=["a", "b"], keyCols=["id"], numTrees=10, sampleSize=32, seed=5)
    model = detector.fit(planted)
    scored = model.transform(planted).select("id", "anomaly_score", "anomaly").orderBy("id").collect()
    model.write().save(f"{scratch}/model")
    again = IsolationForestDetectorModel.load(f"{scratch}/model")
    assert again.transform(planted).select("id", "anomaly_score", "anomaly").orderBy("id").collect() == scored
    assert again.offset == model.offset and again.uid == model.uid
    assert {p.name: v for p, v in again.extractParamMap().items()} == {p.name: v for p, v in model.extractParamMap().items()}
    assert again.getOrDefault("sampleSize") == 32 and again.getOrDefault("keyCols") == ["id"]
    pipe = Pipeline(stages=[detector]).fit(planted)
    pipe.write().save(f"{scratch}/pipeline")
    for fitted in (pipe, PipelineModel.load(f"{scratch}/pipeline")):
        assert fitted.transform(planted).filter("anomaly = -1").count() == sum(1 for r in scored if r.anomaly == -1)
