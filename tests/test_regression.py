import math

import numpy as np

from comparison import assert_same_rows, duck_rows, spark_rows
from corvid.operators import regression as ops
from corvid.plans import regression as plans


def test_linear_fit_matches_closed_form(spark, sf_tiny):
    train = plans.readings(spark, sf_tiny).where("not is_test")
    model = ops.fit_linear(train, 0.15)
    b, w = ops.ridge_weights(train.agg(*ops.moment_aggregates()).first().asDict(), 0.15)
    assert math.isclose(model.stages[-1].intercept, b, rel_tol=1e-8)
    assert np.allclose(model.stages[-1].coefficients.toArray(), w, rtol=1e-7, atol=1e-9)


def test_split_and_features_match_sql(spark, data_root):
    for sf in ("sf0.01", "odd"):
        folder = f"{data_root}/{sf}"
        for name in ("train_test_split", "assemble_features", "plant_profile", "label_correlations"):
            got = spark_rows(getattr(plans, name)(spark, folder))
            assert_same_rows(got, duck_rows(getattr(plans, name.upper() + "_SQL"), folder, ["plant_readings"]))


def test_split_does_not_depend_on_layout(spark, sf_tiny):
    a = spark_rows(plans.train_test_split(spark, sf_tiny))
    df = ops.train_test_split(ops.complete_readings(plans.raw_readings(spark, sf_tiny).repartition(7)))
    assert a == spark_rows(df.select("reading_id", "is_test"))


def test_residual_bands_bounds_are_inclusive(spark):
    rows = [(i, 10.0 + d, 10.0) for i, d in enumerate([0.0, 1.0, -1.0, 1.5, 2.0, -2.0, 2.5, -3.0])]
    scored = spark.createDataFrame(rows, "reading_id bigint, PE double, prediction double")
    res = ops.residuals(scored, 1.0)
    bands = {r.band: r.n for r in ops.residual_bands(res).collect()}
    assert bands == {1: 3, 2: 3, 3: 2}
    hist = {r.bin_start: r.n for r in ops.residual_histogram(res).collect()}
    assert sum(hist.values()) == 8 and hist[-3.0] == 1 and hist[2.5] == 1


def test_perfect_fit_metrics(spark):
    scored = spark.createDataFrame([(1, 2.0, 2.0), (2, 4.0, 4.0)], "reading_id bigint, PE double, prediction double")
    m = ops.regression_metrics(scored).first()
    assert m.rmse == 0.0 and m.r2 == 1.0
    const = spark.createDataFrame([(1, 2.0, 1.0), (2, 2.0, 3.0)], "reading_id bigint, PE double, prediction double")
    assert ops.regression_metrics(const).first().r2 is None


def test_tree_nodes_reproduce_predictions(spark, sf_small, tmp_path):
    train = plans.readings(spark, sf_small).where("not is_test")
    model = ops.tree_pipeline(max_depth=3).fit(train)
    path = str(tmp_path / "tree")
    model.stages[-1].write().save(path)
    nodes = {r.node_id: r for r in ops.tree_nodes(spark.read.parquet(f"{path}/data")).collect()}
    assert max(r.depth for r in nodes.values()) <= 3
    scored = model.transform(train).select(*ops.FEATURES, "prediction").limit(200).collect()
    for row in scored:
        n = nodes[0]
        while not n.is_leaf:
            n = nodes[n.left_id if row[n.feature] <= n.threshold else n.right_id]
        assert math.isclose(n.prediction, row.prediction, rel_tol=1e-12)


def test_tuned_models_meet_quality(spark, data_root):
    folder = f"{data_root}/sf0.1"
    linear = plans.plant_regression_job(spark, folder).first()
    forest = plans.tune_forest(spark, folder).first()
    tree = plans.tune_tree(spark, folder).first()
    assert tree.r2 >= 0.85 and tree.max_depth in (2, 3)
    assert forest.r2 >= 0.90 and forest.rmse <= 1.1 * linear.rmse


def test_tune_linear_chooses_lowest_cv(spark, sf_small):
    rows = plans.tune_linear(spark, sf_small).collect()
    assert len(rows) == 10 and sum(r.chosen for r in rows) == 1
    best = min(rows, key=lambda r: (r.cv_rmse, r.penalty))
    assert best.chosen and best.test_rmse is not None


def test_fields_come_from_the_first_sheet_that_knows_them(spark):
    rows = [(1, "b", 2.0, 5.0), (1, "a", None, 6.0), (1, "c", 3.0, 7.0), (2, "b", None, 1.0), (2, "a", None, None)]
    one = ops.merge_copies(spark.createDataFrame(rows, "reading_id bigint, sheet string, AT double, V double"), cols=["AT", "V"])
    assert sorted(map(tuple, one.collect())) == [(1, 2.0, 6.0), (2, None, 1.0)]


def test_unusual_readings(spark, data_root):
    for sf in ("sf0.01", "odd"):
        folder = f"{data_root}/{sf}"
        assert_same_rows(spark_rows(plans.unusual_readings_job(spark, folder)),
                         duck_rows(plans.UNUSUAL_READINGS_SQL, folder, ["plant_readings"]))
    rows = [(i, float(i % 5), 1.0, 1.0, 1.0) for i in range(20)] + [(99, 1e12, 1.0, 1.0, 1.0)]
    found = {r.reading_id: r.score for r in ops.unusual_readings(
        spark.createDataFrame(rows, "reading_id bigint, AT double, V double, AP double, RH double")).collect()}
    assert max(found, key=found.get) == 99 and len(found) == 21
    few = ops.unusual_readings(spark.createDataFrame(rows[:14], "reading_id bigint, AT double, V double, AP double, RH double"))
    assert [r.score for r in few.collect()] == [None] * 14


def test_tuning_from_moments_equals_fitting_each_model(spark, sf_small):
    rows = {r.penalty: r for r in plans.tune_linear(spark, sf_small).collect()}
    data = ops.with_folds(plans.readings(spark, sf_small))
    model, errors = ops.cross_validate(data.where("not is_test"), ops.linear_pipeline(), "regParam", [0.005, 0.05])
    assert math.isclose(rows[0.005].cv_rmse, errors[0], rel_tol=1e-6) and math.isclose(rows[0.05].cv_rmse, errors[1], rel_tol=1e-6)
    chosen = next(r for r in rows.values() if r.chosen)
    fitted = ops.fit_linear(data.where("not is_test"), chosen.penalty)
    metrics = ops.regression_metrics(ops.predict(fitted, data.where("is_test"))).first()
    assert math.isclose(chosen.test_rmse, metrics.rmse, rel_tol=1e-6) and math.isclose(chosen.test_r2, metrics.r2, rel_tol=1e-6)


def test_comparing_models_tunes_the_linear_one_from_moments(spark, sf_small, monkeypatch):
    tuned = []

    def cross_validate(train, pipeline, param, values, real=ops.cross_validate):
        tuned.append(param)
        return real(train, pipeline, param, values)

    monkeypatch.setattr(ops, "cross_validate", cross_validate)
    rows = {r.model: r for r in plans.compare_models(spark, sf_small).collect()}
    assert sorted(rows) == ["forest", "linear", "linear_tuned", "tree"] and sorted(tuned) == ["maxBins", "maxDepth"]
    chosen = plans.tune_linear(spark, sf_small).where("chosen").first()
    assert math.isclose(rows["linear_tuned"].rmse, chosen.test_rmse, rel_tol=1e-6)


def test_constant_features_weigh_nothing(spark):
    rows = [(float(i), 1.0, 2.0 * i + 3) for i in range(10)]
    moments = spark.createDataFrame(rows, "a double, b double, y double").agg(*ops.moment_aggregates(["a", "b"], "y")).first().asDict()
    b, w = ops.ridge_weights(moments, 0.0, ["a", "b"])
    assert np.allclose([b, *w], [3, 2, 0])
