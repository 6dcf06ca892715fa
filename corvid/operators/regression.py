"""Regression of plant power output: cleaning, hashed splits, MLlib fits and diagnostics.

Splits and folds hash the reading id (MD5), so they do not depend on data layout and
copies of a reading never land on both sides. Fits use MLlib: the linear model uses
the normal-equation solver, which aggregates the feature moments in one distributed
pass and solves the small system on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (DecisionTreeRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.operators.neighbors import core_distances, knn_join

FEATURES = ["AT", "V", "AP", "RH"]
LABEL = "PE"
SENSOR_SCHEMA = T.StructType([T.StructField(c, T.DoubleType(), True) for c in [*FEATURES, LABEL]])


def merge_copies(df: DataFrame, key: str = "reading_id",
                 cols: Sequence[str] = (*FEATURES, LABEL), sheet: str = "sheet") -> DataFrame:
    """One row per reading id. Copies of a reading in several sheets can differ; each field
    has the value of the first sheet, by name, that knows it (the lowest, if a sheet has two)."""
    known = lambda c: F.when(F.col(c).isNotNull(), F.struct(F.col(sheet).alias("sheet"), F.col(c).alias("value")))
    return df.groupBy(key).agg(*[F.min(known(c)).alias(c) for c in cols]).select(key, *[F.col(c)["value"].alias(c) for c in cols])


def complete_readings(df: DataFrame, key: str = "reading_id",
                      cols: Sequence[str] = (*FEATURES, LABEL)) -> DataFrame:
    """One row per reading id, keeping only readings with every column present."""
    return merge_copies(df, key, cols).dropna(subset=list(cols))


def unusual_readings(df: DataFrame, key: str = "reading_id", cols: Sequence[str] = FEATURES, fellows: int = 15) -> DataFrame:
    """``key, score``: the distance of each row to its ``fellows``-th nearest one, itself counted as the
    first, over ``cols`` in units of their population standard deviation. Columns that don't vary are
    left out; with fewer than ``fellows`` rows every score is NULL."""
    spread = df.agg(*[F.stddev_pop(c).alias(c) for c in cols]).first().asDict()
    scaled = [F.col(c) / spread[c] for c in cols if spread[c]]
    vectors = df.select(F.col(key).alias("id"), F.array(*scaled).cast("array<double>").alias("vec"))
    return core_distances(knn_join(vectors, fellows), min_pts=fellows).select(F.col("id").alias(key), F.col("core_dist").alias("score"))


def hash_unit(seed: str, key: Column) -> Column:
    """u in [0, 1): first eight hex digits of MD5('<seed>:<key>') / 2^32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(2 ** 32)


def train_test_split(df: DataFrame, test: float = 0.15, seed: int = 1900009193,
                     key: str | None = "reading_id") -> DataFrame:
    """Adds ``is_test``: u(seed, key) < test.

    Without a key the split falls back to Spark's seeded ``rand``, which is repeatable
    only for the same data layout.
    """
    if key is None:
        return df.withColumn("is_test", F.rand(seed) < test)
    return df.withColumn("is_test", hash_unit(str(seed), F.col(key)) < test)


def with_folds(df: DataFrame, folds: int = 3, key: str = "reading_id",
               seed: str = "fold") -> DataFrame:
    """Adds ``fold`` = floor(folds * u('fold', key))."""
    return df.withColumn("fold", F.floor(hash_unit(seed, F.col(key)) * folds).cast("int"))


def assemble_features(df: DataFrame, cols: Sequence[str] = FEATURES,
                      out: str = "features") -> DataFrame:
    """Pack numeric columns into one ML vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def features_as_array(df: DataFrame, col: str = "features") -> DataFrame:
    return df.withColumn(col, vector_to_array(F.col(col)))


def linear_pipeline(reg: float = 0.15, features: Sequence[str] = FEATURES,
                    label: str = LABEL, max_iter: int = 100) -> Pipeline:
    """Ridge regression with intercept and standardisation (normal-equation solver)."""
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                          regParam=reg, elasticNetParam=0.0, standardization=True,
                          solver="normal", maxIter=max_iter)
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), lr])


def fit_linear(train: DataFrame, reg: float = 0.15, features: Sequence[str] = FEATURES,
               label: str = LABEL) -> PipelineModel:
    return linear_pipeline(reg, features, label).fit(train)


def linear_terms(model: PipelineModel, features: Sequence[str] = FEATURES) -> list[tuple]:
    """``(term, weight, rank)``: intercept rank 0, weights ranked by |weight| desc."""
    lr = model.stages[-1]
    weights = [float(w) for w in lr.coefficients]
    order = sorted(range(len(weights)), key=lambda i: (-abs(weights[i]), features[i]))
    rows = [("intercept", float(lr.intercept), 0)]
    rows += [(features[i], weights[i], r + 1) for r, i in enumerate(order)]
    return rows


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("reading_id", LABEL)) -> DataFrame:
    return model.transform(df).select(*keep, "prediction")


def regression_metrics(scored: DataFrame, label: str = LABEL,
                       by: Sequence[str] = ()) -> DataFrame:
    """``n, rmse, r2`` in one aggregate (NULL r2 when the label is constant)."""
    err = F.col(label) - F.col("prediction")
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("_mse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"))
    return agg.select(*by, "n", F.sqrt("_mse").alias("rmse"),
                      F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"))


def residuals(scored: DataFrame, rmse: Column | float, label: str = LABEL) -> DataFrame:
    """Adds ``residual`` = label - prediction and ``scaled`` = residual / rmse."""
    rmse_col = rmse if isinstance(rmse, Column) else F.lit(rmse)
    res = F.col(label) - F.col("prediction")
    return scored.withColumn("residual", res).withColumn(
        "scaled", F.when(rmse_col != 0, res / rmse_col))


def residual_histogram(res: DataFrame, width: float = 0.5) -> DataFrame:
    """``bin_start, n`` per non-empty bin of the scaled residual."""
    start = F.floor(F.col("scaled") / width) * width
    return (res.where(F.col("scaled").isNotNull())
            .groupBy(start.cast("double").alias("bin_start")).agg(F.count(F.lit(1)).alias("n")))


def residual_bands(res: DataFrame) -> DataFrame:
    """``band, n``: 1 within one RMSE, 2 within two, 3 beyond or unknown (bounds inclusive)."""
    s = F.col("scaled")
    band = F.when(s.between(-1, 1), 1).when(s.between(-2, 2), 2).otherwise(3)
    return res.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n"))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``name, n, mean, stddev, min, max`` per column from one typed aggregate."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__sd"), F.min(c).cast("double").alias(f"{c}__min"),
                 F.max(c).cast("double").alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = ", ".join(f"'{c}', `{c}__n`, `{c}__mean`, `{c}__sd`, `{c}__min`, `{c}__max`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {rows}) AS (name, n, mean, stddev, min, max)")


def label_correlations(df: DataFrame, features: Sequence[str] = FEATURES,
                       label: str = LABEL) -> DataFrame:
    """``feature, n, corr``: Pearson correlation with the label over rows where both are
    present; NULL with fewer than two rows or a constant side."""
    aggs = []
    for c in features:
        both = F.col(c).isNotNull() & F.col(label).isNotNull()
        x, y = F.when(both, F.col(c)), F.when(both, F.col(label))
        aggs += [F.count_if(both).alias(f"{c}__n"), F.corr(x, y).alias(f"{c}__r"),
                 F.var_pop(x).alias(f"{c}__vx"), F.var_pop(y).alias(f"{c}__vy")]
    wide = df.agg(*aggs)
    rows = ", ".join(
        f"'{c}', `{c}__n`, CASE WHEN `{c}__n` >= 2 AND `{c}__vx` > 0 AND `{c}__vy` > 0 THEN `{c}__r` END"
        for c in features)
    return wide.selectExpr(f"stack({len(features)}, {rows}) AS (feature, n, corr)")


def ridge_weights(moments: dict, reg: float, features: Sequence[str] = FEATURES) -> tuple[float, np.ndarray]:
    """Closed-form check of the linear fit from population moments:
    (C + reg / s * diag(v)) w = c, intercept = mean(y) - w . mean(x). Constant features weigh nothing."""
    k = len(features)
    cov = np.array([[moments[f"c_{i}_{j}"] for j in range(k)] for i in range(k)])
    cxy = np.array([moments[f"cy_{i}"] for i in range(k)])
    s = moments["sd_y"]
    w, varies = np.zeros(k), np.flatnonzero(np.diag(cov) > 0)
    if s and len(varies):
        w[varies] = np.linalg.solve((cov + reg / s * np.diag(np.diag(cov)))[np.ix_(varies, varies)], cxy[varies])
    b = moments["mean_y"] - float(np.dot(w, [moments[f"m_{i}"] for i in range(k)]))
    return b, w


def moment_aggregates(features: Sequence[str] = FEATURES, label: str = LABEL) -> list[Column]:
    """Population moments needed by :func:`ridge_weights`, as one aggregate list."""
    out = [F.avg(label).alias("mean_y"), F.stddev_pop(label).alias("sd_y")]
    for i, a in enumerate(features):
        out.append(F.avg(a).alias(f"m_{i}"))
        out.append(F.covar_pop(a, label).alias(f"cy_{i}"))
        for j, b in enumerate(features):
            out.append(F.covar_pop(a, b).alias(f"c_{i}_{j}"))
    return out


def merged_moments(groups: Sequence[dict], features: Sequence[str] = FEATURES) -> dict:
    """:func:`moment_aggregates` (with the count ``n``) of several groups of rows together."""
    n = np.array([g["n"] for g in groups], float)
    means = np.array([[*(g[f"m_{i}"] for i in range(len(features))), g["mean_y"]] for g in groups])
    mean = n @ means / n.sum()
    spread = sum(k * (_covariance(g, features) + np.outer(m - mean, m - mean)) for k, g, m in zip(n, groups, means)) / n.sum()
    size = len(features)
    return {"n": n.sum(), "mean_y": mean[size], "sd_y": float(np.sqrt(spread[size, size])),
            **{f"m_{i}": mean[i] for i in range(size)}, **{f"cy_{i}": spread[i, size] for i in range(size)},
            **{f"c_{i}_{j}": spread[i, j] for i in range(size) for j in range(size)}}


def _covariance(moments: dict, features: Sequence[str]) -> np.ndarray:
    """Covariance matrix of the features and, last, the label."""
    size = len(features)
    out = np.empty((size + 1, size + 1))
    out[:size, :size] = [[moments[f"c_{i}_{j}"] for j in range(size)] for i in range(size)]
    out[size, :size] = out[:size, size] = [moments[f"cy_{i}"] for i in range(size)]
    out[size, size] = moments["sd_y"] ** 2
    return out


def mean_squared_error(moments: dict, intercept: float, weights: np.ndarray, features: Sequence[str] = FEATURES) -> float:
    """Of a linear model over rows of which only the moments are known."""
    by = np.append(-np.asarray(weights), 1.0)
    offset = moments["mean_y"] - intercept - sum(w * moments[f"m_{i}"] for i, w in enumerate(weights))
    return float(by @ _covariance(moments, features) @ by + offset ** 2)


FOLDS = 3


def cross_validate(train: DataFrame, pipeline: Pipeline, param: str, values: Sequence,
                   label: str = LABEL, parallelism: int = 4):
    """Three-fold cross-validation over the ``fold`` column; returns (cv model, avg RMSEs).

    The folds come from hashing, so they are the same whatever the partitioning.
    """
    stage = pipeline.getStages()[-1]
    grid = ParamGridBuilder().addGrid(stage.getParam(param), list(values)).build()
    evaluator = RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse")
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator,
                        foldCol="fold", numFolds=FOLDS, parallelism=parallelism)
    model = cv.fit(train)
    return model, [float(m) for m in model.avgMetrics]


def tree_pipeline(max_depth: int = 3, max_bins: int = 100, features: Sequence[str] = FEATURES,
                  label: str = LABEL) -> Pipeline:
    tree = DecisionTreeRegressor(featuresCol="features", labelCol=label, maxDepth=max_depth,
                                 maxBins=max_bins)
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), tree])


def forest_pipeline(max_bins: int = 100, trees: int = 25, depth: int = 8, seed: int = 190088121,
                    features: Sequence[str] = FEATURES, label: str = LABEL) -> Pipeline:
    forest = RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=trees,
                                   maxDepth=depth, maxBins=max_bins, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), forest])


NODE_SCHEMA = ("tree_id int, node_id int, parent_id int, depth int, is_leaf boolean, feature string, "
               "threshold double, left_id int, right_id int, prediction double")


def tree_nodes(model_data: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Node table of saved tree models (``tree_id, node_id, ...``).

    ``model_data`` holds the node rows of a saved tree or forest model. Trees are small
    (at most 2^(depth+1) nodes), so each tree's parent and depth links are resolved in
    one pandas group per tree.
    """
    import pandas as pd

    names = list(features)
    if "nodeData" in model_data.columns:
        flat = model_data.select(F.col("treeID").alias("tree_id"), "nodeData.*")
    else:
        flat = model_data.withColumn("tree_id", F.lit(0))
    flat = flat.select("tree_id", "id", "prediction", "leftChild", "rightChild",
                       F.col("split.featureIndex").alias("feature_index"),
                       F.try_element_at("split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"))

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.set_index("id", drop=False)
        parent, depth = {}, {0: 0}
        for nid in sorted(pdf.index):
            row = pdf.loc[nid]
            for child in (int(row.leftChild), int(row.rightChild)):
                if child >= 0:
                    parent[child] = int(nid)
        for nid in sorted(pdf.index):
            if nid in parent:
                depth[nid] = depth[parent[nid]] + 1
        leaf = pdf.leftChild < 0
        return pd.DataFrame({
            "tree_id": pdf.tree_id.astype("int32"),
            "node_id": pdf.id.astype("int32"),
            "parent_id": [parent.get(int(i)) for i in pdf.id],
            "depth": [depth.get(int(i)) for i in pdf.id],
            "is_leaf": leaf,
            "feature": [None if lf else names[int(fi)] for lf, fi in zip(leaf, pdf.feature_index)],
            "threshold": [None if lf else float(t) for lf, t in zip(leaf, pdf.threshold)],
            "left_id": [None if lf else int(c) for lf, c in zip(leaf, pdf.leftChild)],
            "right_id": [None if lf else int(c) for lf, c in zip(leaf, pdf.rightChild)],
            "prediction": [float(p) if lf else None for lf, p in zip(leaf, pdf.prediction)],
        })

    return flat.groupBy("tree_id").applyInPandas(walk, NODE_SCHEMA)
