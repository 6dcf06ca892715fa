"""Plant power-output regression jobs over a folder holding ``plant_readings``.

The readings are loaded with a declared schema, reduced to one row per reading id,
split by a hashed reading id and modelled with MLlib. Functions named after each
report take ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.operators import regression as ops
from corvid.session import cut_lineage, work_path
from corvid.sources.files import read_delimited, read_delimited_inferred

READINGS_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType(), True),
    T.StructField("sheet", T.StringType(), True),
    *[T.StructField(c, T.DoubleType(), True) for c in [*ops.FEATURES, ops.LABEL]],
])
TEST_FRACTION = 0.15
SPLIT_SEED = 1900009193
LINEAR_PENALTY = 0.15
PENALTY_GRID = [round(0.005 * i, 3) for i in range(1, 11)]
TREE_DEPTHS = [2, 3]
TREE_BINS = 100
FOREST_BINS = [50, 100]
FOREST_TREES = 25
FOREST_DEPTH = 8
FOREST_SEED = 190088121


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows read with the declared schema (no inference pass)."""
    return spark.read.schema(READINGS_SCHEMA).parquet(f"{data_dir.rstrip('/')}/plant_readings.parquet")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete readings, one per reading id, with ``is_test``."""
    return ops.train_test_split(ops.complete_readings(raw_readings(spark, data_dir)),
                                TEST_FRACTION, SPLIT_SEED)


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    df = readings(spark, data_dir)
    return df.where(~F.col("is_test")), df.where(F.col("is_test"))


def read_sheets(spark: SparkSession, folder: str, declared: bool = True) -> DataFrame:
    """Read a folder of tab-separated sheets with a header line.

    ``declared`` gives the five nullable double columns up front, so the files are read
    once; otherwise the types are inferred with an extra pass.
    """
    if declared:
        return read_delimited(spark, folder, ops.SENSOR_SCHEMA, sep="\t", header=True)
    return read_delimited_inferred(spark, folder, sep="\t")


# ----------------------------------------------------------------------------- jobs

def plant_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, store, split, fit and score the penalised linear model.

    Writes the readings table (one row per reading id) and the fitted pipeline model
    below the work folder and exposes the readings as the view ``plant_readings_clean``.
    """
    base = work_path(spark, "plant-regression")
    readings(spark, data_dir).write.mode("overwrite").parquet(f"{base}/readings")
    stored = spark.read.parquet(f"{base}/readings")
    stored.createOrReplaceTempView("plant_readings_clean")
    train = stored.where(~F.col("is_test"))
    test = stored.where(F.col("is_test"))
    model = ops.fit_linear(train, LINEAR_PENALTY)
    model.write().overwrite().save(f"{base}/linear-model")
    metrics = ops.regression_metrics(ops.predict(model, test)).first()
    n_train = train.count()
    b = float(model.stages[-1].intercept)
    w = [float(x) for x in model.stages[-1].coefficients]
    row = (n_train, int(metrics["n"]), b, *w, metrics["rmse"], metrics["r2"])
    schema = ("n_train bigint, n_test bigint, intercept double, w_at double, w_v double, "
              "w_ap double, w_rh double, rmse double, r2 double")
    return spark.createDataFrame([row], schema)


def unusual_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``reading_id, score``: how far each reading is from its nearest fellows. Sensor faults and
    rare operating states stand out with high scores."""
    one = ops.merge_copies(raw_readings(spark, data_dir)).select("reading_id", *ops.FEATURES).dropna()
    return ops.unusual_readings(cut_lineage(one))


def plant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per sensor column."""
    one = ops.merge_copies(raw_readings(spark, data_dir))
    return ops.describe_columns(one, [*ops.FEATURES, ops.LABEL])


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.label_correlations(ops.merge_copies(raw_readings(spark, data_dir)))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = ops.complete_readings(raw_readings(spark, data_dir))
    packed = ops.features_as_array(ops.assemble_features(df))
    return packed.select("reading_id", "features", F.col(ops.LABEL).alias("label"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings(spark, data_dir).select("reading_id", "is_test")


def _linear(spark: SparkSession, data_dir: str):
    train, test = _split(spark, data_dir)
    return ops.fit_linear(train, LINEAR_PENALTY), test


def linear_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = _linear(spark, data_dir)
    return spark.createDataFrame(ops.linear_terms(model), "term string, weight double, rank int")


def predict_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    model, test = _linear(spark, data_dir)
    return ops.predict(model, test)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.regression_metrics(predict_linear(spark, data_dir))


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    model, test = _linear(spark, data_dir)
    scored = ops.predict(model, test)
    rmse = ops.regression_metrics(scored).first()["rmse"]
    return ops.residuals(scored, rmse if rmse is not None else 0.0).select(
        "reading_id", ops.LABEL, "prediction", "residual", "scaled")


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.residual_histogram(residuals(spark, data_dir))


def residual_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.residual_bands(residuals(spark, data_dir))


def _scores(model, test: DataFrame) -> tuple[float, float, int]:
    m = ops.regression_metrics(ops.predict(model, test)).first()
    return m["rmse"], m["r2"], int(m["n"])


def _tuned(data: DataFrame, pipeline, param: str, values):
    """The model chosen by cross-validation on the training rows of ``data`` (with ``is_test``)."""
    train = ops.with_folds(data.where(~F.col("is_test"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cv, _ = ops.cross_validate(train, pipeline, param, values)
    finally:
        train.unpersist()
    return cv.bestModel


def _penalty_errors(data: DataFrame) -> tuple[list[float], int, dict, dict]:
    """Cross-validated error of each penalty of the grid, the place of the best one, and the moments of
    all training and all test rows of ``data`` (with ``is_test``).

    A linear model and its error depend on the readings' moments only. These come from one scan, for
    each fold and the test set apart, and are added up for every fit."""
    part = F.when(F.col("is_test"), -1).otherwise(F.col("fold"))
    groups = {r["part"]: r.asDict() for r in ops.with_folds(data, ops.FOLDS).groupBy(part.alias("part")).agg(
        F.count("*").alias("n"), *ops.moment_aggregates()).collect()}  # a row for each fold and one for the test set
    test = groups.pop(-1, {})

    def fold_error(penalty: float, fold: int) -> float:
        others = ops.merged_moments([g for f, g in groups.items() if f != fold])
        return ops.mean_squared_error(groups[fold], *ops.ridge_weights(others, penalty)) ** 0.5

    metrics = [sum(fold_error(p, f) for f in groups) / len(groups) for p in PENALTY_GRID]
    best = min(range(len(PENALTY_GRID)), key=lambda i: (metrics[i], PENALTY_GRID[i]))
    return metrics, best, ops.merged_moments(list(groups.values())), test


def tune_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated penalty, refit on all training readings, scored on the test set."""
    metrics, best, train, test = _penalty_errors(readings(spark, data_dir))
    mse = ops.mean_squared_error(test, *ops.ridge_weights(train, PENALTY_GRID[best]))
    rmse, r2 = mse ** 0.5, 1 - mse / test["sd_y"] ** 2 if test["sd_y"] else None
    rows = [(float(p), metrics[i], i == best, rmse if i == best else None, r2 if i == best else None)
            for i, p in enumerate(PENALTY_GRID)]
    return spark.createDataFrame(rows, "penalty double, cv_rmse double, chosen boolean, "
                                       "test_rmse double, test_r2 double")


def _tree(data: DataFrame):
    return _tuned(data, ops.tree_pipeline(max_bins=TREE_BINS), "maxDepth", TREE_DEPTHS)


def _forest(data: DataFrame):
    pipe = ops.forest_pipeline(trees=FOREST_TREES, depth=FOREST_DEPTH, seed=FOREST_SEED)
    return _tuned(data, pipe, "maxBins", FOREST_BINS)


def tune_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    data = readings(spark, data_dir)
    model = _tree(data)
    rmse, r2, _ = _scores(model, data.where("is_test"))
    depth = int(model.stages[-1].getOrDefault("maxDepth"))
    return spark.createDataFrame([(depth, rmse, r2)], "max_depth int, rmse double, r2 double")


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    data = readings(spark, data_dir)
    model = _forest(data)
    rmse, r2, _ = _scores(model, data.where("is_test"))
    bins = int(model.stages[-1].getOrDefault("maxBins"))
    return spark.createDataFrame([(bins, rmse, r2)], "max_bins int, rmse double, r2 double")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four models scored on the same test readings, in one grouped aggregate."""
    data = readings(spark, data_dir)
    train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
    _, best, _, _ = _penalty_errors(data)
    models = {"linear": ops.fit_linear(train, LINEAR_PENALTY), "linear_tuned": ops.fit_linear(train, PENALTY_GRID[best]),
              "tree": _tree(data), "forest": _forest(data)}
    scored = None
    for name, model in models.items():
        part = ops.predict(model, test).withColumn("model", F.lit(name))
        scored = part if scored is None else scored.unionByName(part)
    return ops.regression_metrics(scored, by=["model"])


def _node_table(spark: SparkSession, model, name: str) -> DataFrame:
    path = work_path(spark, name)
    model.stages[-1].write().overwrite().save(path)
    return ops.tree_nodes(spark.read.parquet(f"{path}/data"))


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _tree(readings(spark, data_dir))
    return _node_table(spark, model, "tree-model").drop("tree_id")


def forest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _forest(readings(spark, data_dir))
    return _node_table(spark, model, "forest-model")


# ----------------------------------------------------------------------------- SQL statements
# DuckDB dialect over a ``plant_readings`` view.

# Each field of a reading is that of the first sheet that knows it.
ONE_PER_READING_SQL = "SELECT reading_id, " + ", ".join(
    f'min({{\'s\': sheet, \'v\': "{c}"}}) FILTER (WHERE "{c}" IS NOT NULL).v AS "{c}"' for c in [*ops.FEATURES, ops.LABEL]
) + " FROM plant_readings GROUP BY reading_id"

READINGS_SQL = f"""
SELECT *, ('x' || substr(md5('1900009193:' || reading_id::VARCHAR), 1, 8))::BIT::BIGINT / 4294967296.0 < 0.15 AS is_test
FROM ({ONE_PER_READING_SQL})
WHERE "AT" IS NOT NULL AND V IS NOT NULL AND AP IS NOT NULL AND RH IS NOT NULL AND PE IS NOT NULL"""

TRAIN_TEST_SPLIT_SQL = f"SELECT reading_id, is_test FROM ({READINGS_SQL})"

ASSEMBLE_FEATURES_SQL = f"""
SELECT reading_id, ["AT", V, AP, RH] AS features, PE AS label FROM ({READINGS_SQL})"""

PLANT_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS name, count("{c}") AS n, avg("{c}") AS mean, stddev_samp("{c}") AS stddev,
       min("{c}") AS min, max("{c}") AS max FROM ({ONE_PER_READING_SQL})""" for c in [*ops.FEATURES, ops.LABEL])

LABEL_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, count(*) FILTER (WHERE "{c}" IS NOT NULL AND PE IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE "{c}" IS NOT NULL AND PE IS NOT NULL) >= 2
             AND var_pop(CASE WHEN PE IS NOT NULL THEN "{c}" END) > 0
             AND var_pop(CASE WHEN "{c}" IS NOT NULL THEN PE END) > 0
            THEN corr("{c}", PE) END AS corr
       FROM ({ONE_PER_READING_SQL})""" for c in ops.FEATURES)

UNUSUAL_READINGS_SQL = f"""
WITH r AS (SELECT * FROM ({ONE_PER_READING_SQL}) WHERE "AT" IS NOT NULL AND V IS NOT NULL AND AP IS NOT NULL AND RH IS NOT NULL),
s AS (SELECT stddev_pop("AT") AS a, stddev_pop(V) AS v, stddev_pop(AP) AS p, stddev_pop(RH) AS h, count(*) AS n FROM r),
x AS (SELECT reading_id, coalesce("AT" / nullif(s.a, 0), 0) AS a, coalesce(r.V / nullif(s.v, 0), 0) AS v,
             coalesce(AP / nullif(s.p, 0), 0) AS p, coalesce(RH / nullif(s.h, 0), 0) AS h FROM r, s),
d AS (SELECT q.reading_id, sqrt((q.a - o.a) ** 2 + (q.v - o.v) ** 2 + (q.p - o.p) ** 2 + (q.h - o.h) ** 2) AS dist FROM x q, x o)
SELECT reading_id, CASE WHEN count(*) >= 15 THEN list_sort(min(dist, 15))[15] END AS score FROM d GROUP BY reading_id"""
