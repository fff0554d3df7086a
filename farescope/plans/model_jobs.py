"""Fare model jobs: split, encode, fit, save, score and evaluate.

Each public function takes ``(spark, data_dir)``. The fitting job saves the
fitted pipeline below the shared folder, where later sessions find it too; the
scoring jobs load it instead of fitting again. They fit first only when no model
of the present fare rows is saved.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farescope.functions import fares as ff
from farescope.operators import curation, lookups, model_checks
from farescope.operators import fare_model as fm
from farescope.operators.prepare import journey_features, prepare_fares, request_features
from farescope.plans.fare_jobs import corrected_fares, deduped_fares
from farescope.sources import storage
from farescope.sources.tables import CATEGORY_COLUMNS, read_table, table_path

CV_SALT = "7"
CV_FOLDS = 3
CV_PARALLELISM = 4
CV_GRID = [(reg, l1) for reg in (0.001, 0.01, 0.1, 1.0) for l1 in (0.0, 0.5, 0.8)]


def model_rows(spark: SparkSession, data_dir: str, corrected: bool = False,
               extra: dict | None = None) -> DataFrame:
    """Usable prepared rows with their ``is_train`` side."""
    curated = (corrected_fares(spark, data_dir) if corrected
               else deduped_fares(spark, data_dir).select(*curation.CURATED_COLUMNS))
    return fm.with_split(curation.usable_for_model(prepare_fares(curated, extra)))


def _split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.where(F.col("is_train")), rows.where(~F.col("is_train"))


def models_dir(spark: SparkSession, data_dir: str, name: str = "fare_model") -> str:
    """Where models fitted on the present fare rows of ``data_dir`` are saved."""
    state = storage.input_state(read_table(spark, data_dir, "fare_rows"), table_path(data_dir, "fare_rows"))
    return os.path.join(storage.job_dir(spark, name, data_dir), "model", f"input={state}")


MODEL_MARKER = "_COMMITTED"


def save_model(spark: SparkSession, model: PipelineModel, models_dir: str) -> str:
    """Save ``model`` as a new version of ``models_dir``, marked once complete."""
    path = storage.new_version_path(models_dir)
    model.write().save(path)
    storage.mark_committed(spark, path, MODEL_MARKER)
    return path


def train_and_save(spark: SparkSession, data_dir: str, corrected: bool = False,
                   name: str = "fare_model") -> tuple[PipelineModel, DataFrame]:
    """Fit on the training rows, save the model, write and return its scorecard."""
    rows = model_rows(spark, data_dir, corrected).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = _split(rows)
        model = fm.fit_fare_model(train, persist=False)
        save_model(spark, model, models_dir(spark, data_dir, name))
        card = storage.write_and_reload(fm.scorecard(train, test, model),
                                        os.path.join(storage.job_dir(spark, name, data_dir), "scorecard"))
    finally:
        rows.unpersist()
    return model, card


def saved_model(spark: SparkSession, data_dir: str, name: str = "fare_model") -> PipelineModel:
    """The saved model of the present fares of ``data_dir``; fitted and saved first if missing."""
    models = models_dir(spark, data_dir, name)
    path = storage.latest_version(spark, models, marker=MODEL_MARKER)
    if path is None:
        train_and_save(spark, data_dir, name=name)
        path = storage.latest_version(spark, models, marker=MODEL_MARKER)
    return PipelineModel.load(path)


# -- jobs --------------------------------------------------------------------

def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training or test side of every prepared fare."""
    prepared = prepare_fares(deduped_fares(spark, data_dir).select(*curation.CURATED_COLUMNS))
    return fm.train_test_split(prepared)


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline, origin and destination values of the training rows, numbered by falling frequency."""
    train, _ = _split(model_rows(spark, data_dir))
    return fm.category_indexes(train)


def one_hot_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-vector slot of every category value (none for each column's rarest)."""
    return fm.one_hot_slots(category_indexes(spark, data_dir))


def fare_model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fare model on the training side, save it, and return
    (n_train, n_test, rmse, r2) over the test rows it can price."""
    _, card = train_and_save(spark, data_dir)
    return card


def fare_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and weight on each scaled feature of the saved fare model."""
    return fm.coefficients(spark, saved_model(spark, data_dir))


def predict_test_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the saved fare model for the test rows it can price."""
    _, test = _split(model_rows(spark, data_dir))
    return fm.predict(saved_model(spark, data_dir), test).select("fare_id", "Price", "prediction")


def residuals_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual and RMSE of the saved fare model per destination, over test rows."""
    _, test = _split(model_rows(spark, data_dir))
    scored = fm.predict(saved_model(spark, data_dir), test)
    err = F.col("Price") - F.col("prediction")
    return scored.groupBy("Destination").agg(
        F.count("*").alias("n_test"), F.avg(err).alias("mean_residual"),
        F.sqrt(F.avg(err * err)).alias("rmse"))


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled feature vector of every row the fare model can encode."""
    arrays = fm.feature_arrays(saved_model(spark, data_dir), model_rows(spark, data_dir))
    return arrays.select("fare_id", "is_train", "features")


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vector scaled to the training ranges, as the fare model sees it."""
    arrays = fm.feature_arrays(saved_model(spark, data_dir), model_rows(spark, data_dir))
    return arrays.select("fare_id", "is_train", "scaled")


def fare_model_total_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare model with the whole duration in minutes in feature slot 1."""
    numeric = list(fm.NUMERIC_FEATURES)
    numeric[1] = "duration_minutes"
    rows = model_rows(spark, data_dir,
                      extra={"duration_minutes": ff.duration_total_minutes("Duration")})
    train, test = _split(rows)
    model = fm.fit_fare_model(train, fm.ModelSettings(numeric=tuple(numeric)))
    return fm.scorecard(train, test, model)


def fare_model_normalized_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare model with airline, origin and destination spellings mapped to
    their canonical carrier and city names first, so spelling variants share
    one indicator; same rows, split, scaling and objective as the scorecard."""
    rows = lookups.canonical_categories(model_rows(spark, data_dir),
                                        read_table(spark, data_dir, "carriers"),
                                        read_table(spark, data_dir, "cities"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = _split(rows)
        model = fm.fit_fare_model(train, persist=False)
        card = fm.scorecard(train, test, model).collect()
    finally:
        rows.unpersist()
    return spark.createDataFrame(card, "n_train bigint, n_test bigint, rmse double, r2 double")


def fare_model_retrain_on_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on the curated table after corrections; the scorecard is written
    next to the first model's."""
    _, card = train_and_save(spark, data_dir, corrected=True, name="fare_model_corrected")
    return card


def score_fare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every quote request with the saved model; write the predictions."""
    features = request_features(read_table(spark, data_dir, "fare_requests"))
    scored = fm.score_requests(saved_model(spark, data_dir), features)
    return storage.write_and_reload(scored, storage.job_dir(spark, "request_predictions", data_dir))


def request_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests naming a category value absent from the training rows."""
    train, _ = _split(model_rows(spark, data_dir))
    known = fm.category_indexes(train).select("column", "value")
    requests = read_table(spark, data_dir, "fare_requests")
    stacked = None
    for c in CATEGORY_COLUMNS:
        part = requests.select("request_id", F.lit(c).alias("column"), F.col(c).alias("value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return (stacked.where(~ff.is_blank("value"))
            .join(known, ["column", "value"], "left_anti")
            .select("request_id", "column", "value"))


def fare_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare model's error in every quarter, when fitted on the fares received before it."""
    prepared = prepare_fares(deduped_fares(spark, data_dir), {"received_at": F.col("received_at")})
    return model_checks.backtest(curation.usable_for_model(prepared))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's quote requests have drifted from the fares the model was trained on."""
    train, _ = _split(model_rows(spark, data_dir))
    requests = read_table(spark, data_dir, "fare_requests")
    features = journey_features(requests, key="requested_at")
    return model_checks.request_feature_drift(train, features)


def booked_price_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's prices for quote requests against the prices booked later, by quarter."""
    features = request_features(read_table(spark, data_dir, "fare_requests"))
    return model_checks.booked_price_accuracy(fm.score_requests(saved_model(spark, data_dir), features), read_table(spark, data_dir, "fare_bookings"))


def fare_model_tree_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved linear fare model against tree models on the same training and test fares."""
    return model_checks.tree_comparison(saved_model(spark, data_dir), *_split(model_rows(spark, data_dir)))


def fare_model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out RMSE over three folds for each penalty setting.

    Folds split the training rows by a hash of fare_id. For each fold the
    encoding and scaling stages are fitted once on the other two folds and
    the encoded rows are persisted; the regression is then fitted for every
    grid point over those rows.
    """
    train, _ = _split(model_rows(spark, data_dir))
    folded = (train.withColumn("fold", ff.hash_bucket("fare_id", CV_SALT, CV_FOLDS))
              .persist(StorageLevel.MEMORY_AND_DISK))
    base = fm.ModelSettings()
    results = {point: [] for point in CV_GRID}
    for fold in range(CV_FOLDS):
        fit_rows = folded.where(F.col("fold") != fold)
        held_out = folded.where(F.col("fold") == fold)
        stages = fm.fare_model_pipeline(base).getStages()[:-1]
        features = Pipeline(stages=stages).fit(fit_rows)
        encoded_fit = features.transform(fit_rows).select("scaled_features", "Price").persist()
        encoded_out = features.transform(held_out).select("scaled_features", "Price").persist()
        def held_out_rmse(point: tuple[float, float]) -> float:
            reg, l1 = point
            lr = LinearRegression(featuresCol="scaled_features", labelCol="Price", regParam=reg,
                                  elasticNetParam=l1, maxIter=base.max_iter, tol=base.tol)
            scored = lr.fit(encoded_fit).transform(encoded_out)
            return fm.evaluate(scored).first()["rmse"]

        try:
            # Grid points are independent: their jobs and driver-side solves
            # run side by side.
            with ThreadPoolExecutor(max_workers=CV_PARALLELISM) as pool:
                for point, value in zip(CV_GRID, pool.map(held_out_rmse, CV_GRID)):
                    results[point].append(value)
        finally:
            encoded_fit.unpersist()
            encoded_out.unpersist()
    folded.unpersist()
    rows = [(reg, l1, float(sum(v) / len(v))) for (reg, l1), v in results.items()]
    best = min(rows, key=lambda r: r[2])
    return spark.createDataFrame([(r[0], r[1], r[2], r == best) for r in rows],
                                 "reg double, l1_ratio double, mean_rmse double, is_best boolean")
