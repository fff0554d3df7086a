"""The fare model: a regularised linear regression of Price on journey features.

Built from standard MLlib stages in one :class:`~pyspark.ml.Pipeline`:

1. ``StringIndexer`` numbers the Airline, Source and Destination values of
   the training rows by falling frequency (ties by value);
2. ``OneHotEncoder`` turns k values into k - 1 indicators (the rarest value
   is all zeros);
3. ``VectorAssembler`` puts dep_hour, minute_part, stops, month, year,
   weekday and is_weekend first, then the indicators of the three columns;
4. ``MinMaxScaler`` maps each feature to its training range (a feature
   constant in training becomes 0.5);
5. ``LinearRegression`` with an elastic-net penalty (lambda = 0.01, L1 ratio
   0.8) minimises
   (1/2n) sum (y - b - w.x)^2 + lambda alpha sum s_j |w_j|
   + lambda (1 - alpha) / (2 s_y) sum (s_j w_j)^2,
   with s the population standard deviations over the training rows.

A regression depends on its rows only through their means and the sums of products
of two features. These are summed straight from the prepared columns, without a feature
vector for each fare; scaler and regression are then fitted to as many made-up points as
there are features, with the same means and products. A model too wide for that minimises
the same objective with one pass over the rows for each iteration. The training rows are
persisted while the stages fit.

Rows are split into training and test sides by a hash of fare_id, so the
split is repeatable and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farescope.functions import fares as ff
from farescope.sources.tables import CATEGORY_COLUMNS

NUMERIC_FEATURES = ["dep_hour", "minute_part", "stops", "month", "year", "weekday", "is_weekend"]
LABEL = "Price"
SPLIT_SALT = "42"
TRAIN_PERCENT = 80

# Solver settings. The indicators of a column nearly add up to the
# intercept (the dropped level is the rarest), so the elastic-net solver
# needs many cheap iterations to reach the optimum; they run on the driver
# over the feature Gram matrix, not over the data.
MAX_ITER = 50_000
TOL = 1e-15
# MLlib gathers the Gram matrix of up to this many features. Beyond it, every
# iteration reads the training rows, so far fewer of them are allowed.
MAX_GATHERED_FEATURES = 4096
DISTRIBUTED_MAX_ITER = 300
DISTRIBUTED_TOL = 1e-8


@dataclass(frozen=True)
class ModelSettings:
    numeric: tuple[str, ...] = tuple(NUMERIC_FEATURES)
    reg: float = 0.01
    l1_ratio: float = 0.8
    max_iter: int = MAX_ITER
    tol: float = TOL
    max_gathered_features: int = MAX_GATHERED_FEATURES


def with_split(rows: DataFrame, salt: str = SPLIT_SALT, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``is_train``: MD5('<salt>:<fare_id>') bucket below ``train_percent``."""
    return rows.withColumn("is_train", ff.hash_bucket("fare_id", salt, 100) < train_percent)


def train_test_split(prepared: DataFrame) -> DataFrame:
    return with_split(prepared).select("fare_id", "is_train")


def category_indexes(train: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column, value, n_rows, category_index) of the training rows.

    The same numbering the indexer stage uses: falling frequency, equal
    counts by value. One aggregation over the stacked columns; the window
    runs over the distinct values only.
    """
    stacked = None
    for c in columns:
        part = train.select(F.lit(c).alias("column"), F.col(c).alias("value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = stacked.groupBy("column", "value").agg(F.count("*").alias("n_rows"))
    order = Window.partitionBy("column").orderBy(F.desc("n_rows"), F.asc("value"))
    return counts.withColumn("category_index", (F.row_number().over(order) - 1).cast("int"))


def one_hot_slots(indexes: DataFrame, columns: list[str] = CATEGORY_COLUMNS,
                  n_numeric: int = len(NUMERIC_FEATURES)) -> DataFrame:
    """Feature-vector slot of every category value (NULL for each column's last)."""
    k = F.count("*").over(Window.partitionBy("column"))
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column"))
    with_k = indexes.withColumn("k", k).withColumn("_order", order)
    sizes = Window.orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    per_column = (with_k.select("column", "_order", "k").distinct()
                  .withColumn("offset", F.coalesce(F.sum(F.col("k") - 1).over(sizes), F.lit(0)) + n_numeric)
                  .withColumn("width", F.sum(F.col("k") - 1).over(Window.partitionBy(F.lit(1))) + n_numeric)
                  .select("column", "offset", "width"))
    slot = F.when(F.col("category_index") < F.col("k") - 1, F.col("offset") + F.col("category_index"))
    return (with_k.join(per_column, "column")
            .select("column", "value", slot.cast("int").alias("slot"), F.col("width").cast("int").alias("width")))


def _index_cols(columns: list[str]) -> list[str]:
    return [f"{c}_index" for c in columns]


def _onehot_cols(columns: list[str]) -> list[str]:
    return [f"{c}_onehot" for c in columns]


def fare_model_pipeline(settings: ModelSettings = ModelSettings(),
                        columns: list[str] = CATEGORY_COLUMNS) -> Pipeline:
    """The five stages, unfitted. Unseen categories are skipped when applied."""
    indexer = StringIndexer(inputCols=columns, outputCols=_index_cols(columns),
                            stringOrderType="frequencyDesc", handleInvalid="skip")
    encoder = OneHotEncoder(inputCols=_index_cols(columns), outputCols=_onehot_cols(columns),
                            dropLast=True)
    assembler = VectorAssembler(inputCols=list(settings.numeric) + _onehot_cols(columns),
                                outputCol="features")
    scaler = MinMaxScaler(inputCol="features", outputCol="scaled_features")
    regression = LinearRegression(featuresCol="scaled_features", labelCol=LABEL,
                                  regParam=settings.reg, elasticNetParam=settings.l1_ratio,
                                  maxIter=settings.max_iter, tol=settings.tol)
    return Pipeline(stages=[indexer, encoder, assembler, scaler, regression])


def fit_fare_model(train: DataFrame, settings: ModelSettings = ModelSettings(),
                   persist: bool = True) -> PipelineModel:
    """Fit all stages on the training rows only.

    The stages make several passes over the training rows, so they are
    persisted for the fit unless the caller already keeps them (``persist``
    False).
    """
    cols = [LABEL, *CATEGORY_COLUMNS, *settings.numeric]
    train = train.select(*dict.fromkeys(cols))
    if not persist:
        return _fit_stages(train, settings)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_stages(train, settings)
    finally:
        train.unpersist()


def _fit_stages(train: DataFrame, settings: ModelSettings) -> PipelineModel:
    indexer, encoder, assembler, scaler, regression = fare_model_pipeline(settings).getStages()
    indexes = indexer.fit(train)
    if len(settings.numeric) + sum(len(values) - 1 for values in indexes.labelsArray) > settings.max_gathered_features:
        features = Pipeline(stages=[indexes, encoder, assembler, scaler]).fit(train)
        regression = (regression.setSolver("l-bfgs").setMaxIter(DISTRIBUTED_MAX_ITER)
                      .setTol(DISTRIBUTED_TOL))
        return PipelineModel(stages=[*features.stages, regression.fit(features.transform(train))])
    one_hot = encoder.fit(indexes.transform(train))
    low, high, products = _feature_products(train, list(settings.numeric), [list(values) for values in indexes.labelsArray])
    spark = train.sparkSession
    ends = spark.createDataFrame(pa.table({"ends": [low, high]})).select(array_to_vector("ends").alias("features"))
    points = _equal_points(products, low == high)
    rows = spark.createDataFrame(pa.table({"point": list(points[:, :-1]), LABEL: points[:, -1]}))
    fitted = regression.fit(rows.select(array_to_vector("point").alias("scaled_features"), LABEL))
    return PipelineModel(stages=[indexes, one_hot, assembler, scaler.fit(ends), fitted])


def _feature_products(train: DataFrame, numeric: list[str], labels: list[list[str]],
                      columns: list[str] = CATEGORY_COLUMNS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowest and highest value of every feature, and the mean product of each two of:
    one, the features scaled to these ranges, the label.

    Each task adds up one matrix; only its entries that are not zero are shuffled.
    """
    known = train.dropna(subset=columns).select(*columns, *(F.col(c).cast("double").alias(c) for c in [*numeric, LABEL]))
    ends = known.agg(*(end(c) for c in numeric for end in (F.min, F.max))).first()
    if ends[0] is None:
        raise ValueError("no training rows to fit the fare model to")
    low, high = np.array(ends[::2], float), np.array(ends[1::2], float)
    span = np.where(high > low, high - low, 1.0)
    terms = len(numeric) + 2  # one, the numbers, the label; then a place for each category value
    first = terms + np.cumsum([0, *map(len, labels)])
    width = int(first[-1])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        values = [pa.array(known_values, pa.string()) for known_values in labels]
        for batch in batches:
            scaled = [(batch.column(c).to_numpy(zero_copy_only=False) - low[i]) / span[i] for i, c in enumerate(numeric)]
            numbers = np.stack([np.ones(batch.num_rows), *scaled, batch.column(LABEL).to_numpy(zero_copy_only=False)])
            total[:terms, :terms] += numbers @ numbers.T
            places = [pc.index_in(batch.column(c), among).to_numpy(zero_copy_only=False).astype(np.int64) for c, among in zip(columns, values)]
            for i, place in enumerate(places):
                for term in range(terms):
                    total[term, first[i] : first[i + 1]] += np.bincount(place, numbers[term], len(labels[i]))
                for j in range(i, len(places)):
                    np.add.at(total, (first[i] + place, first[j] + places[j]), 1.0)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["at", "total"])

    sums = known.mapInArrow(add_up, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
    products = np.zeros(width * width)
    products[sums["at"].to_numpy()] = sums["total"].to_numpy()
    products = np.triu(products.reshape(width, width))
    products += np.triu(products, 1).T
    if not np.isfinite(products).all():
        raise ValueError("training rows of the fare model need a price and every number")
    # The last value of each column has no feature; the label goes last.
    used = [i for start, end in zip(first, first[1:]) for i in range(start, end - 1)]
    counts, rows = np.diag(products)[used], products[0, 0]
    order = [*range(terms - 1), *used, terms - 1]
    return np.append(low, counts == rows), np.append(high, counts > 0), products[np.ix_(order, order)] / rows


def _equal_points(products: np.ndarray, constant: np.ndarray) -> np.ndarray:
    """Points (features, label) whose means and mean products are ``products``, the
    first row of which belongs to the constant one. ``constant`` features are 0.5."""
    scale = np.ones(len(products))
    scale[-1] = np.sqrt(products[-1, -1]) or 1.0
    variances, axes = np.linalg.eigh(products / np.outer(scale, scale))
    root = np.sqrt(np.maximum(variances, 0.0))[:, None] * axes.T
    # Mirror the rows so that all have the same share of the constant one.
    mirror = root[:, 0] / np.linalg.norm(root[:, 0]) - len(root) ** -0.5
    if mirror @ mirror > 0:
        root -= np.outer(2 * mirror / (mirror @ mirror), mirror @ root)
    points = root[:, 1:] * np.sqrt(len(root)) * scale[1:]
    points[:, :-1][:, constant] = 0.5
    return points


def feature_stages(model: PipelineModel) -> PipelineModel:
    """The fitted stages before the regression (indexer to scaler)."""
    return PipelineModel(stages=model.stages[:-1])


def vocabulary(model: PipelineModel) -> dict[str, list[str]]:
    """The category values of each column in index order (small: one entry
    per distinct training value)."""
    indexer = model.stages[0]
    return dict(zip(indexer.getInputCols(), [list(v) for v in indexer.labelsArray]))


def slot_terms(model: PipelineModel, numeric: tuple[str, ...] = tuple(NUMERIC_FEATURES)) -> list[str]:
    """Name of every feature slot, in order: numeric names, then
    '<column>=<value>' for each value that owns an indicator."""
    terms = list(numeric)
    for column, values in vocabulary(model).items():
        terms += [f"{column}={v}" for v in values[:-1]]
    return terms


def coefficients(spark: SparkSession, model: PipelineModel,
                 numeric: tuple[str, ...] = tuple(NUMERIC_FEATURES)) -> DataFrame:
    """(term, slot, coefficient): the intercept, then one row per feature.

    The fitted model is small (one weight per feature), so its table is
    built from the driver's copy of the weights.
    """
    regression = model.stages[-1]
    weights = regression.coefficients.toArray().tolist()
    rows = [("intercept", None, float(regression.intercept))]
    rows += [(t, i, float(w)) for i, (t, w) in enumerate(zip(slot_terms(model, numeric), weights))]
    return spark.createDataFrame(rows, "term string, slot int, coefficient double")


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply the fitted stages; rows with an unseen category are left out."""
    return model.transform(rows)


def rmse(label: str = LABEL, prediction: str = "prediction") -> Column:
    """Root mean squared error, as an aggregate expression."""
    err = F.col(label) - F.col(prediction)
    return F.sqrt(F.avg(err * err))


def r_squared(label: str = LABEL, prediction: str = "prediction") -> Column:
    """1 - SSE / SST with SST about the mean label; NULL when undefined
    (no rows, or a constant label)."""
    err = F.col(label) - F.col(prediction)
    return F.lit(1.0) - F.try_divide(F.avg(err * err), F.var_pop(label))


def evaluate(predictions: DataFrame, label: str = LABEL, digits: int | None = None) -> DataFrame:
    """One row (n, rmse, r2) in one aggregation over the scored rows.

    Figures keep full precision unless ``digits`` asks for rounding (the
    page shows two decimals).
    """
    metrics = predictions.agg(F.count("*").alias("n"), rmse(label).alias("rmse"),
                              r_squared(label).alias("r2"))
    if digits is not None:
        metrics = metrics.select("n", F.bround("rmse", digits).alias("rmse"),
                                 F.bround("r2", digits).alias("r2"))
    return metrics


def scorecard(train: DataFrame, test: DataFrame, model: PipelineModel) -> DataFrame:
    """(n_train, n_test, rmse, r2) of a model over its test rows."""
    return (evaluate(predict(model, test))
            .select(F.lit(train.count()).cast("bigint").alias("n_train"),
                    F.col("n").alias("n_test"), "rmse", "r2"))


def eligible_for_scoring(model: PipelineModel, rows: DataFrame) -> tuple[DataFrame, Column]:
    """Rows made safe to transform, and a flag of those the model can price.

    A row can be priced when its journey date parsed and each category is a
    training value (compared exactly). Other rows get stand-in values so the
    transform runs as one narrow map with no join; their prediction is then
    set to NULL.
    """
    vocab = vocabulary(model)
    ok = F.col("journey_date").isNotNull()
    for column, values in vocab.items():
        ok = ok & F.col(column).isin(values)
    out = rows.withColumn("_priceable", ok)
    for column, values in vocab.items():
        out = out.withColumn(column, F.when(F.col("_priceable"), F.col(column)).otherwise(F.lit(values[0])))
    for c in NUMERIC_FEATURES:
        if c in out.columns:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    return out, F.col("_priceable")


def score_requests(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(request_id, prediction) for every request; NULL where it can't be priced."""
    safe, priceable = eligible_for_scoring(model, features)
    scored = model.transform(safe)
    return scored.select("request_id", F.when(priceable, F.col("prediction")).alias("prediction"))


def feature_arrays(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(fare_id, is_train, features, scaled) for rows the model can encode."""
    encoded = feature_stages(model).transform(rows)
    return encoded.select("fare_id", "is_train",
                          vector_to_array("features").alias("features"),
                          vector_to_array("scaled_features").alias("scaled"))
