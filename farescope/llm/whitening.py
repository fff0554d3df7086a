"""Embeddings turned and scaled so that their components are uncorrelated.

Entries become whole numbers, and their products are summed exactly: each task
subtracts the least value of every dimension and packs what is left bit by bit,
one bit of 64 rows to a word. Two dimensions' bits that are both set are counted
with AND and a population count; weighted by their places, these counts add up to
the sum of products. The sums of all tasks are centred as whole numbers on the
driver, so the covariance carries no rounding error into its eigenvectors.

Sums are over the distinct vectors: a vector that occurs a million times counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole numbers to one unit of an entry.
STEPS = 256
COMPONENTS = 4
#: Entries that are worked on together.
BLOCK_ENTRIES = 1 << 20
#: A sum travels as five numbers of 32 bits, which add up without overflow.
LIMBS = 5


@dataclass
class Whitening:
    """``axes`` has a unit vector for each component, ``variances`` falls. ``total`` is the
    variance of all dimensions, ``error`` the largest entry of the whitened vectors'
    covariance minus the identity."""

    rows: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total: float
    error: float | None


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and the vector ``x`` in whole numbers, without rows whose ``embedding`` is
    null or has entries that are null or not finite. Shorter vectors are filled with zeros."""
    finite = F.forall("embedding", lambda entry: entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf")))
    kept = vectors.where(F.col("embedding").isNotNull() & finite)
    width = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    whole = F.transform("embedding", lambda entry: F.floor(entry.cast("double") * STEPS).cast("long"))
    return kept.select("vec_id", F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("embedding"))).alias("x"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            width = len(batch.column("x")[start])
            part = batch.slice(start, max(1, BLOCK_ENTRIES // max(width, 1)))
            yield part, part.column("x").flatten().to_numpy().reshape(part.num_rows, width)
            start += part.num_rows


def product_sums(x: np.ndarray) -> np.ndarray:
    """For any two columns of ``x``, the exact sum of their products over all rows."""
    rows, width = x.shape
    least = x.min(axis=0)
    shifted = x.view(np.uint64) - least.view(np.uint64)
    depth = int(shifted.max()).bit_length()
    planes = np.zeros((depth, width, -(-rows // 64) * 8), np.uint8)
    for place in range(depth):
        bits = np.packbits((shifted >> np.uint64(place) & np.uint64(1)).astype(bool), axis=0)
        planes[place, :, : len(bits)] = bits.T
    words = planes.view(np.uint64)
    counts = np.zeros((2 * depth, width, width), np.int64)  # by the weight of a pair of bits
    for place in range(depth):
        for column in range(width):
            both = np.bitwise_count(words[:, column:] & words[place, column]).sum(axis=2, dtype=np.int64)
            counts[place : place + depth, column, column:] += both
    sums = np.bitwise_count(words).sum(axis=2, dtype=np.int64)
    weigh = lambda parts: sum((part.astype(object) << place for place, part in enumerate(parts)), np.zeros(parts.shape[1:], object))
    products, sums, low = weigh(counts), weigh(sums), least.astype(object)
    products = np.triu(products) + np.triu(products, 1).T
    return products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of products of a task's vectors. A last dimension that is 1 in every row
    makes them include the sums of all dimensions and the number of rows."""
    total = None
    for _, x in _blocks(batches):
        found = product_sums(np.column_stack([x, np.ones(len(x), np.int64)]))
        total = found if total is None else total + found
    if total is None:
        return
    one, other = np.triu_indices(len(total))
    values = total[one, other]
    limbs = [(values >> 32 * k) & 0xFFFFFFFF for k in range(LIMBS - 1)] + [values >> 32 * (LIMBS - 1)]
    yield pa.RecordBatch.from_arrays(
        [pa.array(one.astype(np.int32)), pa.array(other.astype(np.int32)), *(pa.array(limb.astype(np.int64)) for limb in limbs)],
        ["one", "other", *(f"limb{k}" for k in range(LIMBS))])


def fit_whitening(whole: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit the leading components of the distinct vectors ``x``; None if there are none.

    The driver gets one row for any two dimensions, whatever the number of vectors."""
    limbs = [f"limb{k}" for k in range(LIMBS)]
    parts = whole.select("x").distinct().mapInArrow(_scatter, "one int, other int, " + ", ".join(f"{limb} long" for limb in limbs))
    found = parts.groupBy("one", "other").agg(*(F.sum(limb).alias(limb) for limb in limbs)).collect()
    if not found:
        return None
    width = max(row.other for row in found)
    products = np.zeros((width + 1, width + 1), object)
    for row in found:
        products[row.one, row.other] = products[row.other, row.one] = sum(row[limb] << 32 * k for k, limb in enumerate(limbs))
    rows, sums = products[width, width], products[:width, width]
    centred = rows * products[:width, :width] - np.outer(sums, sums)
    covariance = (centred / (rows * rows)).astype(float).reshape(width, width)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes.T[::-1][:components]
    real = variances > np.finfo(float).eps * width * max(variances.max(initial=0), 0)
    variances = np.where(real, variances, 0.0)
    scaled = axes[real] / np.sqrt(variances[real])[:, None]
    error = float(np.abs(scaled @ covariance @ scaled.T - np.eye(len(scaled))).max()) if real.any() else None
    return Whitening(int(rows), [int(s) for s in sums], axes, variances, float(np.trace(covariance)), error)


def whiten(whole: DataFrame, model: Whitening | None) -> DataFrame:
    """One row for each row of ``whole`` (vec_id, x) and each component, from 1 on.

    Returns vec_id, component, deviation (the squared distance to the mean, times the
    square of the number of fitted vectors, exact; null beyond the range of a long) and
    whitened (null for a component without variance). Repeated rows each get theirs.
    """
    schema = "vec_id long, component int, deviation long, whitened double"
    if model is None or not len(model.axes):
        return whole.sparkSession.createDataFrame([], schema)
    mean = np.array([total / model.rows for total in model.sums])
    with np.errstate(divide="ignore", invalid="ignore"):
        axes = np.where(model.variances[:, None] > 0, model.axes / np.sqrt(model.variances)[:, None], np.nan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array(model.sums, object)
        for batch, x in _blocks(batches):
            most = model.rows * max(abs(int(x.max())), abs(int(x.min()))) + int(abs(sums).max())
            kind = np.int64 if most * most * len(sums) < 2**63 else object
            distance = ((x.astype(kind) * model.rows - sums.astype(kind)) ** 2).sum(axis=1)
            distance = pa.array([value if value < 2**63 else None for value in distance.tolist()], pa.int64())
            found = (x - mean) @ axes.T
            row = np.repeat(np.arange(len(x)), len(axes))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(row)), pa.array(np.tile(np.arange(1, len(axes) + 1, dtype=np.int32), len(x))),
                 distance.take(pa.array(row)), pa.array(found.ravel(), from_pandas=True)],
                ["vec_id", "component", "deviation", "whitened"])

    return whole.mapInArrow(run, schema)
