"""Approximate summaries that stay cheap on very large fare tables.

* Quantiles use Spark's ``percentile_approx`` (a mergeable quantile sketch
  per group, rank error 1 / accuracy).
* Distinct counts use ``approx_count_distinct`` (HyperLogLog++).
* Heavy hitters use ``approx_top_k`` (a mergeable frequent-items sketch of
  bounded size).
* Sampling estimates scale a hash-decided sample of fares back up; the
  sample is taken before deduplication, so only sampled rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_route_price_quantiles(prepared: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile Price per route."""
    q = F.percentile_approx("Price", [0.1, 0.5, 0.9], accuracy)
    return (prepared.groupBy("Source", "Destination")
            .agg(F.count("*").alias("n_flights"), q.alias("_q"))
            .select("Source", "Destination", "n_flights",
                    F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def approx_distinct_routes_per_airline(prepared_with_route: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct non-null routes per airline."""
    return prepared_with_route.groupBy("Airline").agg(
        F.count("*").alias("n_flights"),
        F.approx_count_distinct("Route", rsd).cast("double").alias("approx_routes"))


def approx_destination_heavy_hitters(prepared: DataFrame, min_share: float = 0.05,
                                     max_tracked: int = 10_000) -> DataFrame:
    """Destinations holding at least ``min_share`` of the rows, shares estimated.

    A NULL destination counts as a value. Each task tracks ``max_tracked``
    values at most; an estimate is never below the true share and at most
    about 3.5 / ``max_tracked`` above it, so no such destination is missed.
    """
    top = F.call_function("approx_top_k", F.col("Destination"),
                          F.lit(int(1 / min_share) + 5), F.lit(max_tracked))
    counted = prepared.agg(top.alias("top"), F.count("*").alias("n"))
    return (counted.select(F.explode("top").alias("hit"), "n")
            .select(F.col("hit.item").alias("Destination"),
                    (F.col("hit.count") / F.col("n")).alias("est_share"))
            .where(F.col("est_share") >= min_share))


def fare_sample(rows: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Keep each fare with probability ``fraction``, decided by a seeded hash
    of its fare_id.

    Every copy of a fare gets the same decision, so the sample can be taken
    at the scan, before deduplication: the filter is on the deduplication
    key, Spark pushes it below the first-copy window, and only the sampled
    rows are shuffled.
    """
    buckets = 1_000_000
    kept = F.pmod(F.xxhash64(F.lit(seed), F.col("fare_id")), F.lit(buckets)) < int(fraction * buckets)
    return rows.where(kept)


def sampled_monthly_spend_estimate(prepared: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Monthly rows and spending estimated from a sample of ``fraction`` of
    the fares (see :func:`fare_sample`), scaled back up."""
    return (prepared.groupBy("month")
            .agg((F.count("*") / fraction).alias("est_rows"),
                 (F.sum("Price") / fraction).alias("est_spend")))
