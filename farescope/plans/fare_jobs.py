"""Batch jobs over a folder of fare tables: each takes ``(spark, data_dir)``.

A job reads the tables it needs with their declared schemas, runs the
operators and returns a lazy DataFrame; jobs whose purpose is to keep a table
(the curated fares, the prepared table, the quarantine) also write it below
the session's shared checkpoint folder and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farescope.operators import approx, curation, lookups, routes, summaries
from farescope.operators.prepare import JOURNEY_DATE_SQL, PREPARED_FROM_CURATED_CTE
from farescope.operators.prepare import prepare_fares as _prepare
from farescope.operators.prepare import request_features as _request_features
from farescope.sources import storage
from farescope.sources.tables import read_table


# -- shared inputs -----------------------------------------------------------

def deduped_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first received copy of every fare (lazy; not written)."""
    return curation.dedupe_fare_deliveries(read_table(spark, data_dir, "fare_rows"))


def prepared_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared table of the deduplicated fares (lazy; not written)."""
    return _prepare(deduped_fares(spark, data_dir))


def corrected_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated fares with the corrections merged in (lazy)."""
    return curation.apply_fare_corrections(
        deduped_fares(spark, data_dir).select(*curation.CURATED_COLUMNS),
        read_table(spark, data_dir, "fare_corrections"))


# -- curation ----------------------------------------------------------------

def dedupe_fare_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated fare table (first copy per fare_id)."""
    path = storage.job_dir(spark, "deduped_fares", data_dir)
    return storage.write_and_reload(deduped_fares(spark, data_dir), path)


def write_checked_fares(spark: SparkSession, fare_rows: DataFrame, table_dir: str) -> DataFrame:
    """Write every landed row once, as a new version partitioned into
    ``outcome=validated`` and ``outcome=quarantine``; return the quarantine
    (ids and reasons)."""
    written = storage.write_and_reload(curation.checked_fare_rows(fare_rows), table_dir, ["outcome"])
    return (written.where(F.col("outcome") == "quarantine")
            .select("fare_id", "delivery_id", "source_file", "sheet_row", "reasons"))


def validate_fare_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every landed row to the validated or the quarantine table in one
    pass; return the quarantine."""
    return write_checked_fares(spark, read_table(spark, data_dir, "fare_rows"),
                               storage.job_dir(spark, "checked_fares", data_dir))


def apply_fare_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the curated fare table with corrections merged."""
    path = storage.job_dir(spark, "curated_fares", data_dir)
    return storage.write_and_reload(corrected_fares(spark, data_dir), path)


def correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corrected fare: how many corrections, first and last correction
    time, price before and after, and whether it was deleted."""
    return curation.correction_history(deduped_fares(spark, data_dir),
                                       read_table(spark, data_dir, "fare_corrections"))


def reconcile_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced against landed rows per delivery, to find truncated or incomplete files."""
    return curation.reconcile_delivery_counts(read_table(spark, data_dir, "fare_files"),
                                              read_table(spark, data_dir, "fare_rows"))


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: landed rows and rows failing each validation check, for
    follow-up with the sending agency."""
    return curation.delivery_quality_report(read_table(spark, data_dir, "fare_files"),
                                            read_table(spark, data_dir, "fare_rows"))


def sender_delivery_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency and month of receipt: failing-row share and short-delivery share."""
    return curation.sender_delivery_quality_trend(read_table(spark, data_dir, "fare_files"),
                                                  read_table(spark, data_dir, "fare_rows"))


def late_received_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares first received after their journey date, with how many days late."""
    return curation.late_received_fares(deduped_fares(spark, data_dir))


def content_duplicate_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of fares that repeat the same journey and price under different fare_ids."""
    return curation.content_duplicate_journeys(deduped_fares(spark, data_dir))


# -- preparation -------------------------------------------------------------

def prepare_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the prepared fare table."""
    path = storage.job_dir(spark, "prepared_fares", data_dir)
    return storage.write_and_reload(prepared_fares(spark, data_dir), path)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's input features for every quote request."""
    return _request_features(read_table(spark, data_dir, "fare_requests"))


def total_duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole trip duration in minutes for every prepared fare."""
    return routes.total_duration_minutes(deduped_fares(spark, data_dir))


def overnight_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival date and days after departure for every prepared fare."""
    return routes.overnight_arrivals(deduped_fares(spark, data_dir))


# -- summaries ---------------------------------------------------------------

def monthly_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spending per month of year, years pooled (the dashboard's monthly chart)."""
    return summaries.monthly_spending(prepared_fares(spark, data_dir))


def corrected_monthly_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spending after corrections, with the change against before."""
    after = summaries.monthly_spending(_prepare(corrected_fares(spark, data_dir)))
    before = summaries.monthly_spending(prepared_fares(spark, data_dir)).withColumnRenamed(
        "total_spend", "before")
    joined = after.join(before, after["month"].eqNullSafe(before["month"]), "left")
    return joined.select(after["month"], after["total_spend"],
                         (after["total_spend"] - F.coalesce(before["before"], F.lit(0.0))).alias("delta"))


def destination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced fares per destination, by exact destination text."""
    return summaries.destination_counts(prepared_fares(spark, data_dir))


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced fares per departure hour."""
    return summaries.hourly_counts(prepared_fares(spark, data_dir))


def destination_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All destinations ranked by priced fares, most popular first."""
    return summaries.destination_ranking(prepared_fares(spark, data_dir))


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most popular destinations (the dashboard's destination chart)."""
    return summaries.top_destinations(prepared_fares(spark, data_dir), k=10)


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """All departure hours ranked by priced fares (the dashboard's peak-hours chart)."""
    return summaries.peak_hours(prepared_fares(spark, data_dir))


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's series table, replacing the last run; return it."""
    path = storage.job_dir(spark, "dashboard_series", data_dir)
    return storage.write_and_reload(summaries.dashboard_series(prepared_fares(spark, data_dir)), path)


def monthly_spending_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending and fares per calendar month, years kept apart."""
    return summaries.monthly_spending_by_year(prepared_fares(spark, data_dir))


def spend_by_airline_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending and fares per airline and calendar month."""
    return summaries.spend_by_airline_month(prepared_fares(spark, data_dir))


def cumulative_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending per calendar month with its running total."""
    return summaries.cumulative_monthly_spend(prepared_fares(spark, data_dir))


def month_over_month_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in spending from each calendar month to the next."""
    return summaries.month_over_month_spend(prepared_fares(spark, data_dir))


def airline_market_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airline's share of the fares of every calendar month."""
    return summaries.airline_market_share_monthly(prepared_fares(spark, data_dir))


def destination_share_of_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each destination's spending and its share of all spending."""
    return summaries.destination_share_of_spend(prepared_fares(spark, data_dir))


def departure_hour_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, lowest and highest fare per departure hour."""
    return summaries.departure_hour_price_profile(prepared_fares(spark, data_dir))


def price_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares and spending in price bands of 1,000."""
    return summaries.price_band_histogram(prepared_fares(spark, data_dir))


def top3_destinations_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most popular destinations of every calendar month."""
    return summaries.top3_destinations_per_month(prepared_fares(spark, data_dir))


def busiest_routes_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest origin-destination pairs of every weekday."""
    return summaries.busiest_routes_by_weekday(prepared_fares(spark, data_dir))


def destination_rank_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations of every origin ranked by fares (ties share a rank)."""
    return summaries.destination_rank_by_source(prepared_fares(spark, data_dir))


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending and fares over every combination of airline, destination and month, with subtotals."""
    return summaries.spend_cube(prepared_fares(spark, data_dir))


def stops_price_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average fare per airline for each stop count, one column per count."""
    return summaries.stops_price_pivot(prepared_fares(spark, data_dir))


def weekend_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekend against mean weekday fare per destination."""
    return summaries.weekend_price_gap(prepared_fares(spark, data_dir))


def carrier_destination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct origins, destinations and routes each airline serves."""
    return summaries.carrier_destination_coverage(prepared_fares(spark, data_dir))


# -- routes and prices -------------------------------------------------------

def route_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, minimum, maximum, mean and standard deviation of fares per route."""
    return routes.route_price_stats(prepared_fares(spark, data_dir))


def route_price_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median fare per route."""
    return routes.route_price_median(prepared_fares(spark, data_dir))


def route_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares far above the usual price of their route (interquartile-range rule)."""
    return routes.route_price_outliers(prepared_fares(spark, data_dir))


def route_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fare per route and calendar month with the change from the month before."""
    return routes.route_price_trend(prepared_fares(spark, data_dir))


def route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes and intermediate stops of every fare's route."""
    return routes.route_legs(deduped_fares(spark, data_dir))


def route_leg_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares flying each airport-to-airport leg."""
    return routes.route_leg_traffic(routes.route_legs(deduped_fares(spark, data_dir)))


def route_stop_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares whose route disagrees with their stated number of stops."""
    return routes.route_stop_mismatch(deduped_fares(spark, data_dir))


def connection_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest legs between every pair of connected airports over the flown legs."""
    legs = routes.route_leg_traffic(routes.route_legs(deduped_fares(spark, data_dir)))
    return routes.connection_reachability(legs, storage.job_dir(spark, "reachability", data_dir))


# -- approximate summaries ---------------------------------------------------

def approx_route_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile fares per route."""
    return approx.approx_route_price_quantiles(prepared_fares(spark, data_dir))


def approx_distinct_routes_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct routes per airline."""
    with_route = _prepare(deduped_fares(spark, data_dir), extra={"Route": F.col("Route")})
    return approx.approx_distinct_routes_per_airline(with_route)


def approx_destination_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations holding at least 5% of fares, found with bounded memory."""
    return approx.approx_destination_heavy_hitters(prepared_fares(spark, data_dir))


def sampled_monthly_spend_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fares and spending estimated from a 10% sample of fares."""
    sampled = approx.fare_sample(read_table(spark, data_dir, "fare_rows"), fraction=0.1)
    return approx.sampled_monthly_spend_estimate(_prepare(curation.dedupe_fare_deliveries(sampled)))


# -- category lookups --------------------------------------------------------

def normalize_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every airline spelling with its carrier, through the text normal form and aliases."""
    return lookups.normalize_carriers(read_table(spark, data_dir, "fare_rows"),
                                      read_table(spark, data_dir, "fare_requests"),
                                      read_table(spark, data_dir, "carriers"))


def normalize_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every origin or destination spelling with its city, through the text normal form and aliases."""
    return lookups.normalize_cities(read_table(spark, data_dir, "fare_rows"),
                                    read_table(spark, data_dir, "fare_requests"),
                                    read_table(spark, data_dir, "cities"))


def unmatched_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline and city spellings that match no known carrier or city, for cleanup."""
    return lookups.unmatched_category_values(read_table(spark, data_dir, "fare_rows"),
                                             read_table(spark, data_dir, "fare_requests"),
                                             read_table(spark, data_dir, "carriers"),
                                             read_table(spark, data_dir, "cities"))


# DuckDB check of corrected_monthly_spending over the raw tables.
CORRECTED_MONTHLY_SPENDING_SQL = (
    curation.CORRECTED_CURATED_CTES + "," + PREPARED_FROM_CURATED_CTE + f""",
before AS (SELECT CAST(month({JOURNEY_DATE_SQL}) AS INTEGER) AS month, sum(Price) AS total
           FROM deduped WHERE Price IS NOT NULL AND NOT isnan(Price) GROUP BY 1),
after AS (SELECT month, sum(Price) AS total_spend FROM prepared GROUP BY month)
SELECT a.month, a.total_spend, a.total_spend - coalesce(b.total, 0) AS delta
FROM after a LEFT JOIN before b ON a.month IS NOT DISTINCT FROM b.month""")


def carrier_spend_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares and spending per carrier once spellings are mapped to the carrier list."""
    return lookups.carrier_spend_normalized(prepared_fares(spark, data_dir),
                                            read_table(spark, data_dir, "carriers"))


def destination_counts_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced fares per destination city once spellings are mapped to the city list."""
    return lookups.destination_counts_normalized(prepared_fares(spark, data_dir),
                                                 read_table(spark, data_dir, "cities"))
