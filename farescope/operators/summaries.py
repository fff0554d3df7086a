"""Grouped summaries of the prepared fare table: spending, popularity, hours.

Every summary is a single keyed aggregation (map-side partial aggregation,
then one shuffle of partial results), so a hot key such as a destination with
a tenth of all rows is absorbed before the shuffle. Rankings and running
totals are windows over the aggregated rows, whose number is bounded by the
key's distinct values (months, hours, destinations), never by the row count.

Grouping keys are compared exactly: a NULL key forms its own group, and
values that differ in case, spaces or Unicode form are different groups.
Ties in rankings are broken by the key, ascending, NULL last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farescope.operators.prepare import PREPARED_FARES_CTES

def _n() -> Column:
    return F.count("*").alias("n_flights")


def _spend() -> Column:
    return F.sum("Price").alias("total_spend")


def _month_index(year: Column | str = "year", month: Column | str = "month") -> Column:
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + m - 1


def monthly_spending(prepared: DataFrame) -> DataFrame:
    """Sum of Price per month of year, all years pooled; NULL month kept."""
    return prepared.groupBy("month").agg(_spend())


def destination_counts(prepared: DataFrame) -> DataFrame:
    """Rows per exact Destination text."""
    return prepared.groupBy("Destination").agg(_n())


def hourly_counts(prepared: DataFrame) -> DataFrame:
    """Rows per departure hour (unreadable times sit in hour 0)."""
    return prepared.groupBy("dep_hour").agg(_n())


def _numbered(df: DataFrame, *order: Column) -> DataFrame:
    # The window runs over aggregated rows (one per key), not over fares.
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def destination_ranking(prepared: DataFrame) -> DataFrame:
    """All destinations by count, descending; ties by name, NULL last."""
    ranked = _numbered(destination_counts(prepared),
                       F.desc("n_flights"), F.asc_nulls_last("Destination"))
    return ranked.select("position", "Destination", "n_flights")


def top_destinations(prepared: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most popular destinations (all of them if fewer).

    The sort and limit run as one top-k step, so only ``k`` rows per task
    travel; positions are numbered after the cut.
    """
    top = (destination_counts(prepared)
           .orderBy(F.desc("n_flights"), F.asc_nulls_last("Destination"))
           .limit(k))
    return _numbered(top, F.desc("n_flights"), F.asc_nulls_last("Destination")).select(
        "position", "Destination", "n_flights")


def peak_hours(prepared: DataFrame) -> DataFrame:
    """Every departure hour by count, descending; ties by hour; no limit."""
    return _numbered(hourly_counts(prepared), F.desc("n_flights"), F.asc("dep_hour")).select(
        "position", "dep_hour", "n_flights")


PANELS = ("monthly_spending", "top_destinations", "peak_hours")


def dashboard_series(prepared: DataFrame, k: int = 10) -> DataFrame:
    """The three dashboard bar charts as one long table (panel, position, x, y).

    One scan and one aggregation: grouping sets compute the monthly sums,
    the destination counts and the hour counts together; a window per panel
    then numbers the (few) aggregated rows and the destination panel keeps
    its first ``k``.
    """
    agg = (prepared.groupingSets([["month"], ["Destination"], ["dep_hour"]],
                                 "month", "Destination", "dep_hour")
           .agg(F.sum("Price").alias("spend"), F.count("*").alias("n"),
                F.grouping_id().alias("gid")))
    return number_panels(agg, k)


def number_panels(agg: DataFrame, k: int, per: tuple[str, ...] = ()) -> DataFrame:
    """Name, order and number the dashboard's groups, apart for each value of ``per``.

    ``agg`` has month, Destination, dep_hour, spend, n and gid, whose last three bits
    tell which of the three columns are rolled up."""
    # grouping_id bits: month 4, Destination 2, dep_hour 1 (1 = rolled up).
    panel = (F.when(F.col("gid") == 3, F.lit("monthly_spending"))
             .when(F.col("gid") == 5, F.lit("top_destinations"))
             .otherwise(F.lit("peak_hours")))
    is_month = F.col("panel") == "monthly_spending"
    is_hour = F.col("panel") == "peak_hours"
    order = [
        F.when(is_month, F.col("month").isNull().cast("bigint")).otherwise(-F.col("n")),
        F.when(is_month, F.col("month")).when(is_hour, F.col("dep_hour")),
        F.asc_nulls_last("Destination"),
    ]
    numbered = (agg.withColumn("panel", panel)
                .withColumn("position", F.row_number().over(
                    Window.partitionBy(*per, "panel").orderBy(*order))))
    x = (F.when(is_month, F.col("month").cast("string"))
         .when(is_hour, F.col("dep_hour").cast("string"))
         .otherwise(F.col("Destination")))
    y = F.when(is_month, F.col("spend")).otherwise(F.col("n").cast("double"))
    return (numbered.where((F.col("panel") != "top_destinations") | (F.col("position") <= k))
            .select(*per, "panel", F.col("position").cast("int").alias("position"),
                    x.alias("x"), y.alias("y")))


def monthly_spending_by_year(prepared: DataFrame) -> DataFrame:
    """Spending and rows per calendar month, years apart; bad dates grouped."""
    return prepared.groupBy("year", "month").agg(_spend(), _n())


def spend_by_airline_month(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("Airline", "year", "month").agg(_spend(), _n())


def _calendar_months(prepared: DataFrame) -> DataFrame:
    return (prepared.where(F.col("journey_date").isNotNull())
            .groupBy("year", "month").agg(_spend())
            .withColumn("_idx", _month_index()))


def cumulative_monthly_spend(prepared: DataFrame) -> DataFrame:
    """Spending per calendar month with its running total in calendar order."""
    running = Window.orderBy("_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (_calendar_months(prepared)
            .withColumn("running_spend", F.sum("total_spend").over(running))
            .select("year", "month", "total_spend", "running_spend"))


def month_over_month_spend(prepared: DataFrame) -> DataFrame:
    """Change in spending from the calendar month just before.

    The previous month is found by a range frame one month wide on the month
    index, so a gap in the calendar gives NULL rather than an older month.
    """
    previous = Window.orderBy("_idx").rangeBetween(-1, -1)
    months = _calendar_months(prepared).withColumn(
        "prev_spend", F.sum("total_spend").over(previous))
    change = F.col("total_spend") - F.col("prev_spend")
    return months.select(
        "year", "month", "total_spend", "prev_spend", change.alias("change"),
        F.try_divide(change, F.col("prev_spend")).alias("change_ratio"))


def airline_market_share_monthly(prepared: DataFrame) -> DataFrame:
    """Each airline's share of the rows of every calendar month."""
    counts = (prepared.where(F.col("journey_date").isNotNull())
              .groupBy("year", "month", "Airline").agg(_n()))
    month_total = F.sum("n_flights").over(Window.partitionBy("year", "month"))
    return counts.withColumn("share", F.col("n_flights") / month_total)


def destination_share_of_spend(prepared: DataFrame) -> DataFrame:
    """Each destination's spending and its share of all spending."""
    per_dest = prepared.groupBy("Destination").agg(_spend())
    total = F.sum("total_spend").over(Window.partitionBy(F.lit(1)))
    return per_dest.withColumn("share", F.try_divide(F.col("total_spend"), total))


def departure_hour_price_profile(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("dep_hour").agg(
        _n(), F.avg("Price").alias("avg_price"),
        F.min("Price").alias("min_price"), F.max("Price").alias("max_price"))


def price_band_histogram(prepared: DataFrame, width: int = 1000) -> DataFrame:
    """Rows and spending per price band [k*width, (k+1)*width)."""
    band = (F.floor(F.col("Price") / width) * width).cast("bigint")
    return prepared.groupBy(band.alias("band_start")).agg(_n(), _spend())


def top3_destinations_per_month(prepared: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest destinations of every calendar month."""
    counts = (prepared.where(F.col("journey_date").isNotNull())
              .groupBy("year", "month", "Destination").agg(_n()))
    order = Window.partitionBy("year", "month").orderBy(
        F.desc("n_flights"), F.asc_nulls_last("Destination"))
    return (counts.withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= k)
            .select("year", "month", "position", "Destination", "n_flights"))


def busiest_routes_by_weekday(prepared: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest origin-destination pairs of every weekday."""
    counts = (prepared.where(F.col("weekday").isNotNull())
              .groupBy("weekday", "Source", "Destination").agg(_n()))
    order = Window.partitionBy("weekday").orderBy(
        F.desc("n_flights"), F.asc_nulls_last("Source"), F.asc_nulls_last("Destination"))
    return (counts.withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= k)
            .select("weekday", "position", "Source", "Destination", "n_flights"))


def destination_rank_by_source(prepared: DataFrame) -> DataFrame:
    """Destinations of each origin ranked by rows; equal counts share a rank."""
    counts = prepared.groupBy("Source", "Destination").agg(_n())
    return counts.withColumn(
        "rank", F.rank().over(Window.partitionBy("Source").orderBy(F.desc("n_flights"))))


def spend_cube(prepared: DataFrame) -> DataFrame:
    """Spending and rows over every subset of {Airline, Destination, month}.

    level adds 1, 2 and 4 for a rolled-up Airline, Destination and month.
    """
    level = F.grouping("Airline") + 2 * F.grouping("Destination") + 4 * F.grouping("month")
    return (prepared.cube("Airline", "Destination", "month")
            .agg(level.cast("int").alias("level"), _spend(), _n())
            .select("level", "Airline", "Destination", "month", "total_spend", "n_flights"))


def stops_price_pivot(prepared: DataFrame, max_stops: int = 4) -> DataFrame:
    """Average fare per airline for each stop count 0..max_stops, as columns."""
    return prepared.groupBy("Airline").agg(
        _n(), *[F.avg(F.when(F.col("stops") == n, F.col("Price"))).alias(f"avg_price_stops_{n}")
              for n in range(max_stops + 1)])


def weekend_price_gap(prepared: DataFrame) -> DataFrame:
    """Mean weekend against mean weekday fare per destination."""
    weekend = F.col("is_weekend") == 1
    weekday = F.col("is_weekend") == 0
    return (prepared.where(F.col("journey_date").isNotNull())
            .groupBy("Destination").agg(
                F.count_if(weekend).alias("n_weekend"),
                F.count_if(weekday).alias("n_weekday"),
                F.avg(F.when(weekend, F.col("Price"))).alias("weekend_avg"),
                F.avg(F.when(weekday, F.col("Price"))).alias("weekday_avg"))
            .withColumn("gap", F.col("weekend_avg") - F.col("weekday_avg")))


def carrier_destination_coverage(prepared: DataFrame) -> DataFrame:
    """Distinct origins, destinations and routes each airline serves."""
    pair = F.when(F.col("Source").isNotNull() & F.col("Destination").isNotNull(),
                  F.struct("Source", "Destination"))
    return prepared.groupBy("Airline").agg(
        _n(),
        F.count_distinct("Source").alias("n_sources"),
        F.count_distinct("Destination").alias("n_destinations"),
        F.count_distinct(pair).alias("n_pairs"))


# ---------------------------------------------------------------------------
# The same summaries in DuckDB SQL over the raw tables, as independent checks.

MONTHLY_SPENDING_SQL = PREPARED_FARES_CTES + """
SELECT month, sum(Price) AS total_spend FROM prepared GROUP BY month"""

DESTINATION_COUNTS_SQL = PREPARED_FARES_CTES + """
SELECT Destination, count(*) AS n_flights FROM prepared GROUP BY Destination"""

HOURLY_COUNTS_SQL = PREPARED_FARES_CTES + """
SELECT dep_hour, count(*) AS n_flights FROM prepared GROUP BY dep_hour"""

DESTINATION_RANKING_SQL = PREPARED_FARES_CTES + """
SELECT CAST(row_number() OVER (ORDER BY n_flights DESC, Destination ASC NULLS LAST) AS INTEGER) AS position,
       Destination, n_flights
FROM (SELECT Destination, count(*) AS n_flights FROM prepared GROUP BY Destination)"""

TOP_DESTINATIONS_SQL = "SELECT * FROM (" + DESTINATION_RANKING_SQL + ") WHERE position <= 10"

PEAK_HOURS_SQL = PREPARED_FARES_CTES + """
SELECT CAST(row_number() OVER (ORDER BY n_flights DESC, dep_hour ASC) AS INTEGER) AS position,
       dep_hour, n_flights
FROM (SELECT dep_hour, count(*) AS n_flights FROM prepared GROUP BY dep_hour)"""

DASHBOARD_SERIES_SQL = PREPARED_FARES_CTES + """
SELECT 'monthly_spending' AS panel,
       CAST(row_number() OVER (ORDER BY month ASC NULLS LAST) AS INTEGER) AS position,
       CAST(month AS VARCHAR) AS x, sum(Price) AS y
FROM prepared GROUP BY month
UNION ALL
SELECT * FROM (
  SELECT 'top_destinations' AS panel,
         CAST(row_number() OVER (ORDER BY count(*) DESC, Destination ASC NULLS LAST) AS INTEGER) AS position,
         Destination AS x, CAST(count(*) AS DOUBLE) AS y
  FROM prepared GROUP BY Destination) WHERE position <= 10
UNION ALL
SELECT 'peak_hours', CAST(row_number() OVER (ORDER BY count(*) DESC, dep_hour) AS INTEGER),
       CAST(dep_hour AS VARCHAR), CAST(count(*) AS DOUBLE)
FROM prepared GROUP BY dep_hour"""

MONTHLY_SPENDING_BY_YEAR_SQL = PREPARED_FARES_CTES + """
SELECT year, month, sum(Price) AS total_spend, count(*) AS n_flights FROM prepared GROUP BY year, month"""

SPEND_BY_AIRLINE_MONTH_SQL = PREPARED_FARES_CTES + """
SELECT Airline, year, month, sum(Price) AS total_spend, count(*) AS n_flights
FROM prepared GROUP BY Airline, year, month"""

CUMULATIVE_MONTHLY_SPEND_SQL = PREPARED_FARES_CTES + """
SELECT year, month, total_spend,
       sum(total_spend) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_spend
FROM (SELECT year, month, sum(Price) AS total_spend FROM prepared
      WHERE journey_date IS NOT NULL GROUP BY year, month)"""

MONTH_OVER_MONTH_SPEND_SQL = PREPARED_FARES_CTES + """,
m AS (SELECT year, month, sum(Price) AS total_spend FROM prepared
      WHERE journey_date IS NOT NULL GROUP BY year, month)
SELECT a.year, a.month, a.total_spend, b.total_spend AS prev_spend,
       a.total_spend - b.total_spend AS change,
       CASE WHEN b.total_spend <> 0 THEN (a.total_spend - b.total_spend) / b.total_spend END AS change_ratio
FROM m a LEFT JOIN m b ON b.year * 12 + b.month = a.year * 12 + a.month - 1"""

AIRLINE_MARKET_SHARE_MONTHLY_SQL = PREPARED_FARES_CTES + """
SELECT year, month, Airline, n_flights,
       n_flights / sum(n_flights) OVER (PARTITION BY year, month) AS share
FROM (SELECT year, month, Airline, count(*) AS n_flights FROM prepared
      WHERE journey_date IS NOT NULL GROUP BY year, month, Airline)"""

DESTINATION_SHARE_OF_SPEND_SQL = PREPARED_FARES_CTES + """
SELECT Destination, total_spend,
       CASE WHEN sum(total_spend) OVER () <> 0 THEN total_spend / sum(total_spend) OVER () END AS share
FROM (SELECT Destination, sum(Price) AS total_spend FROM prepared GROUP BY Destination)"""

DEPARTURE_HOUR_PRICE_PROFILE_SQL = PREPARED_FARES_CTES + """
SELECT dep_hour, count(*) AS n_flights, avg(Price) AS avg_price, min(Price) AS min_price,
       max(Price) AS max_price
FROM prepared GROUP BY dep_hour"""

PRICE_BAND_HISTOGRAM_SQL = PREPARED_FARES_CTES + """
SELECT CAST(floor(Price / 1000) * 1000 AS BIGINT) AS band_start, count(*) AS n_flights,
       sum(Price) AS total_spend
FROM prepared GROUP BY 1"""

TOP3_DESTINATIONS_PER_MONTH_SQL = PREPARED_FARES_CTES + """
SELECT year, month, position, Destination, n_flights FROM (
  SELECT year, month, Destination, n_flights,
         CAST(row_number() OVER (PARTITION BY year, month
                                 ORDER BY n_flights DESC, Destination ASC NULLS LAST) AS INTEGER) AS position
  FROM (SELECT year, month, Destination, count(*) AS n_flights FROM prepared
        WHERE journey_date IS NOT NULL GROUP BY year, month, Destination))
WHERE position <= 3"""

BUSIEST_ROUTES_BY_WEEKDAY_SQL = PREPARED_FARES_CTES + """
SELECT weekday, position, Source, Destination, n_flights FROM (
  SELECT weekday, Source, Destination, n_flights,
         CAST(row_number() OVER (PARTITION BY weekday ORDER BY n_flights DESC,
              Source ASC NULLS LAST, Destination ASC NULLS LAST) AS INTEGER) AS position
  FROM (SELECT weekday, Source, Destination, count(*) AS n_flights FROM prepared
        WHERE weekday IS NOT NULL GROUP BY weekday, Source, Destination))
WHERE position <= 5"""

DESTINATION_RANK_BY_SOURCE_SQL = PREPARED_FARES_CTES + """
SELECT Source, Destination, n_flights,
       CAST(rank() OVER (PARTITION BY Source ORDER BY n_flights DESC) AS INTEGER) AS rank
FROM (SELECT Source, Destination, count(*) AS n_flights FROM prepared GROUP BY Source, Destination)"""

SPEND_CUBE_SQL = PREPARED_FARES_CTES + """
SELECT CAST(grouping(Airline) + 2 * grouping(Destination) + 4 * grouping(month) AS INTEGER) AS level,
       Airline, Destination, month, sum(Price) AS total_spend, count(*) AS n_flights
FROM prepared GROUP BY CUBE (Airline, Destination, month)"""

STOPS_PRICE_PIVOT_SQL = PREPARED_FARES_CTES + """
SELECT Airline, count(*) AS n_flights,
       avg(Price) FILTER (WHERE stops = 0) AS avg_price_stops_0,
       avg(Price) FILTER (WHERE stops = 1) AS avg_price_stops_1,
       avg(Price) FILTER (WHERE stops = 2) AS avg_price_stops_2,
       avg(Price) FILTER (WHERE stops = 3) AS avg_price_stops_3,
       avg(Price) FILTER (WHERE stops = 4) AS avg_price_stops_4
FROM prepared GROUP BY Airline"""

WEEKEND_PRICE_GAP_SQL = PREPARED_FARES_CTES + """
SELECT Destination, n_weekend, n_weekday, weekend_avg, weekday_avg, weekend_avg - weekday_avg AS gap
FROM (SELECT Destination,
             count(*) FILTER (WHERE is_weekend = 1) AS n_weekend,
             count(*) FILTER (WHERE is_weekend = 0) AS n_weekday,
             avg(Price) FILTER (WHERE is_weekend = 1) AS weekend_avg,
             avg(Price) FILTER (WHERE is_weekend = 0) AS weekday_avg
      FROM prepared WHERE journey_date IS NOT NULL GROUP BY Destination)"""

CARRIER_DESTINATION_COVERAGE_SQL = PREPARED_FARES_CTES + """
SELECT Airline, count(*) AS n_flights, count(DISTINCT Source) AS n_sources,
       count(DISTINCT Destination) AS n_destinations,
       count(DISTINCT CASE WHEN Source IS NOT NULL AND Destination IS NOT NULL
                           THEN (Source, Destination) END) AS n_pairs
FROM prepared GROUP BY Airline"""
