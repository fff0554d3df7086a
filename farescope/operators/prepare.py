"""The prepared fare table: typed calendar, departure, duration and stop features.

``prepare_fares`` is one projection and one filter over a curated table (one
row per fare_id), so Spark fuses it into the scan's generated code. Rows
without a price (NULL or NaN) are dropped; zero, negative and huge prices
stay. Bad dates give NULL calendar features rather than an error.

The SQL constants below state the same rules for DuckDB over the raw tables;
they are used as independent checks of the Spark code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farescope.functions import fares as ff

PREPARED_COLUMNS = ["fare_id", "Airline", "Source", "Destination", "Price", "journey_date",
                    "month", "year", "weekday", "is_weekend", "dep_hour", "minute_part", "stops"]


def journey_features(df: DataFrame, key: str = "fare_id",
                     keep: tuple[str, ...] = ("Airline", "Source", "Destination")) -> DataFrame:
    """Project ``key``, the ``keep`` columns and the derived journey features."""
    jd = ff.journey_date("Date_of_Journey")
    weekday = ff.journey_weekday(jd)
    return df.select(
        key, *keep,
        *(["Price"] if "Price" in df.columns and "Price" not in keep else []),
        jd.alias("journey_date"),
        ff.journey_month(jd).alias("month"),
        ff.journey_year(jd).alias("year"),
        weekday.alias("weekday"),
        ff.weekend_flag(weekday).alias("is_weekend"),
        ff.departure_hour("Dep_Time").alias("dep_hour"),
        ff.duration_minute_part("Duration").alias("minute_part"),
        ff.stop_count("Total_Stops").alias("stops"),
    )


def drop_unpriced(df: DataFrame) -> DataFrame:
    """Rows with a price: NULL and NaN go; zero, negative and huge stay.

    Written as an explicit predicate so the NULL test reaches the scan."""
    return df.where(F.col("Price").isNotNull() & ~F.isnan("Price"))


def prepare_fares(curated: DataFrame, extra: dict | None = None) -> DataFrame:
    """Prepared rows of a curated fare table (one row per fare_id).

    Copies of a journey under other fare_ids stay; only unpriced rows go.
    ``extra`` maps names to further Column expressions over the curated
    columns to carry along (for example the whole duration in minutes).
    """
    priced = drop_unpriced(curated)
    extra = extra or {}
    if extra:
        priced = priced.select("*", *[c.alias(f"_extra_{n}") for n, c in extra.items()])
    prepared = journey_features(priced, keep=("Airline", "Source", "Destination",
                                              *[f"_extra_{n}" for n in extra]))
    return prepared.select(*PREPARED_COLUMNS, *[F.col(f"_extra_{n}").alias(n) for n in extra])


def request_features(fare_requests: DataFrame) -> DataFrame:
    """The model's input features for every quote request (no row dropped)."""
    return journey_features(fare_requests, key="request_id")


# DuckDB: the first copy of every fare_id (earliest receipt, then delivery).
DEDUPED_FARES_CTE = r"""
deduped AS (
  SELECT * EXCLUDE (copy_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY fare_id ORDER BY received_at, delivery_id) AS copy_rank
    FROM fare_rows)
  WHERE copy_rank = 1
)"""

# DuckDB: the journey features of any table with the sheet's text columns.
JOURNEY_FEATURES_SELECT = r"""
  journey_date,
  CAST(month(journey_date) AS INTEGER) AS month,
  CAST(year(journey_date) AS INTEGER) AS year,
  CAST(dayofweek(journey_date) + 1 AS INTEGER) AS weekday,
  CASE WHEN dayofweek(journey_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
  coalesce(CASE WHEN regexp_full_match(substring(Dep_Time, 1, 2), '\s*[+-]?[0-9]+\s*')
                THEN TRY_CAST(substring(Dep_Time, 1, 2) AS INTEGER) END, 0) AS dep_hour,
  coalesce(TRY_CAST(regexp_extract(Duration, '([0-9]+)m', 1) AS INTEGER), 0) AS minute_part,
  CASE WHEN Total_Stops = 'non-stop' THEN 0
       WHEN contains(Total_Stops, '1') THEN 1 WHEN contains(Total_Stops, '2') THEN 2
       WHEN contains(Total_Stops, '3') THEN 3 WHEN contains(Total_Stops, '4') THEN 4
       ELSE 0 END AS stops"""

JOURNEY_DATE_SQL = r"""CASE WHEN regexp_full_match(trim(Date_of_Journey), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(trim(Date_of_Journey), '%d/%m/%Y') AS DATE) END"""

# DuckDB: the prepared table built from a CTE named ``curated``.
PREPARED_FROM_CURATED_CTE = r"""
prepared AS (
  SELECT fare_id, Airline, Source, Destination, Price, """ + JOURNEY_FEATURES_SELECT + r"""
  FROM (SELECT *, """ + JOURNEY_DATE_SQL + r""" AS journey_date FROM curated)
  WHERE Price IS NOT NULL AND NOT isnan(Price)
)"""

# DuckDB: CTE prefix giving ``deduped`` and ``prepared`` over fare_rows.
PREPARED_FARES_CTES = ("WITH " + DEDUPED_FARES_CTE + ",\ncurated AS (SELECT * FROM deduped),"
                       + PREPARED_FROM_CURATED_CTE)

PREPARE_FARES_SQL = PREPARED_FARES_CTES + "\nSELECT * FROM prepared"

DEDUPE_FARE_DELIVERIES_SQL = ("WITH " + DEDUPED_FARES_CTE + "\nSELECT fare_id, delivery_id, source_file, "
                              "sheet_row, received_at, Airline, Date_of_Journey, Source, Destination, Route, "
                              "Dep_Time, Arrival_Time, Duration, Total_Stops, Additional_Info, Price FROM deduped")

REQUEST_FEATURES_SQL = r"""
SELECT request_id, Airline, Source, Destination, """ + JOURNEY_FEATURES_SELECT + r"""
FROM (SELECT *, """ + JOURNEY_DATE_SQL + r""" AS journey_date FROM fare_requests)"""
