"""Feature rules on edge rows built in the test.

The rows below are made up for the test: valid and impossible dates, one-digit
days, ISO dates, odd times ('9:30', 'noon', '99:00'), durations without hours
or minutes, stop texts with several digits, NULLs, zero, negative, NULL and
NaN prices.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T
from pyspark.sql import functions as F

from farescope.functions import fares as ff
from farescope.operators import summaries
from farescope.operators.prepare import prepare_fares
from farescope.sources.tables import SHEET_COLUMNS

NAN = float("nan")
EDGE_ROWS = [
    # fare_id, Date_of_Journey, Dep_Time, Duration, Total_Stops, Price
    (1, "24/03/2019", "22:20", "2h 50m", "non-stop", 4000.0),
    (2, "1/3/2019", "05:50", "19h", "1 stop", 7000.0),
    (3, "29/02/2020", "9:30", "5m", "2 stops", 5000.0),
    (4, "02/03/2020", "00:05", "27h 5m", "3 stops", 0.0),
    (5, "31/12/2019", "99:00", "90min", "4 stops", -10.0),
    (6, "31/02/2019", None, None, None, 3000.0),
    (7, "2019-03-24", "noon", "2H 50M", "5 stops", 2000.0),
    (8, None, "13:00", "1h 30 m", "21 stops", 1000.0),
    (9, "24/03/2019", "10:00", "1h 5m", "1 stop", None),
    (10, "24/03/2019", "10:00", "1h 5m", "1 stop", NAN),
]

# fare_id -> (month, year, weekday, is_weekend, dep_hour, minute_part, stops)
EXPECTED = {
    1: (3, 2019, 1, 1, 22, 50, 0),
    2: (3, 2019, 6, 0, 5, 0, 1),
    3: (2, 2020, 7, 1, 0, 5, 2),
    4: (3, 2020, 2, 0, 0, 5, 3),
    5: (12, 2019, 3, 0, 99, 90, 4),
    6: (None, None, None, 0, 0, 0, 0),
    7: (None, None, None, 0, 0, 0, 0),
    8: (None, None, None, 0, 13, 0, 1),
}


@pytest.fixture(scope="module")
def curated(spark):
    rows = []
    for fid, date, dep, dur, stops, price in EDGE_ROWS:
        values = {c: None for c in SHEET_COLUMNS}
        values.update(Airline="A", Source="S", Destination="D", Date_of_Journey=date,
                      Dep_Time=dep, Duration=dur, Total_Stops=stops, Price=price)
        rows.append((fid, *[values[c] for c in SHEET_COLUMNS]))
    schema = "fare_id bigint, " + ", ".join(
        f"{c} {'double' if c == 'Price' else 'string'}" for c in SHEET_COLUMNS)
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_prepared_edge_rows(spark, curated, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = {r["fare_id"]: (r["month"], r["year"], r["weekday"], r["is_weekend"], r["dep_hour"],
                              r["minute_part"], r["stops"])
               for r in prepare_fares(curated).collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == EXPECTED


def test_edge_summaries(spark, curated):
    prepared = prepare_fares(curated)
    monthly = {r["month"]: r["total_spend"] for r in summaries.monthly_spending(prepared).collect()}
    assert monthly == {2: 5000.0, 3: 11000.0, 12: -10.0, None: 6000.0}
    peak = summaries.peak_hours(prepared).collect()
    assert (peak[0]["position"], peak[0]["dep_hour"], peak[0]["n_flights"]) == (1, 0, 4)
    top = summaries.top_destinations(prepared, k=10).collect()
    assert [(r["position"], r["Destination"], r["n_flights"]) for r in top] == [(1, "D", 8)]


def test_journey_dates(spark, curated):
    got = {r["fare_id"]: r["d"] for r in curated.select("fare_id", ff.journey_date("Date_of_Journey").alias("d")).collect()}
    assert got[2] == dt.date(2019, 3, 1) and got[3] == dt.date(2020, 2, 29)
    assert got[6] is None and got[7] is None and got[8] is None


def test_total_duration(spark):
    texts = ["2h 50m", "19h", "45m", "90min", "2h50m", "2H 50M", "1h 30 m", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(ff.duration_total_minutes("d")).collect()]
    assert got == [170, 1140, 45, 90, 170, 0, 60, 0]


def test_empty_input(spark, curated):
    empty = curated.where(F.lit(False))
    prepared = prepare_fares(empty)
    assert summaries.monthly_spending(prepared).count() == 0
    assert summaries.dashboard_series(prepared).count() == 0
    assert summaries.top_destinations(prepared).count() == 0


def test_empty_landed_table_jobs(spark, tmp_path):
    from farescope.plans import fare_jobs
    from farescope.sources.tables import SCHEMAS, table_path
    folder = str(tmp_path / "empty")
    for name in ("fare_rows", "fare_files", "fare_corrections"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(table_path(folder, name))
    assert fare_jobs.validate_fare_rows(spark, folder).count() == 0
    assert fare_jobs.dedupe_fare_deliveries(spark, folder).count() == 0
    assert fare_jobs.monthly_spending(spark, folder).count() == 0
    assert fare_jobs.apply_fare_corrections(spark, folder).count() == 0


def test_long_hours_and_dates_without_a_time(spark):
    """A made-up huge duration does not fail, and a bare date is read in UTC."""
    from farescope.functions.fares import duration_total_minutes
    from farescope.sources.conform import conform_fares

    rows = spark.createDataFrame([("99999999h",), ("2h 50m",)], "d string")
    assert [r[0] for r in rows.select(duration_total_minutes("d")).collect()] == [0, 170]
    schema = T.StructType([T.StructField("at", T.TimestampType())])
    texts = spark.createDataFrame([("2023-01-05",), ("2023-01-05 02:00:00+02",), ("2023-01-05 00:00:00",)], "at string")
    assert conform_fares(texts, schema).selectExpr("CAST(at AS long)").distinct().collect() == [(1672876800,)]
