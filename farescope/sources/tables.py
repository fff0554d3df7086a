"""Declared schemas of the fare tables and a reader that applies them.

Tables are read from Parquet with their schema declared rather than inferred,
so a file with a drifted type fails loudly and Spark can prune columns and
push filters straight into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eleven spreadsheet columns, in sheet order (Airline to Price).
SHEET_TEXT_COLUMNS = [
    "Airline", "Date_of_Journey", "Source", "Destination", "Route", "Dep_Time",
    "Arrival_Time", "Duration", "Total_Stops", "Additional_Info",
]
SHEET_COLUMNS = SHEET_TEXT_COLUMNS + ["Price"]
CATEGORY_COLUMNS = ["Airline", "Source", "Destination"]

_S = T.StringType()

SHEET_SCHEMA = T.StructType(
    [T.StructField(c, _S) for c in SHEET_TEXT_COLUMNS]
    + [T.StructField("Price", T.DoubleType())])

FARE_ROWS_SCHEMA = T.StructType([
    T.StructField("fare_id", T.LongType()),
    T.StructField("delivery_id", T.LongType()),
    T.StructField("source_file", _S),
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
] + SHEET_SCHEMA.fields)

FARE_FILES_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("source_file", _S),
    T.StructField("sheet_name", _S),
    T.StructField("sender", _S),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("declared_rows", T.IntegerType()),
])

FARE_CORRECTIONS_SCHEMA = T.StructType([
    T.StructField("correction_id", T.LongType()),
    T.StructField("fare_id", T.LongType()),
    T.StructField("corrected_at", T.TimestampType()),
    T.StructField("action", _S),
    T.StructField("Price", T.DoubleType()),
    T.StructField("Total_Stops", _S),
    T.StructField("reason", _S),
])

FARE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
] + [T.StructField(c, _S) for c in SHEET_TEXT_COLUMNS])

CARRIERS_SCHEMA = T.StructType([
    T.StructField("carrier_id", T.LongType()),
    T.StructField("carrier_name", _S),
    T.StructField("service", _S),
    T.StructField("aliases", T.ArrayType(_S)),
])

CITIES_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", _S),
    T.StructField("airport_code", _S),
    T.StructField("is_hub", T.BooleanType()),
    T.StructField("aliases", T.ArrayType(_S)),
])

FARE_BOOKINGS_SCHEMA = T.StructType([
    T.StructField("booking_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("booked_at", T.TimestampType()),
    T.StructField("Price", T.DoubleType()),
])

DELIVERY_CURRENCIES_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("currency", _S),
])

EXCHANGE_RATES_SCHEMA = T.StructType([
    T.StructField("rate_id", T.LongType()),
    T.StructField("currency", _S),
    T.StructField("rate_date", T.DateType()),
    T.StructField("rate", T.DoubleType()),
])

SCHEMAS = {
    "fare_rows": FARE_ROWS_SCHEMA,
    "fare_files": FARE_FILES_SCHEMA,
    "fare_corrections": FARE_CORRECTIONS_SCHEMA,
    "fare_requests": FARE_REQUESTS_SCHEMA,
    "fare_bookings": FARE_BOOKINGS_SCHEMA,
    "delivery_currencies": DELIVERY_CURRENCIES_SCHEMA,
    "exchange_rates": EXCHANGE_RATES_SCHEMA,
    "carriers": CARRIERS_SCHEMA,
    "cities": CITIES_SCHEMA,
}

# Lookups that hold a fixed, small number of rows and may be broadcast.
FIXED_LOOKUPS = {"carriers", "cities"}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
