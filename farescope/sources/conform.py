"""Casting a fare table held as text to the declared fare_rows types.

Sources such as CSV drops or spreadsheets saved as text deliver every column
as a string. ``conform_fares`` casts each column to its declared type with
``try_cast``, so a value that does not convert becomes NULL instead of
stopping the job; text columns pass through unchanged. Timestamps without a
zone are read as UTC, whatever the session time zone. Applied to a table
that is already typed, every cast is the identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farescope.sources.tables import FARE_ROWS_SCHEMA

_HAS_ZONE = r":\d{2}.*([zZ]|[+-]\d{2}(:?\d{2})?|UTC)$"


def _conformed(column: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return column
    if isinstance(target, T.TimestampType) and isinstance(source, T.StringType):
        text = F.trim(column)
        zoned = (F.when(text.rlike(_HAS_ZONE), text)
                 .when(text.contains(":"), F.concat(text, F.lit("Z")))
                 .otherwise(F.concat(text, F.lit(" 00:00:00Z"))))
        return zoned.try_cast(target)
    return column.try_cast(target)


def conform_fares(table: DataFrame, schema: T.StructType = FARE_ROWS_SCHEMA) -> DataFrame:
    """``table`` with every column of ``schema`` cast to its declared type."""
    types = {f.name: f.dataType for f in table.schema.fields}
    return table.select(*[_conformed(F.col(f.name), types[f.name], f.dataType).alias(f.name)
                          for f in schema.fields])
