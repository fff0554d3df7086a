"""Matching airline and city spellings against the carrier and city lists.

Spellings are first aggregated to one row per distinct value (with their
fare and request counts), and only then normalised, so the Python normal
form runs once per spelling, not once per fare. The carrier and city lists
are fixed, small lookups and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farescope.functions.text import normal_form_col


def _names(lookup: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """(norm, id) for every name and alias of a lookup; one id per norm."""
    names = lookup.select(
        id_col, F.explode(F.array_union(F.array(F.col(name_col)), F.col("aliases"))).alias("name"))
    return (names.select(normal_form_col("name").alias("norm"), id_col)
            .groupBy("norm").agg(F.min(id_col).alias(id_col)))


def with_ids(rows: DataFrame, lookup: DataFrame, id_col: str, name_col: str, columns: dict[str, str]) -> DataFrame:
    """``rows`` with the id that each spelling stands for; NULL for a NULL or unknown one.

    ``columns`` maps columns of spellings to the columns that get their ids. Rows stay
    where they are: only the fixed list of names travels.
    """
    names = _names(lookup, id_col, name_col)
    out = rows.withColumns({f"_norm_{alias}": normal_form_col(column) for column, alias in columns.items()})
    for alias in columns.values():
        out = out.join(F.broadcast(names.withColumnsRenamed({"norm": f"_norm_{alias}", id_col: alias})), f"_norm_{alias}", "left")
    return out.drop(*(f"_norm_{alias}" for alias in columns.values()))


def with_city_ids(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """``rows`` with source_city_id and destination_city_id of Source and Destination."""
    return with_ids(rows, cities, "city_id", "city_name", {"Source": "source_city_id", "Destination": "destination_city_id"})


def _value_counts(fare_rows: DataFrame, fare_requests: DataFrame,
                  fare_cols: list[str], request_cols: list[str]) -> DataFrame:
    """(raw_value, n_fares, n_requests) over the given columns.

    A fare or request counts once per value even when the value appears in
    several of the columns (or in several copies of the fare).
    """
    def stacked(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
        parts = [df.select(key, F.col(c).alias("raw_value")) for c in cols]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.where(F.col("raw_value").isNotNull()).distinct()

    fares = (stacked(fare_rows, "fare_id", fare_cols)
             .groupBy("raw_value").agg(F.count("*").alias("n_fares")))
    requests = (stacked(fare_requests, "request_id", request_cols)
                .groupBy("raw_value").agg(F.count("*").alias("n_requests")))
    zero = F.lit(0).cast("bigint")
    return (fares.join(requests, "raw_value", "full")
            .select("raw_value", F.coalesce("n_fares", zero).alias("n_fares"),
                    F.coalesce("n_requests", zero).alias("n_requests")))


def _match(values: DataFrame, names: DataFrame, id_col: str) -> DataFrame:
    return (values.withColumn("norm", normal_form_col("raw_value"))
            .join(F.broadcast(names), "norm", "left")
            .select("raw_value", id_col, "n_fares", "n_requests"))


def normalize_carriers(fare_rows: DataFrame, fare_requests: DataFrame,
                       carriers: DataFrame) -> DataFrame:
    """Every airline spelling with its carrier_id (NULL when none matches)."""
    values = _value_counts(fare_rows, fare_requests, ["Airline"], ["Airline"])
    return _match(values, _names(carriers, "carrier_id", "carrier_name"), "carrier_id")


def normalize_cities(fare_rows: DataFrame, fare_requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Every origin or destination spelling with its city_id (NULL when none)."""
    cols = ["Source", "Destination"]
    values = _value_counts(fare_rows, fare_requests, cols, cols)
    return _match(values, _names(cities, "city_id", "city_name"), "city_id")


def unmatched_category_values(fare_rows: DataFrame, fare_requests: DataFrame,
                              carriers: DataFrame, cities: DataFrame) -> DataFrame:
    """Airline, Source and Destination spellings that match no known name."""
    carrier_names = _names(carriers, "carrier_id", "carrier_name").select("norm")
    city_names = _names(cities, "city_id", "city_name").select("norm")
    out = None
    for column, names in (("Airline", carrier_names), ("Source", city_names),
                          ("Destination", city_names)):
        values = _value_counts(fare_rows, fare_requests, [column], [column])
        unmatched = (values.withColumn("norm", normal_form_col("raw_value"))
                     .join(F.broadcast(names), "norm", "left_anti")
                     .select(F.lit(column).alias("column"), "raw_value", "n_fares", "n_requests"))
        out = unmatched if out is None else out.unionByName(unmatched)
    return out


#: Most edits between a spelling and the name that is suggested for it.
MOST_EDITS = 2


def suggest_name_matches(unmatched: DataFrame, carriers: DataFrame, cities: DataFrame) -> DataFrame:
    """The carrier or city that each unmatched spelling was probably meant to be.

    ``unmatched`` holds column and raw_value. distance is the fewest single-character edits
    from the spelling's normal form to any name or alias. A name is suggested when that
    is at most two and no other carrier or city is as near. Equal normal forms are
    compared once, with a list that has a fixed number of names.
    """
    def named(lookup: DataFrame, id_col: str, name_col: str, columns: list[str]) -> DataFrame:
        one = _names(lookup, id_col, name_col).join(lookup.select(id_col, name_col), id_col)
        names = one.agg(F.collect_list(F.struct("norm", F.col(id_col).alias("id"), F.col(name_col).alias("name"))).alias("names"))
        return names.select(F.explode(F.array(*map(F.lit, columns))).alias("column"), "names")

    names = named(carriers, "carrier_id", "carrier_name", ["Airline"]).unionByName(
        named(cities, "city_id", "city_name", ["Source", "Destination"]))
    spellings = unmatched.select("column", "raw_value", normal_form_col("raw_value").alias("norm"))
    forms = spellings.select("column", "norm").distinct().join(F.broadcast(names), "column")
    edits = F.transform("names", lambda name: F.levenshtein(F.col("norm"), name["norm"]))
    nearest = forms.withColumn("edits", edits).withColumn("distance", F.array_min("edits")).select(
        "column", "norm", "distance",
        F.array_distinct(F.transform(F.filter(F.arrays_zip("names", "edits"), lambda one: one["edits"] == F.col("distance")),
                                     lambda one: F.struct(one["names"]["id"].alias("id"), one["names"]["name"].alias("name")))).alias("nearest"))
    clear = (F.col("distance") <= MOST_EDITS) & (F.size("nearest") == 1)
    return spellings.join(nearest, ["column", "norm"]).select(
        "column", "raw_value", "distance", F.when(clear, F.get("nearest", F.lit(0))["id"]).alias("suggested_id"),
        F.when(clear, F.get("nearest", F.lit(0))["name"]).alias("suggested_name"))


def carrier_spend_normalized(prepared: DataFrame, carriers: DataFrame) -> DataFrame:
    """Fares and spending per carrier once airline spellings are mapped to
    the carrier list; spellings that match no carrier form the NULL group."""
    per_spelling = prepared.groupBy(F.col("Airline").alias("raw_value")).agg(
        F.count("*").alias("n"), F.sum("Price").alias("spend"))
    names = _names(carriers, "carrier_id", "carrier_name")
    mapped = (per_spelling.withColumn("norm", normal_form_col("raw_value"))
              .join(F.broadcast(names), "norm", "left"))
    return (mapped.groupBy("carrier_id")
            .agg(F.count("raw_value").alias("n_spellings"),
                 F.sum("n").alias("n_flights"), F.sum("spend").alias("total_spend"))
            .join(F.broadcast(carriers.select("carrier_id", "carrier_name")), "carrier_id", "left")
            .select("carrier_id", "carrier_name", "n_spellings", "n_flights", "total_spend"))


def destination_counts_normalized(prepared: DataFrame, cities: DataFrame) -> DataFrame:
    """Priced fares per destination city once spellings and aliases are
    mapped to the city list; unmatched spellings form the NULL group."""
    per_spelling = prepared.groupBy(F.col("Destination").alias("raw_value")).agg(F.count("*").alias("n"))
    names = _names(cities, "city_id", "city_name")
    mapped = (per_spelling.withColumn("norm", normal_form_col("raw_value"))
              .join(F.broadcast(names), "norm", "left"))
    return (mapped.groupBy("city_id")
            .agg(F.count("raw_value").alias("n_spellings"), F.sum("n").alias("n_flights"))
            .join(F.broadcast(cities.select("city_id", "city_name")), "city_id", "left")
            .select("city_id", "city_name", "n_spellings", "n_flights"))


def canonical_categories(rows: DataFrame, carriers: DataFrame, cities: DataFrame) -> DataFrame:
    """``rows`` with Airline, Source and Destination replaced by the canonical
    carrier or city name where the spelling matches one; other spellings
    stay as they are.

    The distinct spellings of each column are normalised and matched (a
    small table), then joined back to the rows on the raw spelling.
    """
    lookups_by_column = {
        "Airline": (carriers, "carrier_id", "carrier_name"),
        "Source": (cities, "city_id", "city_name"),
        "Destination": (cities, "city_id", "city_name"),
    }
    out = rows
    for column, (lookup, id_col, name_col) in lookups_by_column.items():
        names = _names(lookup, id_col, name_col)
        canonical = (out.select(F.col(column).alias("_raw")).where(F.col("_raw").isNotNull()).distinct()
                     .withColumn("norm", normal_form_col("_raw"))
                     .join(F.broadcast(names), "norm")
                     .join(F.broadcast(lookup.select(id_col, F.col(name_col).alias("_canonical"))), id_col)
                     .select("_raw", "_canonical"))
        out = (out.join(canonical, out[column] == canonical["_raw"], "left")
               .withColumn(column, F.coalesce(F.col("_canonical"), F.col(column)))
               .drop("_raw", "_canonical"))
    return out
