"""Curation of landed fare rows: one copy per fare, validation, corrections.

Landed rows arrive with copies: files sent again later (same fare_ids, new
delivery), deliveries landed twice (exact duplicate rows) and journeys keyed
again under a new fare_id. These operators turn them into a curated table
keyed by fare_id, route failing rows to quarantine and merge later
corrections. All of them are keyed shuffles on fare_id or delivery_id; no
step gathers a group in one place beyond what its output needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farescope.functions import fares as ff
from farescope.operators.prepare import DEDUPED_FARES_CTE, JOURNEY_DATE_SQL
from farescope.sources.tables import SHEET_COLUMNS

LANDED_COLUMNS = ["fare_id", "delivery_id", "source_file", "sheet_row", "received_at"]
CURATED_COLUMNS = ["fare_id"] + SHEET_COLUMNS

# Validation reasons, listed in ascending order.
VALIDATION_REASONS = ["airline_missing", "date_invalid", "destination_missing",
                      "price_missing", "source_missing"]


def dedupe_fare_deliveries(fare_rows: DataFrame) -> DataFrame:
    """One row per fare_id: the copy received first (ties: smallest delivery).

    A per-fare_id ``row_number`` keeps the first copy. The rows are dealt out by
    fare_id before they are sorted: Spark would otherwise sort each whole input
    split as well, to drop copies early, and a split of a compressed file takes
    gigabytes in memory. Rows with different fare_ids are never merged.
    """
    first = Window.partitionBy("fare_id").orderBy("received_at", "delivery_id")
    return (fare_rows.repartition("fare_id")
            .withColumn("_copy_rank", F.row_number().over(first))
            .where(F.col("_copy_rank") == 1)
            .drop("_copy_rank"))


def failure_reasons(df: DataFrame) -> Column:
    """Array of the checks a landed row fails, in ascending order."""
    checks = {
        "airline_missing": ff.is_blank("Airline"),
        "date_invalid": ff.journey_date("Date_of_Journey").isNull(),
        "destination_missing": ff.is_blank("Destination"),
        "price_missing": ff.price_missing("Price"),
        "source_missing": ff.is_blank("Source"),
    }
    return F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in VALIDATION_REASONS]))


def checked_fare_rows(fare_rows: DataFrame) -> DataFrame:
    """Every distinct landed row with its failure reasons and its outcome,
    'quarantine' or 'validated'; writing this once partitioned by outcome
    fills both tables in one pass."""
    checked = (fare_rows
               .withColumn("reasons", failure_reasons(fare_rows))
               .dropDuplicates(["fare_id", "delivery_id"]))
    return checked.withColumn(
        "outcome", F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("validated")))


def validate_fare_rows(fare_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed rows into (validated, quarantine).

    Exact repeated rows (same fare_id and delivery_id) count once. The
    quarantine holds one row per failing (fare_id, delivery_id) with the list
    of failed checks; the validated table holds every other landed row.
    Zero, negative and extreme prices and odd times are not failures.
    """
    checked = (fare_rows
               .withColumn("reasons", failure_reasons(fare_rows))
               .dropDuplicates(["fare_id", "delivery_id"]))
    quarantine = (checked.where(F.size("reasons") > 0)
                  .select("fare_id", "delivery_id", "source_file", "sheet_row", "reasons"))
    validated = checked.where(F.size("reasons") == 0).drop("reasons")
    return validated, quarantine


def usable_for_model(prepared: DataFrame) -> DataFrame:
    """Prepared rows that pass validation: a parsed date and all three
    categories present. (Prepared rows already have a price.)"""
    return prepared.where(
        F.col("journey_date").isNotNull()
        & ~ff.is_blank("Airline") & ~ff.is_blank("Source") & ~ff.is_blank("Destination"))


def correction_summary(fare_corrections: DataFrame) -> DataFrame:
    """Per fare_id, what its corrections amount to, in one aggregation.

    Corrections are ordered by (corrected_at, correction_id). Each kept
    value is the maximum of a struct led by that order key, so exact
    repeats, batch boundaries and arrival order do not change the result and
    map-side partial aggregation absorbs fares with many corrections.
    Actions other than update or delete (after trimming and ignoring case)
    are ignored.
    """
    action = F.lower(F.trim("action"))
    is_update = action == "update"
    is_delete = action == "delete"
    key = [F.col("corrected_at"), F.col("correction_id")]
    relevant = fare_corrections.where(is_update | is_delete)
    return (relevant.groupBy("fare_id").agg(
        F.max(F.struct(*key, is_delete.alias("is_delete"))).alias("last_any"),
        F.max(F.when(is_delete, F.struct(*key))).alias("last_delete"),
        F.max(F.when(is_update & F.col("Price").isNotNull(),
                     F.struct(*key, F.col("Price").alias("value")))).alias("last_price"),
        F.max(F.when(is_update & F.col("Total_Stops").isNotNull(),
                     F.struct(*key, F.col("Total_Stops").alias("value")))).alias("last_stops"),
    ))


def _after_last_delete(field: str) -> Column:
    entry = F.col(field)
    entry_key = F.struct(entry["corrected_at"], entry["correction_id"])
    last_delete = F.col("last_delete")
    return entry.isNotNull() & (last_delete.isNull() | (entry_key > last_delete))


def with_corrections(curated: DataFrame, summary: DataFrame, how: str) -> DataFrame:
    """Rows of a curated table with their correction summaries merged in, and is_deleted.

    A fare whose last correction is a delete is marked. Otherwise Price and Total_Stops
    take the last non-null value among the corrections after its last delete; other
    columns keep their values. ``how`` is 'left' for all fares or 'inner' for those with
    a summary; summaries of fare_ids absent from the curated table insert nothing.
    """
    merged = curated.join(summary, "fare_id", how)
    price = F.when(_after_last_delete("last_price"), F.col("last_price")["value"]).otherwise(F.col("Price"))
    stops = F.when(_after_last_delete("last_stops"), F.col("last_stops")["value"]).otherwise(F.col("Total_Stops"))
    return (merged.withColumns({"Price": price, "Total_Stops": stops})
            .select(*curated.columns, F.coalesce(F.col("last_any")["is_delete"], F.lit(False)).alias("is_deleted")))


def apply_correction_summary(curated: DataFrame, summary: DataFrame) -> DataFrame:
    """A curated table after merging per-fare correction summaries; deleted fares go."""
    return with_corrections(curated, summary, "left").where("NOT is_deleted").drop("is_deleted")


def apply_fare_corrections(curated: DataFrame, fare_corrections: DataFrame) -> DataFrame:
    """Curated rows after merging ``fare_corrections`` (see the two steps above).

    Applying the same corrections again gives the same table, and fares
    without corrections are unchanged.
    """
    return apply_correction_summary(curated, correction_summary(fare_corrections))


def correction_history(deduped: DataFrame, fare_corrections: DataFrame) -> DataFrame:
    """Per corrected fare: how many corrections, when, price before and after."""
    counts = fare_corrections.groupBy("fare_id").agg(
        F.count_distinct("correction_id").alias("n_corrections"),
        F.min("corrected_at").alias("first_corrected_at"),
        F.max("corrected_at").alias("last_corrected_at"))
    summary = correction_summary(fare_corrections)
    base = deduped.select("fare_id", "Price", "Total_Stops")
    # A fare missing after the merge was deleted.
    final = (apply_correction_summary(base, summary)
             .select("fare_id", F.col("Price").alias("final_price"),
                     F.lit(False).alias("is_deleted")))
    return (counts.join(base.select("fare_id", F.col("Price").alias("original_price")), "fare_id")
            .join(final, "fare_id", "left")
            .select("fare_id", "n_corrections", "first_corrected_at", "last_corrected_at",
                    "original_price", "final_price",
                    F.coalesce(F.col("is_deleted"), F.lit(True)).alias("is_deleted")))


def reconcile_delivery_counts(fare_files: DataFrame, fare_rows: DataFrame) -> DataFrame:
    """Announced against landed row counts per delivery.

    landed_rows counts distinct sheet rows, so a delivery landed twice counts
    once. status is 'undeclared', 'complete', 'short' or 'over'.
    """
    landed = (fare_rows.select("delivery_id", "sheet_row").distinct()
              .groupBy("delivery_id").agg(F.count("*").alias("landed_rows")))
    landed_rows = F.coalesce(F.col("landed_rows"), F.lit(0).cast("bigint"))
    declared = F.col("declared_rows")
    return (fare_files.join(landed, "delivery_id", "left")
            .select("delivery_id", "source_file", "declared_rows",
                    landed_rows.alias("landed_rows"),
                    (declared.cast("bigint") - landed_rows).alias("missing_rows"),
                    F.when(declared.isNull(), "undeclared")
                     .when(landed_rows == declared, "complete")
                     .when(landed_rows < declared, "short")
                     .otherwise("over").alias("status")))


def delivery_quality_report(fare_files: DataFrame, fare_rows: DataFrame) -> DataFrame:
    """Per delivered file: landed rows and rows failing each validation check."""
    checked = (fare_rows.withColumn("reasons", failure_reasons(fare_rows))
               .select("fare_id", "delivery_id", "reasons")
               .dropDuplicates(["fare_id", "delivery_id"]))

    def has(reason: str) -> Column:
        return F.array_contains("reasons", reason)

    category_missing = has("airline_missing") | has("source_missing") | has("destination_missing")
    per_delivery = checked.groupBy("delivery_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.size("reasons") > 0).alias("n_failed"),
        F.count_if(has("price_missing")).alias("n_price_missing"),
        F.count_if(has("date_invalid")).alias("n_date_invalid"),
        F.count_if(category_missing).alias("n_category_missing"))
    zero = F.lit(0).cast("bigint")
    counts = ["n_rows", "n_failed", "n_price_missing", "n_date_invalid", "n_category_missing"]
    return (fare_files.join(per_delivery, "delivery_id", "left")
            .select("delivery_id", "source_file", "sender",
                    *[F.coalesce(F.col(c), zero).alias(c) for c in counts]))


def late_received_fares(deduped: DataFrame) -> DataFrame:
    """Fares first received (UTC date) after their journey date."""
    jd = ff.journey_date("Date_of_Journey")
    rd = ff.utc_date("received_at")
    return (deduped.select("fare_id", jd.alias("journey_date"), rd.alias("received_date"))
            .where(F.col("journey_date") < F.col("received_date"))
            .withColumn("days_late", F.datediff("received_date", "journey_date")))


def content_duplicate_journeys(deduped: DataFrame) -> DataFrame:
    """Groups of two or more fares with all eleven sheet columns equal.

    Grouping compares NULL with NULL and NaN with NaN as equal. A first pass
    shuffles only a 64-bit hash of the sheet columns per fare and keeps the
    hashes seen at least twice; only fares with such a hash (the candidate
    copies) are then grouped by their full sheet columns, so the long text
    columns of unique fares never travel. Hash collisions only add
    candidates; the exact grouping decides. Only the fare_id list of a group
    is gathered, as the result needs it.
    """
    # -0.0 and 0.0 group together, so they must hash alike.
    price = F.when(F.col("Price") == 0, F.lit(0.0)).otherwise(F.col("Price"))
    hashed = deduped.withColumn("_h", F.xxhash64(*[F.col(c) for c in SHEET_COLUMNS[:-1]], price))
    repeated = hashed.groupBy("_h").count().where(F.col("count") >= 2).select("_h")
    candidates = hashed.join(repeated, "_h", "left_semi")
    groups = (candidates.groupBy(*SHEET_COLUMNS)
              .agg(F.count("*").alias("n"), F.collect_list("fare_id").alias("ids"))
              .where(F.col("n") >= 2))
    return groups.select(
        F.array_min("ids").alias("first_fare_id"),
        F.array_sort("ids").alias("fare_ids"),
        F.col("n").cast("int").alias("n_copies"))


# ---------------------------------------------------------------------------
# The same rules in DuckDB SQL over the raw tables, as independent checks.

_BLANK = "({c} IS NULL OR regexp_full_match({c}, '\\s*'))"

FAILURE_REASONS_SQL = ("list_filter(["
                       f"CASE WHEN {_BLANK.format(c='Airline')} THEN 'airline_missing' END, "
                       f"CASE WHEN ({JOURNEY_DATE_SQL}) IS NULL THEN 'date_invalid' END, "
                       f"CASE WHEN {_BLANK.format(c='Destination')} THEN 'destination_missing' END, "
                       "CASE WHEN Price IS NULL OR isnan(Price) THEN 'price_missing' END, "
                       f"CASE WHEN {_BLANK.format(c='Source')} THEN 'source_missing' END"
                       "], lambda x: x IS NOT NULL)")

VALIDATE_FARE_ROWS_SQL = f"""
SELECT DISTINCT fare_id, delivery_id, source_file, sheet_row, reasons FROM (
  SELECT fare_id, delivery_id, source_file, sheet_row, {FAILURE_REASONS_SQL} AS reasons FROM fare_rows)
WHERE len(reasons) > 0"""

RECONCILE_DELIVERY_COUNTS_SQL = """
SELECT f.delivery_id, f.source_file, f.declared_rows, coalesce(l.landed_rows, 0) AS landed_rows,
       f.declared_rows - coalesce(l.landed_rows, 0) AS missing_rows,
       CASE WHEN f.declared_rows IS NULL THEN 'undeclared'
            WHEN coalesce(l.landed_rows, 0) = f.declared_rows THEN 'complete'
            WHEN coalesce(l.landed_rows, 0) < f.declared_rows THEN 'short' ELSE 'over' END AS status
FROM fare_files f
LEFT JOIN (SELECT delivery_id, count(DISTINCT sheet_row) AS landed_rows FROM fare_rows GROUP BY 1) l
  USING (delivery_id)"""

DELIVERY_QUALITY_REPORT_SQL = f"""
WITH checked AS (SELECT DISTINCT fare_id, delivery_id, {FAILURE_REASONS_SQL} AS reasons FROM fare_rows),
per AS (
  SELECT delivery_id, count(*) AS n_rows,
         count(*) FILTER (WHERE len(reasons) > 0) AS n_failed,
         count(*) FILTER (WHERE list_contains(reasons, 'price_missing')) AS n_price_missing,
         count(*) FILTER (WHERE list_contains(reasons, 'date_invalid')) AS n_date_invalid,
         count(*) FILTER (WHERE list_contains(reasons, 'airline_missing')
                            OR list_contains(reasons, 'source_missing')
                            OR list_contains(reasons, 'destination_missing')) AS n_category_missing
  FROM checked GROUP BY delivery_id)
SELECT f.delivery_id, f.source_file, f.sender, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_failed, 0) AS n_failed, coalesce(n_price_missing, 0) AS n_price_missing,
       coalesce(n_date_invalid, 0) AS n_date_invalid, coalesce(n_category_missing, 0) AS n_category_missing
FROM fare_files f LEFT JOIN per USING (delivery_id)"""

LATE_RECEIVED_FARES_SQL = "WITH " + DEDUPED_FARES_CTE + f""",
x AS (SELECT fare_id, {JOURNEY_DATE_SQL} AS journey_date,
             CAST(timezone('UTC', received_at) AS DATE) AS received_date FROM deduped)
SELECT fare_id, journey_date, received_date, CAST(received_date - journey_date AS INTEGER) AS days_late
FROM x WHERE journey_date < received_date"""

CONTENT_DUPLICATE_JOURNEYS_SQL = "WITH " + DEDUPED_FARES_CTE + """
SELECT min(fare_id) AS first_fare_id, list_sort(list(fare_id)) AS fare_ids, CAST(count(*) AS INTEGER) AS n_copies
FROM deduped
GROUP BY Airline, Date_of_Journey, Source, Destination, Route, Dep_Time, Arrival_Time, Duration,
         Total_Stops, Additional_Info, Price
HAVING count(*) >= 2"""

# DuckDB: the curated table after corrections, as a CTE named ``curated``.
CORRECTED_CURATED_CTES = "WITH " + DEDUPED_FARES_CTE + """,
c AS (SELECT *, lower(trim(action)) AS act,
             row_number() OVER (PARTITION BY fare_id ORDER BY corrected_at, correction_id) AS ord
      FROM fare_corrections WHERE lower(trim(action)) IN ('update', 'delete')),
s AS (SELECT fare_id, max(ord) AS last_ord, max(ord) FILTER (WHERE act = 'delete') AS del_ord
      FROM c GROUP BY fare_id),
v AS (SELECT c.fare_id,
             arg_max(Price, ord) FILTER (WHERE Price IS NOT NULL AND ord > coalesce(s.del_ord, 0)) AS new_price,
             arg_max(Total_Stops, ord) FILTER (WHERE Total_Stops IS NOT NULL AND ord > coalesce(s.del_ord, 0))
               AS new_stops,
             coalesce(max(s.del_ord) = max(s.last_ord), false) AS is_deleted
      FROM c JOIN s USING (fare_id) GROUP BY c.fare_id),
curated AS (
  SELECT d.fare_id, d.Airline, d.Date_of_Journey, d.Source, d.Destination, d.Route, d.Dep_Time,
         d.Arrival_Time, d.Duration, coalesce(v.new_stops, d.Total_Stops) AS Total_Stops,
         d.Additional_Info, coalesce(v.new_price, d.Price) AS Price
  FROM deduped d LEFT JOIN v USING (fare_id)
  WHERE NOT coalesce(v.is_deleted, false))"""

APPLY_FARE_CORRECTIONS_SQL = CORRECTED_CURATED_CTES + "\nSELECT * FROM curated"

CORRECTION_HISTORY_SQL = CORRECTED_CURATED_CTES + """
SELECT k.fare_id, k.n_corrections, k.first_corrected_at, k.last_corrected_at,
       d.Price AS original_price, cu.Price AS final_price, cu.fare_id IS NULL AS is_deleted
FROM (SELECT fare_id, count(DISTINCT correction_id) AS n_corrections, min(corrected_at) AS first_corrected_at,
             max(corrected_at) AS last_corrected_at FROM fare_corrections GROUP BY fare_id) k
JOIN deduped d USING (fare_id)
LEFT JOIN curated cu ON cu.fare_id = k.fare_id"""


def sender_delivery_quality_trend(fare_files: DataFrame, fare_rows: DataFrame) -> DataFrame:
    """Per agency and calendar month of receipt (UTC): deliveries, landed
    rows, the share of rows failing validation and the share of deliveries
    that arrived short of their announced row count."""
    quality = delivery_quality_report(fare_files, fare_rows).select("delivery_id", "n_rows", "n_failed")
    status = reconcile_delivery_counts(fare_files, fare_rows).select("delivery_id", "status")
    received = ff.utc_date("received_at")
    per_delivery = (fare_files.select("delivery_id", "sender", F.year(received).alias("year"),
                                      F.month(received).alias("month"))
                    .join(quality, "delivery_id").join(status, "delivery_id"))
    return (per_delivery.groupBy("sender", "year", "month")
            .agg(F.count("*").alias("n_deliveries"),
                 F.sum("n_rows").alias("n_rows"),
                 F.sum("n_failed").alias("n_failed"),
                 F.count_if(F.col("status") == "short").alias("n_short"))
            .withColumn("failed_share", F.try_divide(F.col("n_failed"), F.col("n_rows")))
            .withColumn("short_share", F.col("n_short") / F.col("n_deliveries")))

SENDER_DELIVERY_QUALITY_TREND_SQL = f"""
WITH q AS ({DELIVERY_QUALITY_REPORT_SQL}),
r AS ({RECONCILE_DELIVERY_COUNTS_SQL})
SELECT f.sender,
       CAST(year(timezone('UTC', f.received_at)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', f.received_at)) AS INTEGER) AS month,
       count(*) AS n_deliveries,
       CAST(sum(q.n_rows) AS BIGINT) AS n_rows,
       CAST(sum(q.n_failed) AS BIGINT) AS n_failed,
       count(*) FILTER (WHERE r.status = 'short') AS n_short,
       CASE WHEN sum(q.n_rows) <> 0 THEN sum(q.n_failed) / sum(q.n_rows) END AS failed_share,
       count(*) FILTER (WHERE r.status = 'short') / count(*) AS short_share
FROM fare_files f JOIN q USING (delivery_id) JOIN r USING (delivery_id)
GROUP BY 1, 2, 3"""
