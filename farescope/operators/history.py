"""Past states of the fare table, and of the dashboard built on it.

A fare's price and stops change when corrections arrive. The version history holds
every state with the span of time in which it held, so the table as it stood at any
instant is a filter, and a report over many instants adds up changes instead of
running once for each.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farescope.functions import fares as ff
from farescope.operators.prepare import drop_unpriced
from farescope.operators.summaries import number_panels


def fare_version_history(deduped: DataFrame, fare_corrections: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every undeleted state of every fare: fare_id, valid_from, valid_to, Price, Total_Stops.

    A fare begins when its first copy is received. Corrections count from the moment
    they were made, or from the fare's arrival if that is later, in the order of
    (corrected_at, correction_id). After a delete, earlier updates no longer count, and
    a later update brings the fare back in a new row. valid_to is null for the present
    state. Corrections that change nothing start no row; NULL equals NULL and NaN NaN.
    ``keep`` names further columns of the fare to carry along.

    Fares and corrections meet in one shuffle by fare_id, as narrow rows. Every window has
    the same order, so a task sorts its rows once.
    """
    action = F.lower(F.trim("action"))
    update = action == "update"
    arrivals = deduped.select(
        "fare_id", F.lit(0).alias("step"), F.col("received_at").alias("at"), F.lit(None).cast("bigint").alias("correction_id"),
        F.lit(False).alias("is_delete"), "Price", "Total_Stops", F.struct("received_at", "Price", "Total_Stops", *keep).alias("fare"))
    corrections = fare_corrections.where(update | (action == "delete")).select(
        "fare_id", F.lit(1).alias("step"), F.col("corrected_at").alias("at"), "correction_id", (~update).alias("is_delete"),
        *(F.when(update, F.col(c)).alias(c) for c in ("Price", "Total_Stops")), F.lit(None).cast(arrivals.schema["fare"].dataType).alias("fare"))

    by_time = ["step", "at", "correction_id"]
    order = Window.partitionBy("fare_id").orderBy(*by_time)
    until_now = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = (arrivals.unionByName(corrections)
             .withColumns({"fare": F.first("fare").over(until_now), "life": F.sum(F.col("is_delete").cast("int")).over(until_now)})
             .where(F.col("fare").isNotNull()))  # others correct a fare that never arrived

    def value(column: str) -> Column:
        newest = F.last(F.when(F.col(column).isNotNull(), F.struct("life", column)), ignorenulls=True).over(until_now)
        in_life = F.when(newest["life"] == F.col("life"), newest[column])
        return F.when(~F.col("is_delete"), F.coalesce(in_life, F.col("fare")[column]))

    states = steps.select("fare_id", *by_time, "fare", F.greatest("at", F.col("fare")["received_at"]).alias("valid_from"),
                          F.struct("is_delete", value("Price").alias("Price"), value("Total_Stops").alias("Total_Stops")).alias("state"))
    # of several corrections at one instant only what they come to together counts
    states = states.withColumn("next", F.lead("valid_from").over(order)).where(F.col("next").isNull() | (F.col("next") > F.col("valid_from")))
    states = states.withColumn("before", F.lag("state").over(order)).where(~F.col("before").eqNullSafe(F.col("state")))
    spans = states.withColumn("valid_to", F.lead("valid_from").over(order)).where(~F.col("state.is_delete"))
    return spans.select("fare_id", "valid_from", "valid_to", "state.Price", "state.Total_Stops", *(F.col("fare")[c].alias(c) for c in keep))


def fares_at(versions: DataFrame, moment: datetime | Column) -> DataFrame:
    """The fares as they stood at ``moment``, one row per fare_id."""
    at = moment if isinstance(moment, Column) else F.lit(moment)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def month_number(ts: Column | str) -> Column:
    """Months since year 0 of a timestamp's UTC month."""
    day = ff.utc_date(ts)
    return F.year(day) * 12 + F.month(day) - 1


def month_start(number: Column) -> Column:
    """First day of the month with this number."""
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def dashboard_history(versions: DataFrame, months: list[int], k: int = 10) -> DataFrame:
    """The dashboard's series as they stood at the end of each month.

    ``versions`` is a version history with Date_of_Journey, Destination and Dep_Time;
    ``months`` are the numbers of the months to show. A version adds its fare to the sums in the month it
    begins and takes it out in the month it ends. These changes are summed by month and
    group in one pass, and running totals over the months give every snapshot.
    """
    begin, end = month_number("valid_from"), month_number("valid_to")
    change = F.array(F.struct(begin.alias("at"), F.lit(1).alias("sign")), F.struct(end.alias("at"), F.lit(-1).alias("sign")))
    changes = (drop_unpriced(versions)
               .where(~begin.eqNullSafe(end))
               .select("Price", "Destination", ff.journey_month(ff.journey_date("Date_of_Journey")).alias("month"),
                       ff.departure_hour("Dep_Time").alias("dep_hour"), F.inline(change))
               .where(F.col("at").isNotNull()))
    groups = ["month", "Destination", "dep_hour"]
    summed = (changes.groupingSets([["at", group] for group in groups], "at", *groups)
              .agg(F.sum(F.col("Price") * F.col("sign")).alias("spend"), F.sum("sign").alias("n"), F.grouping_id().alias("gid")))
    by_month = Window.partitionBy("gid", *groups).orderBy("at")
    until_now = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    standing = summed.select("gid", *groups, "at", F.lead("at").over(by_month).alias("until"),
                             F.sum("spend").over(until_now).alias("spend"), F.sum("n").over(until_now).alias("n")).where("n > 0")
    shown = F.filter(F.array(*map(F.lit, sorted(months))).cast("array<int>"),
                     lambda month: (month >= F.col("at")) & (F.col("until").isNull() | (month < F.col("until"))))
    snapshots = standing.withColumn("shown", F.explode(shown)).withColumn("as_of", F.last_day(month_start(F.col("shown"))))
    return number_panels(snapshots, k, ("as_of",))
