"""The cheapest way between two cities: one fare, or two with a change."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farescope.functions import fares as ff

#: Minutes between the arrival of one fare and the departure of the next.
SHORTEST_CHANGE, LONGEST_CHANGE = 2 * 60, 24 * 60
_BLOCK = LONGEST_CHANGE - SHORTEST_CHANGE + 1
#: Changes in one city are looked for in periods of about a week, dealt out over some groups.
PERIOD, GROUPS = 8 * _BLOCK, 32
_CHANGE = T.StructType([T.StructField("source_city_id", T.LongType()), T.StructField("destination_city_id", T.LongType()),
                        T.StructField("day", T.IntegerType()), T.StructField("price", T.DoubleType()), T.StructField("via", T.LongType())])
_CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"
_TRIP = ["source_city_id", "destination_city_id", "journey_date"]


def _minute(day: Column, clock: Column) -> Column:
    """Minutes since 1970 of a day and an 'HH:MM' text; null for any other text."""
    minutes = F.substring(clock, 1, 2).cast("long") * 60 + F.substring(clock, 4, 2).cast("long")
    return F.when(clock.rlike(_CLOCK), F.unix_date(day).cast("long") * 1440 + minutes)


def _changes(arrivals: pd.DataFrame, departures: pd.DataFrame) -> pd.DataFrame:
    """The cheapest change in one city during some periods, by origin, day and onward city.

    Time is cut into blocks as long as the time for a change. Each such time then consists
    of the end of one block and the start of the next, so two running minimums answer every
    arrival, and no arrival is paired with the departures after it.
    """
    if arrivals.empty or departures.empty:
        return pd.DataFrame(columns=_CHANGE.names)
    arrivals = arrivals.sort_values(["source_city_id", "day"])
    onward, column = np.unique(departures["onward"].to_numpy(), return_inverse=True)
    times, row = np.unique(departures["departs"].to_numpy(), return_inverse=True)
    lowest = np.full((len(times) + 1, len(onward)), np.nan)  # the last row stands for no departure
    lowest[row, column] = departures["Price"].to_numpy()
    until_end, from_start = lowest.copy(), lowest.copy()
    for block in np.split(np.arange(len(times)), np.flatnonzero(np.diff(times // _BLOCK)) + 1):
        until_end[block[::-1]] = np.fmin.accumulate(lowest[block[::-1]])
        from_start[block] = np.fmin.accumulate(lowest[block])

    earliest = arrivals["arrives"].to_numpy() + SHORTEST_CHANGE
    latest = arrivals["arrives"].to_numpy() + LONGEST_CHANGE
    first, last = np.searchsorted(times, earliest), np.searchsorted(times, latest, side="right") - 1
    blocks = np.append(times // _BLOCK, np.iinfo(np.int64).min)
    first, last = np.where(blocks[first] == earliest // _BLOCK, first, len(times)), np.where(blocks[last] == latest // _BLOCK, last, len(times))
    trips = arrivals[["source_city_id", "day"]].to_numpy()
    starts = np.flatnonzero(np.r_[True, (trips[1:] != trips[:-1]).any(axis=1)])
    cheapest = np.empty((len(starts), len(onward)))
    for i in range(len(onward)):
        after = np.fmin(until_end[first, i], from_start[last, i])
        cheapest[:, i] = np.fmin.reduceat(arrivals["Price"].to_numpy() + after, starts)
    trip, city = np.nonzero(~np.isnan(cheapest) & (trips[starts, :1] != onward))
    return pd.DataFrame({"source_city_id": trips[starts[trip], 0], "destination_city_id": onward[city], "day": trips[starts[trip], 1],
                         "price": cheapest[trip, city], "via": arrivals["via"].iloc[0]})


def cheapest_legs(fares: DataFrame) -> DataFrame:
    """The lowest price for each pair of cities, day and minutes of departure and arrival.

    ``fares`` holds the two city ids, journey_date, Dep_Time, Arrival_Time and Price, one row
    per fare. Fares without a price above zero, a date or two different cities are ignored.
    Those without clear times, or that arrive before they depart, get null minutes.
    """
    day = F.col("journey_date")
    arrives = _minute(ff.arrival_date("Arrival_Time", day), F.substring_index("Arrival_Time", " ", 1))
    legs = (fares.where((F.col("Price") > 0) & ~F.isnan("Price") & day.isNotNull() & (F.col(_TRIP[0]) != F.col(_TRIP[1])))
            .select(*_TRIP, _minute(day, F.col("Dep_Time")).alias("departs"), arrives.alias("arrives"), "Price"))
    clear = F.col("arrives") >= F.col("departs")
    legs = legs.withColumns({name: F.when(clear, F.col(name)) for name in ("departs", "arrives")})
    return legs.groupBy(*_TRIP, "departs", "arrives").agg(F.min("Price").alias("Price"))


def cheapest_trips(fares: DataFrame) -> DataFrame:
    """The lowest price from city to city on each day, with one fare and with two.

    ``fares`` is what `cheapest_legs` takes. To read the fares once only, store their legs
    and call `trips_over`.
    """
    return trips_over(cheapest_legs(fares))


def trips_over(legs: DataFrame) -> DataFrame:
    """The cheapest trips that the rows of `cheapest_legs` allow.

    Legs without minutes take part in no change. Of equally cheap changes the one in the
    city with the smallest id is named. The work grows with the days and the minutes in
    them, not with the fares. ``legs`` is read several times.
    """
    timed = legs.where("arrives IS NOT NULL")
    earliest = F.col("arrives") + SHORTEST_CHANGE
    arrivals = (timed.groupBy(*_TRIP, "arrives").agg(F.min("Price").alias("Price"))
                .select("source_city_id", F.col("destination_city_id").alias("via"), F.unix_date("journey_date").alias("day"), "arrives", "Price",
                        F.pmod(F.floor(earliest / PERIOD), F.lit(GROUPS)).alias("part")))
    departures = timed.groupBy(F.col("source_city_id").alias("via"), F.col("destination_city_id").alias("onward"), "departs").agg(F.min("Price").alias("Price"))
    # a departure in a period's first block also serves changes that begin in the period before
    parts = F.array_distinct(F.array(*(F.pmod(F.floor(at / PERIOD), F.lit(GROUPS)) for at in (F.col("departs"), F.col("departs") - _BLOCK))))
    departures = departures.select("*", F.explode(parts).alias("part"))
    changed = (arrivals.groupBy("via", "part").cogroup(departures.groupBy("via", "part")).applyInPandas(_changes, _CHANGE)
               .select("source_city_id", "destination_city_id", F.date_from_unix_date("day").alias("journey_date"),
                       F.lit(None).cast("double").alias("single"), F.struct("price", "via").alias("change")))
    single = legs.select(*_TRIP, F.col("Price").alias("single"), F.lit(None).cast(changed.schema["change"].dataType).alias("change"))
    return (single.unionByName(changed).groupBy(*_TRIP).agg(F.min("single").alias("single_price"), F.min("change").alias("change"))
            .select(*_TRIP, "single_price", F.col("change.price").alias("connected_price"), F.col("change.via").alias("via_city_id")))
