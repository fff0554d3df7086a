"""What fares on a route usually cost, and what travel to a city will.

Routes are pairs of cities, whatever the spelling of their names.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farescope.functions import fares as ff

ROUTE = ["source_city_id", "destination_city_id"]
#: Days between the journeys of comparable fares, at most.
NEAR_DAYS = 7
#: Requests are answered together for spans of so many journey days.
SPAN_DAYS = 15


class PriceRanks:
    """The k-th cheapest of several stretches of a price list taken together.

    The list is sorted bit by bit, from the highest bit of each price's rank down, and
    every step keeps how many zero bits lie before each place. A stretch thus maps to
    its part with a zero and its part with a one, and the bits of the k-th cheapest
    follow from the sizes of these parts, without looking at the prices inside.
    """

    def __init__(self, prices: np.ndarray):
        self.prices, ranks = np.unique(prices, return_inverse=True)
        self.zeros = []
        for bit in reversed(range(int(len(self.prices) - 1).bit_length())):
            zero = ranks >> bit & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(zero)]).astype(np.int32))
            ranks = np.concatenate([ranks[zero], ranks[~zero]])

    def pick(self, start: np.ndarray, end: np.ndarray, k: np.ndarray) -> np.ndarray:
        """For each row of stretches, the price that ``k`` cheaper ones come before."""
        rank = np.zeros(len(k), np.int64)
        for zeros in self.zeros:
            start_zeros, end_zeros = zeros[start], zeros[end]
            below = (end_zeros - start_zeros).sum(axis=1)
            one = k >= below
            k = np.where(one, k - below, k)
            start = np.where(one[:, None], zeros[-1] + start - start_zeros, start_zeros)
            end = np.where(one[:, None], zeros[-1] + end - end_zeros, end_zeros)
            rank = rank * 2 + one
        return self.prices[rank]


def _compare(fares: pa.Table, requests: pa.Table) -> pa.Table:
    """Answer the requests of some routes and spans of days from the fares near them."""
    n_fares, both = fares.num_rows, pa.concat_tables([table.select(["source", "destination", "span", "day", "at"]) for table in (fares, requests)])
    source, destination, span, day, at = (column.to_numpy().astype(np.int64) for column in both.columns)
    group = np.unique(np.stack([source, destination, span]), axis=1, return_inverse=True)[1].ravel()
    # one number that sorts by group, day and time; a span's fares lie on SPAN_DAYS + 2 * NEAR_DAYS days
    times = np.unique(at[:n_fares])
    days = group * (SPAN_DAYS + 2 * NEAR_DAYS) + day - span * SPAN_DAYS + NEAR_DAYS
    earlier = np.searchsorted(times, at)
    place = days[:n_fares] * (len(times) + 1) + earlier[:n_fares]
    order = np.argsort(place)
    place, prices = place[order], fares.column("Price").to_numpy()[order]

    first = (days[n_fares:, None] + np.arange(-NEAR_DAYS, NEAR_DAYS + 1)) * (len(times) + 1)
    start, end = np.searchsorted(place, first), np.searchsorted(place, first + earlier[n_fares:, None])
    count = (end - start).sum(axis=1)
    some = np.flatnonzero(count)
    median = np.zeros(len(count))
    if len(some):
        ranks = PriceRanks(prices)
        low, high = (ranks.pick(start[some], end[some], k) for k in ((count[some] - 1) // 2, count[some] // 2))
        median[some] = np.where(low == high, low, low / 2 + high / 2)
    return pa.table({"request_id": requests.column("request_id"), "n_comparable": pa.array(count), "median_price": pa.array(median, mask=count == 0)})


def request_comparable_fares(fares: DataFrame, requests: DataFrame) -> DataFrame:
    """How many fares each request can be compared with, and their median price.

    ``fares`` holds source_city_id, destination_city_id, journey_date, received_at and
    Price, ``requests`` request_id, the first three and requested_at. A fare compares
    when it has the request's cities, a journey at most seven days away, and was
    received before the request was made. A request with a null among its cities and
    date compares with nothing.

    Fares and requests meet by route and span of days, each fare in at most two spans.
    There a sorted list answers every request in a fixed number of steps, so requests
    times fares are never paired. Several routes and spans share a task, as many as
    spark.sql.shuffle.partitions allows; a route's fares of four weeks must fit in one.
    """
    known = F.lit(True)
    for column in (*ROUTE, "journey_date"):
        known = known & F.col(column).isNotNull()
    day = F.unix_date("journey_date")

    tasks = int(fares.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def span(shift: int) -> Column:
        return F.floor((day + shift) / SPAN_DAYS).cast("int")

    def placed(rows: DataFrame) -> DataFrame:
        return rows.withColumnsRenamed(dict(zip(ROUTE, ("source", "destination")))).withColumn(
            "task", F.pmod(F.xxhash64("source", "destination", "span"), F.lit(tasks))).groupBy("task")

    offered = fares.where(known).select(*ROUTE, day.alias("day"), F.unix_micros("received_at").alias("at"), "Price",
                                        F.explode(F.array_distinct(F.array(span(-NEAR_DAYS), span(NEAR_DAYS)))).alias("span"))
    asked = requests.where(known).select("request_id", *ROUTE, day.alias("day"), F.unix_micros("requested_at").alias("at"), span(0).alias("span"))
    answered = placed(offered).cogroup(placed(asked)).applyInArrow(_compare, "request_id long, n_comparable long, median_price double")
    rest = requests.where(~known).select("request_id", F.lit(0).cast("bigint").alias("n_comparable"), F.lit(None).cast("double").alias("median_price"))
    return answered.unionByName(rest)


def record_low_fares(fares: DataFrame, lows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fares that are cheaper than all before them on their route, and the new lowest prices.

    ``fares`` holds fare_id, delivery_id, received_at, Price and the two city ids, ``lows``
    the city ids and the lowest price of each route so far, as low. Fares follow one
    another by (received_at, delivery_id, fare_id). A route's first fare has none to
    beat. Fares without a positive price or a known city are ignored. A later copy of a
    fare is never cheaper than the first, so copies need no removal.

    The lowest price of each hour tells which fares can be records at all. Only these are
    put in order, hour by hour, so a busy route isn't sorted in one place.
    """
    known = F.col(ROUTE[0]).isNotNull() & F.col(ROUTE[1]).isNotNull()
    usable = fares.where(known & (F.col("Price") > 0) & ~F.isnan("Price")).withColumn("hour", F.date_trunc("hour", "received_at"))
    earlier = Window.partitionBy(*ROUTE).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = usable.groupBy(*ROUTE, "hour").agg(F.min("Price").alias("lowest")).join(lows, ROUTE, "left")
    hours = hours.select(*ROUTE, "hour", F.least("low", F.min("lowest").over(earlier)).alias("before"))
    candidates = usable.join(hours, [*ROUTE, "hour"]).where(F.col("before").isNull() | (F.col("Price") < F.col("before")))
    in_hour = Window.partitionBy(*ROUTE, "hour").orderBy("received_at", "delivery_id", "fare_id").rowsBetween(Window.unboundedPreceding, -1)
    records = candidates.withColumn("previous_low", F.least("before", F.min("Price").over(in_hour))).where("Price < previous_low")
    new_lows = lows.select(*ROUTE, "low").union(usable.select(*ROUTE, "Price")).groupBy(*ROUTE).agg(F.min("low").alias("low"))
    return records.select("fare_id", *ROUTE, "received_at", "Price", "previous_low"), new_lows


def request_offers(fares: DataFrame, requests: DataFrame) -> DataFrame:
    """Every fare that a traveller can still take for the trip they asked for.

    ``fares`` holds fare_id, received_at, Price, the two city ids and journey_date, one row per
    fare; ``requests`` request_id, requested_at and the same trip. A fare is offered when it
    arrives after the request and no later than the day of the journey. Fares without a price
    above zero and trips with a null in them fit nothing.
    """
    priced = fares.where((F.col("Price") > 0) & ~F.isnan("Price") & (ff.utc_date("received_at") <= F.col("journey_date")))
    return (priced.join(requests, [*ROUTE, "journey_date"]).where("received_at > requested_at")
            .select("request_id", "fare_id", "received_at", "Price"))


def carrier_route_price_index(fares: DataFrame, carriers: DataFrame) -> DataFrame:
    """How each carrier's fares compare with those of all carriers on the same routes.

    ``fares`` holds carrier_id, the two city ids, journey_date and Price. In each month and
    on each route, a carrier's mean fare is divided by the mean of all fares; price_index is
    the plain mean of these ratios over the n_routes routes that have one, so a busy route
    counts like any other. A null carrier is one of its own. Fares without a route or a
    date are left out, and so are routes whose mean isn't above zero. Fares are summed
    before anything is compared.
    """
    period = ["year", "month"]
    summed = (fares.where(F.col("journey_date").isNotNull() & F.col(ROUTE[0]).isNotNull() & F.col(ROUTE[1]).isNotNull())
              .groupBy(F.year("journey_date").alias("year"), F.month("journey_date").alias("month"), *ROUTE, "carrier_id")
              .agg(F.sum("Price").alias("spend"), F.count("*").alias("n")))
    all_carriers = Window.partitionBy(*period, *ROUTE)
    usual = F.sum("spend").over(all_carriers) / F.sum("n").over(all_carriers)
    ratios = summed.withColumn("usual", usual).where("usual > 0").withColumn("ratio", F.col("spend") / F.col("n") / F.col("usual"))
    return (ratios.groupBy(*period, "carrier_id").agg(F.count("*").alias("n_routes"), F.avg("ratio").alias("price_index"))
            .join(F.broadcast(carriers.select("carrier_id", "carrier_name")), "carrier_id", "left")
            .select(*period, "carrier_id", "carrier_name", "n_routes", "price_index"))


def advance_purchase_prices(fares: DataFrame) -> DataFrame:
    """How fares compare with the usual price of their route, by weeks before the journey.

    ``fares`` holds the two city ids, journey_date, received_date and Price. weeks_ahead is 0
    in the last week before the journey and negative for fares received after it.
    median_ratio is the exact median of Price over the median Price of the route. Fares
    without a route or a date are left out, and so are routes whose median isn't above
    zero. The medians keep every distinct value of their group in memory.
    """
    known = fares.where(F.col("journey_date").isNotNull() & F.col(ROUTE[0]).isNotNull() & F.col(ROUTE[1]).isNotNull())
    # one row for each pair of the listed cities
    usual = known.groupBy(*ROUTE).agg(F.median("Price").alias("usual")).where("usual > 0")
    weeks = F.floor(F.datediff("journey_date", "received_date") / 7).cast("int")
    return (known.join(F.broadcast(usual), ROUTE).groupBy(weeks.alias("weeks_ahead"))
            .agg(F.count("*").alias("n_fares"), F.median(F.col("Price") / F.col("usual")).alias("median_ratio")))


def destination_spend_forecast(fares: DataFrame, cities: DataFrame, first_received, last_received, months_ahead: int = 12) -> DataFrame:
    """Monthly spending on journeys to each city in the months after the history.

    ``fares`` holds destination_city_id, journey_date and Price. The history is every
    month that lies wholly between the two times of receipt. Spending is modelled as a
    level for each month of the year and a straight trend, by least squares over all
    history months, those without fares included. Less than 13 of them give no forecast.

    Within each month of the year, the fit's slope is that of the spending's deviation
    from its mean, so a weight for each history month turns it into one weighted sum,
    and one pass over the fares gives all that is needed.
    """
    spark = fares.sparkSession
    history = [] if first_received is None else _whole_months(first_received, last_received)
    result = "city_id bigint, city_name string, year int, month int, forecast_spend double"
    if len(history) < 13:
        return spark.createDataFrame([], result)
    alike = defaultdict(list)
    for month in history:
        alike[month % 12].append(month)
    centre = {of_year: sum(months) / len(months) for of_year, months in alike.items()}
    spread = sum((month - centre[month % 12]) ** 2 for month in history)

    month = F.year("journey_date") * 12 + F.month("journey_date") - 1
    spend = (fares.select("destination_city_id", month.alias("month"), "Price")
             .where(F.col("destination_city_id").isNotNull() & F.col("month").between(history[0], history[-1]))
             .groupBy("destination_city_id", "month").agg(F.sum("Price").alias("spend")))
    centres = F.array(*(F.lit(centre[of_year]) for of_year in range(12)))
    weight = (F.col("month") - F.get(centres, F.col("month") % 12)) / spread
    sums = F.array(*(F.coalesce(F.sum(F.when(F.col("month") % 12 == of_year, F.col("spend"))), F.lit(0.0)) / len(alike[of_year])
                     for of_year in range(12)))
    fitted = spend.groupBy("destination_city_id").agg(F.sum(F.col("spend") * weight).alias("slope"), sums.alias("levels"))
    ahead = F.sequence(F.lit(history[-1] + 1), F.lit(history[-1] + months_ahead))
    of_year = F.col("ahead") % 12
    forecast = F.get("levels", of_year) + F.col("slope") * (F.col("ahead") - F.get(centres, of_year))
    return (fitted.withColumn("ahead", F.explode(ahead))
            .join(F.broadcast(cities.select(F.col("city_id").alias("destination_city_id"), "city_name")), "destination_city_id")
            .select(F.col("destination_city_id").alias("city_id"), "city_name", F.floor(F.col("ahead") / 12).cast("int").alias("year"),
                    (of_year + 1).cast("int").alias("month"), forecast.alias("forecast_spend")))


def _whole_months(first: int, last: int) -> list[int]:
    """Numbers of the UTC months that begin and end between two times in microseconds."""
    def begins(month: int) -> int:
        return int(np.datetime64(f"{month // 12:04d}-{month % 12 + 1:02d}-01", "us").astype(np.int64))

    low, high = (int(np.datetime64(at, "us").astype("datetime64[M]").astype(np.int64)) + 1970 * 12 for at in (first, last))
    return [month for month in range(low, high + 1) if begins(month) >= first and begins(month + 1) <= last]
