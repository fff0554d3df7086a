"""Comparable fares, spending forecasts and suggested names, by plain Python."""

from __future__ import annotations

import os
import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest

from farescope.functions.text import normal_form_text
from farescope.operators import lookups, market
from farescope.sources.tables import CARRIERS_SCHEMA, CITIES_SCHEMA, read_table


def _city_ids(spark, data_dir):
    ids = {}
    for city in read_table(spark, data_dir, "cities").collect():
        for name in (city.city_name, *city.aliases):
            form = normal_form_text(name)
            ids[form] = min(ids.get(form, city.city_id), city.city_id)
    return lambda spelling: None if spelling is None else ids.get(normal_form_text(spelling))


def _journey(text):
    parts = (text or "").strip(" ").split("/")
    if len(parts) != 3 or not all(p.isascii() and p.isdigit() for p in parts) or len(parts[2]) != 4 or max(map(len, parts[:2])) > 2:
        return None
    try:
        return date(*map(int, reversed(parts)))
    except ValueError:
        return None


def _comparable(fares, requests):
    """request_id -> (count, median), comparing every request with every fare of its cities."""
    by_route = defaultdict(list)
    for source, destination, day, at, price in fares:
        if None not in (source, destination, day):
            by_route[source, destination].append((day, at, price))
    out = {}
    for request_id, source, destination, day, at in requests:
        near = [] if day is None else [p for d, known, p in by_route[source, destination] if abs((d - day).days) <= 7 and known < at]
        out[request_id] = (len(near), statistics.median(near) if near else None)
    return out


def _rounded(found):
    return {key: (count, median and round(median, 6)) for key, (count, median) in found.items()}


def test_comparable_fares_of_a_busy_route(spark):
    """Many made-up fares and requests on few days, with equal prices and times."""
    rng, day, at = random.Random(2), date(1970, 1, 5), datetime(2024, 1, 1)
    def some():
        return rng.choice([1, 1, 1, 2, None]), rng.choice([3, 3, 3, None]), rng.choice([None] + [day + timedelta(days=rng.randrange(-40, 40))] * 20), at + timedelta(minutes=rng.randrange(60))
    fares = [(*some(), rng.choice([rng.uniform(1, 9), 5.0, -1.0, 0.0])) for _ in range(3000)]
    requests = [(i, *some()) for i in range(400)]
    tables = (spark.createDataFrame(fares, "source_city_id long, destination_city_id long, journey_date date, received_at timestamp, Price double"),
              spark.createDataFrame(requests, "request_id long, source_city_id long, destination_city_id long, journey_date date, requested_at timestamp"))
    expected = _comparable(fares, requests)
    got = {r.request_id: (r.n_comparable, r.median_price) for r in market.request_comparable_fares(*tables).collect()}
    assert _rounded(got) == _rounded(expected)
    assert {(r.n_comparable, r.median_price) for r in market.request_comparable_fares(tables[0].limit(0), tables[1]).collect()} == {(0, None)}


def test_short_history_gives_no_forecast(spark):
    cities = spark.createDataFrame([(1, "A", "AAA", True, [])], CITIES_SCHEMA)
    fares = spark.createDataFrame([(1, date(2024, 1, 5), 3.0)], "destination_city_id long, journey_date date, Price double")
    second = 1_000_000
    start, end = (int(datetime(y, m, 1, tzinfo=timezone.utc).timestamp()) * second for y, m in ((2024, 1), (2025, 2)))
    assert market.destination_spend_forecast(fares, cities, start, end).count() == 12
    assert market.destination_spend_forecast(fares, cities, start + 1, end).count() == 0
    assert market.destination_spend_forecast(fares, cities, None, None).count() == 0


def _edits(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        row, before = [i], row
        for j, b in enumerate(other, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return row[-1]


def _suggestion(value, names):
    """Distance, id and name for a spelling; ``names`` holds (name or alias, id, name)."""
    found = [(_edits(normal_form_text(value), normal_form_text(text)), number, name) for text, number, name in names]
    least = min(d for d, _, _ in found)
    near = {(number, name) for d, number, name in found if d == least}
    return (least, *(near.pop() if least <= 2 and len(near) == 1 else (None, None)))


def test_suggestions_for_odd_spellings(spark):
    """Made-up names: two as near as each other, one far off, blanks and letters beyond ASCII."""
    carriers = spark.createDataFrame([(1, "Aero", "", ["Aéro Ü"]), (2, "Acro", "", []), (3, "Nord Jet", "", ["Nord"])], CARRIERS_SCHEMA)
    cities = spark.createDataFrame([(7, "Ö", "OEX", True, [])], CITIES_SCHEMA)
    rows = [("Airline", v) for v in ("Azro", "AERRO", "aéro", "", "  ", "Nord  Jett", "nothing like it")] + [("Source", "ö̂"), ("Destination", "abc")]
    got = {(r.column, r.raw_value): tuple(r[2:]) for r in lookups.suggest_name_matches(spark.createDataFrame(rows, "column string, raw_value string"), carriers, cities).collect()}
    names = [("Aero", 1, "Aero"), ("Aéro Ü", 1, "Aero"), ("Acro", 2, "Acro"), ("Nord Jet", 3, "Nord Jet"), ("Nord", 3, "Nord Jet")]
    assert got == {(c, v): _suggestion(v, names if c == "Airline" else [("Ö", 7, "Ö")]) for c, v in rows}
    assert got["Airline", "Azro"] == (1, None, None) and got["Airline", "AERRO"] == (1, 1, "Aero")


def test_record_low_fares_in_any_batches(spark):
    """Made-up fares with ties in time and price, odd prices and copies, walked through in order."""
    rng, start = random.Random(8), datetime(2024, 1, 1)
    prices = [None, float("nan"), 0.0, -5.0]
    fares = [(i, i % 7, start + timedelta(minutes=20 * rng.randrange(40)), rng.choice(prices + [float(rng.randrange(1, 400))] * 30),
              rng.choice([1, 1, 1, 2, None]), 5) for i in range(900)]
    fares += [(i, delivery + 10, at + timedelta(hours=2), *rest) for i, delivery, at, *rest in rng.sample(fares, 200)]
    fares.sort(key=lambda f: (f[2], f[1], f[0]))
    lows, expected = {}, []
    for fare_id, _, at, price, *route in fares:
        if None not in route and (price or 0) > 0:
            if price < lows.get(route[0], 0):
                expected.append((fare_id, *route, at, price, lows[route[0]]))
            lows[route[0]] = min(price, lows.get(route[0], price))
    schema = "fare_id long, delivery_id long, received_at timestamp, Price double, source_city_id long, destination_city_id long"
    for cuts in ([0, len(fares)], [0, 10, 10, 500, len(fares)]):
        known = spark.createDataFrame([], "source_city_id long, destination_city_id long, low double")
        found = []
        for begin, end in zip(cuts, cuts[1:]):
            records, new_lows = market.record_low_fares(spark.createDataFrame(fares[begin:end], schema), known)
            found += map(tuple, records.collect())
            known = spark.createDataFrame(new_lows.collect(), known.schema)
        assert sorted(found) == sorted(expected) and len(expected) > 8
        assert {r.source_city_id: r.low for r in known.collect()} == lows
