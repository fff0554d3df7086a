"""Jobs without a SQL statement, checked against plain Python over small tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict, deque

import pandas as pd
import pytest

from farescope.plans import fare_jobs

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _prepared(spark, data_dir):
    return fare_jobs.prepared_fares(spark, data_dir).toPandas()


def test_route_legs_and_reachability(spark, data_dir):
    deduped = fare_jobs.deduped_fares(spark, data_dir).select("fare_id", "Route").toPandas()
    legs = {r["fare_id"]: (r["codes"], r["route_stops"]) for r in fare_jobs.route_legs(spark, data_dir).collect()}
    edges = defaultdict(set)
    for fid, route in zip(deduped.fare_id, deduped.Route):
        if route is None:
            assert legs[fid] == (None, None)
            continue
        codes = [p.strip(" ") for p in route.split("→")]
        assert list(legs[fid][0]) == codes and legs[fid][1] == len(codes) - 2
        for a, b in zip(codes, codes[1:]):
            if a != b:
                edges[a].add(b)
    expected = {}
    for start in list(edges):
        seen, queue = {start: 0}, deque([start])
        while queue:
            node = queue.popleft()
            for nxt in edges.get(node, ()):
                if nxt not in seen:
                    seen[nxt] = seen[node] + 1
                    queue.append(nxt)
        expected.update({(start, t): d for t, d in seen.items() if t != start})
    got = {(r["from_code"], r["to_code"]): r["min_legs"]
           for r in fare_jobs.connection_reachability(spark, data_dir).collect()}
    assert got == expected


def _arrival(text, journey):
    import re
    if journey is None or text is None:
        return None
    m = re.fullmatch(r"(\d{2}):(\d{2})(?: (\d{1,2}) ([A-Z][a-z]{2}))?", text)
    if not m:
        return None
    if m.group(3) is None:
        return journey
    if m.group(4) not in MONTHS:
        return None
    day, month = int(m.group(3)), MONTHS.index(m.group(4)) + 1
    for year in range(journey.year, journey.year + 9):
        try:
            d = dt.date(year, month, day)
        except ValueError:
            continue
        if d >= journey:
            return d
    return None


def test_overnight_arrivals(spark, data_dir):
    deduped = fare_jobs.deduped_fares(spark, data_dir).select("fare_id", "Arrival_Time").toPandas()
    prepared = _prepared(spark, data_dir)[["fare_id", "journey_date"]]
    both = prepared.merge(deduped, on="fare_id")
    got = {r["fare_id"]: (r["arrival_date"], r["days_later"])
           for r in fare_jobs.overnight_arrivals(spark, data_dir).collect()}
    assert len(got) == len(prepared)
    for fid, jd, text in zip(both.fare_id, both.journey_date, both.Arrival_Time):
        jd = None if pd.isna(jd) else jd
        want = _arrival(text, jd)
        assert got[fid] == (want, None if want is None else (want - jd).days)


def test_approx_quantiles_within_rank_error(spark, data_dir):
    prepared = _prepared(spark, data_dir)
    groups = {k: sorted(g.Price) for k, g in prepared.groupby(["Source", "Destination"], dropna=False)}
    for r in fare_jobs.approx_route_price_quantiles(spark, data_dir).collect():
        key = (r["Source"] if r["Source"] is not None else float("nan"),
               r["Destination"] if r["Destination"] is not None else float("nan"))
        prices = next(v for k, v in groups.items()
                      if all((a == b) or (a != a and b != b) for a, b in zip(k, key)))
        n = len(prices)
        assert r["n_flights"] == n
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            at_most = sum(p <= v for p in prices)
            below = sum(p < v for p in prices)
            exact = next(p for p in prices if sum(x <= p for x in prices) >= q * n)
            assert (at_most >= (q - 0.01) * n and below <= (q + 0.01) * n) or abs(v - exact) <= 0.05 * abs(exact)


def test_heavy_hitters_and_distinct_routes(spark, data_dir):
    prepared = _prepared(spark, data_dir)
    n = len(prepared)
    shares = prepared.Destination.fillna("\0null").value_counts() / n
    got = {(r["Destination"] if r["Destination"] is not None else "\0null"): r["est_share"]
           for r in fare_jobs.approx_destination_heavy_hitters(spark, data_dir).collect()}
    for dest, share in shares.items():
        if share >= 0.05:
            assert dest in got
        if share < 0.04:
            assert dest not in got
    for dest, est in got.items():
        assert abs(est - shares[dest]) <= 0.005
    routes = fare_jobs.deduped_fares(spark, data_dir).select("fare_id", "Route").toPandas()
    both = prepared.merge(routes, on="fare_id")
    exact = both.groupby(both.Airline.fillna("\0null"))["Route"].nunique()
    for r in fare_jobs.approx_distinct_routes_per_airline(spark, data_dir).collect():
        key = r["Airline"] if r["Airline"] is not None else "\0null"
        assert abs(r["approx_routes"] - exact[key]) <= 0.05 * exact[key]


def test_sampled_estimate_is_a_sample(spark, data_dir):
    prepared = _prepared(spark, data_dir)
    got = fare_jobs.sampled_monthly_spend_estimate(spark, data_dir).collect()
    total = sum(r["est_rows"] for r in got)
    assert 0 < total
    assert abs(total - len(prepared)) <= 0.5 * len(prepared)


def test_route_price_trend(spark, data_dir):
    prepared = _prepared(spark, data_dir).dropna(subset=["journey_date"])
    keyed = prepared.assign(S=prepared.Source.fillna("\0null"), D=prepared.Destination.fillna("\0null"))
    medians = keyed.groupby(["S", "D", "year", "month"])["Price"].agg(["median", "count"])
    got = fare_jobs.route_price_trend(spark, data_dir).collect()
    assert len(got) == len(medians)
    for r in got:
        s = r["Source"] if r["Source"] is not None else "\0null"
        d = r["Destination"] if r["Destination"] is not None else "\0null"
        med, n = medians.loc[(s, d, r["year"], r["month"])]
        assert r["n_flights"] == n and r["median_price"] == pytest.approx(med)
        py, pm = (r["year"], r["month"] - 1) if r["month"] > 1 else (r["year"] - 1, 12)
        prev = medians["median"].get((s, d, py, pm))
        if prev is None:
            assert r["prev_median_price"] is None and r["change"] is None
        else:
            assert r["prev_median_price"] == pytest.approx(prev)
            assert r["change"] == pytest.approx(med - prev)


def test_sender_quality_trend_adds_up(spark, data_dir):
    trend = fare_jobs.sender_delivery_quality_trend(spark, data_dir).toPandas()
    quality = fare_jobs.delivery_quality_report(spark, data_dir).toPandas()
    status = fare_jobs.reconcile_delivery_counts(spark, data_dir).toPandas()
    assert trend["n_deliveries"].sum() == len(quality)
    assert trend["n_rows"].sum() == quality["n_rows"].sum()
    assert trend["n_failed"].sum() == quality["n_failed"].sum()
    assert trend["n_short"].sum() == (status["status"] == "short").sum()
    per_sender = trend.groupby("sender")["n_deliveries"].sum().to_dict()
    assert per_sender == quality.groupby("sender")["delivery_id"].count().to_dict()
