"""Spelling lookups against a plain-Python computation over small tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pandas as pd
import pytest

from farescope.functions.text import normal_form_text
from farescope.plans import fare_jobs


@pytest.fixture(scope="module")
def tables(data_root):
    data_dir = os.path.join(data_root, "odd")
    if not os.path.exists(os.path.join(data_dir, "fare_rows.parquet")):
        data_dir = os.path.join(data_root, "sf0.001")
    names = ["fare_rows", "fare_requests", "carriers", "cities"]
    return data_dir, {t: pd.read_parquet(os.path.join(data_dir, f"{t}.parquet")) for t in names}


def _index(lookup: pd.DataFrame, id_col: str, name_col: str) -> dict:
    out = {}
    for _, r in lookup.iterrows():
        for name in [r[name_col], *list(r["aliases"])]:
            key = normal_form_text(name)
            out[key] = min(out.get(key, r[id_col]), r[id_col])
    return out


def test_normal_form_examples():
    # Made-up spellings: decomposed accent, doubled and outer spaces, case.
    assert normal_form_text("  Sainte-Élise ") == normal_form_text("sainte-élise")
    assert normal_form_text("Aurora  Wings") == "aurora wings"
    assert normal_form_text("STRASSE") == normal_form_text("straße")
    assert normal_form_text("   ") == ""


def test_normalize_carriers(spark, tables):
    data_dir, t = tables
    index = _index(t["carriers"], "carrier_id", "carrier_name")
    fares = t["fare_rows"].dropna(subset=["Airline"]).groupby("Airline")["fare_id"].nunique()
    reqs = t["fare_requests"].dropna(subset=["Airline"]).groupby("Airline")["request_id"].count()
    expected = {}
    for v in set(fares.index) | set(reqs.index):
        expected[v] = (index.get(normal_form_text(v)), int(fares.get(v, 0)), int(reqs.get(v, 0)))
    got = {r["raw_value"]: (r["carrier_id"], r["n_fares"], r["n_requests"])
           for r in fare_jobs.normalize_carriers(spark, data_dir).collect()}
    assert got == expected


def test_normalize_cities_and_unmatched(spark, tables):
    data_dir, t = tables
    index = _index(t["cities"], "city_id", "city_name")
    uses = defaultdict(set)
    req_uses = defaultdict(set)
    for _, r in t["fare_rows"].iterrows():
        for c in ("Source", "Destination"):
            if r[c] is not None:
                uses[r[c]].add(r["fare_id"])
    for _, r in t["fare_requests"].iterrows():
        for c in ("Source", "Destination"):
            if r[c] is not None:
                req_uses[r[c]].add(r["request_id"])
    expected = {v: (index.get(normal_form_text(v)), len(uses[v]), len(req_uses[v]))
                for v in set(uses) | set(req_uses)}
    got = {r["raw_value"]: (r["city_id"], r["n_fares"], r["n_requests"])
           for r in fare_jobs.normalize_cities(spark, data_dir).collect()}
    assert got == expected
    unmatched = {(r["column"], r["raw_value"]) for r in fare_jobs.unmatched_category_values(spark, data_dir).collect()}
    carriers = _index(t["carriers"], "carrier_id", "carrier_name")
    want = set()
    for column, idx in (("Airline", carriers), ("Source", index), ("Destination", index)):
        values = set(t["fare_rows"][column].dropna()) | set(t["fare_requests"][column].dropna())
        want |= {(column, v) for v in values if normal_form_text(v) not in idx}
    assert unmatched == want


def test_canonical_totals(spark, tables):
    data_dir, t = tables
    prepared = fare_jobs.prepared_fares(spark, data_dir).toPandas()
    index = _index(t["carriers"], "carrier_id", "carrier_name")
    totals = defaultdict(float)
    counts = defaultdict(int)
    for _, r in prepared.iterrows():
        key = index.get(normal_form_text(r["Airline"])) if r["Airline"] is not None else None
        totals[key] += r["Price"]
        counts[key] += 1
    got = fare_jobs.carrier_spend_normalized(spark, data_dir).collect()
    assert {r["carrier_id"]: r["n_flights"] for r in got} == dict(counts)
    for r in got:
        assert math.isclose(r["total_spend"], totals[r["carrier_id"]], rel_tol=1e-9)
    cities = fare_jobs.destination_counts_normalized(spark, data_dir).collect()
    assert sum(r["n_flights"] for r in cities) == len(prepared)
