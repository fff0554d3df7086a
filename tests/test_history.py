"""Past states of fares and of the dashboard, against a replay in plain Python."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from compare import assert_same_rows
from farescope.operators import history
from farescope.operators.prepare import prepare_fares
from farescope.operators.summaries import dashboard_series
from farescope.sources.tables import FARE_CORRECTIONS_SCHEMA, read_table

VERSIONS = ["fare_id", "valid_from", "valid_to", "Price", "Total_Stops"]


def _same(one, other):
    return one == other or (one != one and other != other)


def expected_versions(fares, corrections):
    """Replay each fare's corrections instant by instant."""
    by_fare = defaultdict(dict)
    for c in corrections:
        if c["action"].strip(" ").lower() in ("update", "delete"):
            by_fare[c["fare_id"]][(c["corrected_at"], c["correction_id"])] = c
    out = []
    for fare in fares:
        made = sorted(by_fare[fare["fare_id"]].items())
        instants = sorted({fare["received_at"], *(max(at, fare["received_at"]) for (at, _), _ in made)})
        spans = []
        for instant in instants:
            state = [fare["Price"], fare["Total_Stops"]]
            for (at, _), c in made:
                if at <= instant and c["action"].strip(" ").lower() == "delete":
                    state = None
                elif at <= instant:
                    state = state or [fare["Price"], fare["Total_Stops"]]
                    state = [old if new is None else new for old, new in zip(state, (c["Price"], c["Total_Stops"]))]
            last = spans[-1][1] if spans else False
            if not spans or (state is None) != (last is None) or (state and not all(map(_same, state, last))):
                spans.append((instant, state))
        ends = [instant for instant, _ in spans[1:]] + [None]
        out += [(fare["fare_id"], start, end, *state) for (start, state), end in zip(spans, ends) if state]
    return out


def test_versions_of_busy_fares(spark):
    """Made-up corrections with ties, repeats, deletes, returns and changes of nothing."""
    rng, start = random.Random(11), datetime(2024, 1, 1)
    fares = [(i, start + timedelta(hours=rng.randrange(8)), rng.choice([1.0, None, float("nan")]), rng.choice(["1 stop", None])) for i in range(60)]
    corrections = [(n, rng.randrange(70), start + timedelta(hours=rng.randrange(12)), rng.choice([" Update", "update", "DELETE ", "noted"]),
                    rng.choice([None, 1.0, 2.0, float("nan")]), rng.choice([None, "", "1 stop"]), None) for n in range(900)]
    corrections += rng.sample(corrections, 200)
    table = spark.createDataFrame(fares, "fare_id long, received_at timestamp, Price double, Total_Stops string")
    got = history.fare_version_history(table, spark.createDataFrame(corrections, FARE_CORRECTIONS_SCHEMA))
    names = FARE_CORRECTIONS_SCHEMA.names
    expected = expected_versions(table.collect(), [dict(zip(names, c)) for c in corrections])
    assert_same_rows(got, VERSIONS, expected)
    now = history.fares_at(got, start + timedelta(hours=6)).collect()
    assert {r.fare_id for r in now} == {v[0] for v in expected if v[1] <= start + timedelta(hours=6) and (v[2] is None or v[2] > start + timedelta(hours=6))}
    assert len(now) == len({r.fare_id for r in now})
