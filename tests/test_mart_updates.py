"""The analysts' table kept up to date, against the table built anew for every month."""

from __future__ import annotations

import os
from datetime import date

import pytest

from farescope.operators import mart_updates
from farescope.sources.tables import read_table


@pytest.mark.parametrize("most_sent", [0, mart_updates.MOST_SENT])
def test_a_run_copies_fares_that_stay(spark, tmp_path, monkeypatch, most_sent):
    monkeypatch.setattr(mart_updates, "MOST_SENT", most_sent)
    changes = spark.createDataFrame(
        [(2024, 3, n, 1, "added", (n, 10.0 * n)) for n in range(1, 5)]
        + [(2024, 3, 2, 2, "changed", (2, 25.0)), (2024, 3, 3, 2, "removed", None), (2024, 3, 5, 2, "added", (5, 50.0))],
        "journey_year int, journey_month int, fare_id long, run int, change string, row struct<fare_id: long, Price: double>")
    counts = mart_updates.count_changes(changes).collect()
    mart_updates.fold_month(changes, 1, counts, str(tmp_path))
    months = mart_updates.folded_months(changes, 2, counts, str(tmp_path))
    assert {(row.fare_id, row.Price) for row in months.collect()} == {(1, 10.0), (2, 25.0), (4, 40.0), (5, 50.0)}
    plan = months._jdf.queryExecution().executedPlan().toString()
    if most_sent:  # only new fares are dealt out
        assert "REBALANCE" in plan.split("Union")[1] and "Exchange hashpartitioning(fare_id" not in plan
        assert "Exchange" not in plan.split("Union")[0]
