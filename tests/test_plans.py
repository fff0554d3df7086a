"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import os

import pytest

from farescope.operators import history
from farescope.plans import fare_jobs, model_jobs
from farescope.sources.tables import FARE_CORRECTIONS_SCHEMA


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_reads_only_needed_columns(spark, data_dir):
    plan = _plan(fare_jobs.monthly_spending(spark, data_dir))
    assert "ReadSchema: struct<fare_id:bigint,delivery_id:bigint,received_at:timestamp,Date_of_Journey:string,Price:double>" in plan
    assert "Additional_Info" not in plan
    # Copies are dropped after the one shuffle by fare_id, and the sum is partial.
    assert "WindowGroupLimit" in plan and "Partial" not in plan
    assert "partial_sum" in plan


def test_input_splits_are_not_sorted_whole(spark, data_dir):
    """Rows are dealt out by fare_id before any sort, and only once."""
    plan = _plan(fare_jobs.deduped_fares(spark, data_dir))
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan.split("Exchange")[1]


def test_version_history_sorts_each_task_once(spark):
    """A task holds the rows of each of its sorts, so three sorts take three times the memory."""
    fares = spark.createDataFrame([], "fare_id long, received_at timestamp, Price double, Total_Stops string")
    plan = _plan(history.fare_version_history(fares, spark.createDataFrame([], FARE_CORRECTIONS_SCHEMA)))
    assert plan.count("Sort [") == 1


def test_leg_traffic_keeps_no_legs_by_fare(spark, data_dir):
    """Only the counts of each leg are grouped, not the legs of every fare."""
    plan = _plan(fare_jobs.route_leg_traffic(spark, data_dir))
    grouped = [line for line in plan.splitlines() if "HashAggregate(keys=" in line]
    assert grouped and not any("fare_id" in line for line in grouped)


def test_top_k_is_one_step(spark, data_dir):
    plan = _plan(fare_jobs.top_destinations(spark, data_dir))
    assert "TakeOrderedAndProject" in plan


def test_dashboard_series_scans_once(spark, data_dir):
    from farescope.operators import summaries
    plan = _plan(summaries.dashboard_series(fare_jobs.prepared_fares(spark, data_dir)))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan


def test_request_scoring_has_no_shuffle(spark, data_dir):
    from farescope.operators import fare_model as fm
    from farescope.operators.prepare import request_features
    from farescope.sources.tables import read_table
    model = model_jobs.saved_model(spark, data_dir)
    scored = fm.score_requests(model, request_features(read_table(spark, data_dir, "fare_requests")))
    assert "Exchange" not in _plan(scored)


def test_lookups_broadcast_only_fixed_tables(spark, data_dir):
    plan = _plan(fare_jobs.normalize_carriers(spark, data_dir))
    assert "BroadcastHashJoin" in plan
    assert "ArrowEvalPython" in plan
