"""Backtest, drift and tree comparison against single fits and plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from farescope.functions.fares import duration_total_minutes, utc_date
from farescope.operators import curation
from farescope.operators import fare_model as fm
from farescope.operators.prepare import prepare_fares
from farescope.plans import fare_jobs, model_jobs
from farescope.sources.tables import CATEGORY_COLUMNS


def test_backtest_equals_fits_of_each_quarter(spark, data_root):
    """Two quarters fitted anew by the model's own pipeline, and the counts of all."""
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r.quarter_start: r for r in model_jobs.fare_model_backtest(spark, data_dir).collect()}
    prepared = prepare_fares(fare_jobs.deduped_fares(spark, data_dir), {"received_at": F.col("received_at")})
    rows = curation.usable_for_model(prepared).withColumn("quarter", F.trunc(utc_date("received_at"), "quarter")).persist()
    seen, before = defaultdict(set), 0
    by_quarter = defaultdict(list)
    for r in rows.select("quarter", *CATEGORY_COLUMNS).collect():
        by_quarter[r.quarter].append(r[1:])
    for number, quarter in enumerate(sorted(by_quarter)):
        new = sum(any(v not in seen[i] for i, v in enumerate(values)) for values in by_quarter[quarter])
        if number:
            assert (got[quarter].n_train, got[quarter].n_test, got[quarter].n_unseen) == (before, len(by_quarter[quarter]) - new, new)
        for values in by_quarter[quarter]:
            for i, v in enumerate(values):
                seen[i].add(v)
        before += len(by_quarter[quarter])
    assert len(got) == len(by_quarter) - 1
    for quarter in (sorted(got)[0], sorted(got)[-1]):
        model = fm.fit_fare_model(rows.where(F.col("quarter") < quarter))
        card = fm.evaluate(fm.predict(model, rows.where(F.col("quarter") == quarter))).first()
        assert got[quarter].n_test == card.n
        assert math.isclose(got[quarter].rmse, card.rmse, rel_tol=0.002) and math.isclose(1 - got[quarter].r2, 1 - card.r2, rel_tol=0.005)
    rows.unpersist()


def test_tree_comparison_shares_fares(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = {r.model: r for r in model_jobs.fare_model_tree_comparison(spark, data_dir).collect()}
    card = model_jobs.fare_model_scorecard(spark, data_dir).first()
    assert set(rows) == {"linear", "random forest", "boosted trees"}
    assert {(r.n_train, r.n_test) for r in rows.values()} == {(card.n_train, card.n_test)}
    assert math.isclose(rows["linear"].rmse, card.rmse, rel_tol=1e-6) and all(r.rmse > 0 for r in rows.values())


def test_feature_vectors_by_plain_python(spark, data_root):
    """Assembled and scaled vectors, coefficients and residuals, worked out row by row."""
    data_dir = os.path.join(data_root, "sf0.001")
    rows = {r.fare_id: r for r in model_jobs.model_rows(spark, data_dir).collect()}
    train = [r for r in rows.values() if r.is_train]
    slots = {}
    for c in CATEGORY_COLUMNS:
        values = sorted(Counter(r[c] for r in train).items(), key=lambda item: (-item[1], item[0]))
        for value, _ in values[:-1]:
            slots[c, value] = len(fm.NUMERIC_FEATURES) + len(slots)
    known = {c: {r[c] for r in train} for c in CATEGORY_COLUMNS}
    vectors = {}
    for r in rows.values():
        if all(r[c] in known[c] for c in CATEGORY_COLUMNS):
            vector = [float(r[c]) for c in fm.NUMERIC_FEATURES] + [0.0] * len(slots)
            for c in CATEGORY_COLUMNS:
                if (c, r[c]) in slots:
                    vector[slots[c, r[c]]] = 1.0
            vectors[r.fare_id] = vector
    assert {r.fare_id: list(r.features) for r in model_jobs.assembled_features(spark, data_dir).collect()} == vectors
    spans = [(min(column), max(column)) for column in zip(*(vectors[r.fare_id] for r in train))]
    scaled = {i: [(x - low) / (high - low) if high > low else 0.5 for x, (low, high) in zip(vector, spans)] for i, vector in vectors.items()}
    got = {r.fare_id: r.scaled for r in model_jobs.scaled_features(spark, data_dir).collect()}
    assert got.keys() == scaled.keys() and all(np.allclose(got[i], scaled[i]) for i in got)

    weights = model_jobs.fare_model_coefficients(spark, data_dir).collect()
    intercept = next(r.coefficient for r in weights if r.slot is None)
    by_slot = np.array([r.coefficient for r in sorted((r for r in weights if r.slot is not None), key=lambda r: r.slot)])
    errors = defaultdict(list)
    for i, vector in scaled.items():
        if not rows[i].is_train:
            errors[rows[i].Destination].append(rows[i].Price - intercept - by_slot @ vector)
    residuals = {r.Destination: (r.n_test, r.mean_residual, r.rmse) for r in model_jobs.residuals_by_destination(spark, data_dir).collect()}
    assert residuals.keys() == errors.keys()
    for destination, found in errors.items():
        assert residuals[destination] == pytest.approx((len(found), np.mean(found), np.sqrt(np.mean(np.square(found)))), rel=1e-6)


def test_other_model_jobs(spark, data_root):
    """The model with whole durations, and requests with values that training lacks."""
    data_dir = os.path.join(data_root, "sf0.001")
    train = model_jobs.model_rows(spark, data_dir, extra={"minutes": duration_total_minutes("Duration")}).where("is_train").collect()
    card = model_jobs.fare_model_total_duration(spark, data_dir).first()
    assert card.n_train == len(train) and card.rmse > 0
    known = {c: {r[c] for r in train} for c in CATEGORY_COLUMNS}
    requests = fare_jobs.read_table(spark, data_dir, "fare_requests").collect()
    expected = {(r.request_id, c, r[c]) for r in requests for c in CATEGORY_COLUMNS if (r[c] or "").strip() and r[c] not in known[c]}
    assert set(map(tuple, model_jobs.request_unseen_categories(spark, data_dir).collect())) == expected and expected
