"""The fare model against an independent NumPy solution of its objective.

The objective is
  (1/2n) sum (y - b - w.x)^2 + lam*alpha*sum s_j|w_j| + lam*(1-alpha)/(2 s_y) sum (s_j w_j)^2
over the scaled training features, with population standard deviations s.
Coordinate descent on the standardised problem gives the optimum that the
MLlib fit must reach.
"""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from farescope.operators import fare_model as fm
from farescope.plans import model_jobs


def elastic_net_optimum(x: np.ndarray, y: np.ndarray, lam: float, alpha: float,
                        start: np.ndarray | None = None, rounds: int = 100):
    """Exact optimum by an active-set method on the standardised problem.

    For a guessed set of non-zero weights and their signs, the optimality
    conditions are a linear system; the guess is corrected (weights whose
    sign flips leave, zero weights whose gradient exceeds the L1 level join)
    until the conditions hold everywhere, which identifies the unique optimum.
    """
    n = len(y)
    mean_x, sd_x = x.mean(axis=0), x.std(axis=0)
    mean_y, sd_y = y.mean(), y.std()
    live = sd_x > 0
    z = (x[:, live] - mean_x[live]) / sd_x[live]
    gram = z.T @ z / n
    corr = z.T @ (y - mean_y) / n
    l1, l2 = lam * alpha, lam * (1 - alpha) / sd_y
    p = z.shape[1]
    if start is None:
        u = np.zeros(p)
    else:
        u = start[live] * sd_x[live]
    active = np.abs(u) > 0
    signs = np.sign(u)
    for _ in range(rounds):
        u = np.zeros(p)
        if active.any():
            idx = np.where(active)[0]
            system = gram[np.ix_(idx, idx)] + l2 * np.eye(len(idx))
            u[idx] = np.linalg.solve(system, corr[idx] - l1 * signs[idx])
        grad = gram @ u + l2 * u - corr
        flipped = active & (np.sign(u) != signs)
        entering = ~active & (np.abs(grad) > l1 * (1 + 1e-9))
        if not flipped.any() and not entering.any():
            break
        active = (active & ~flipped) | entering
        signs = np.where(entering, -np.sign(grad), np.where(active, signs, 0.0))
    else:
        raise AssertionError("active set did not settle")
    w = np.zeros(x.shape[1])
    w[live] = u / sd_x[live]
    return mean_y - mean_x @ w, w


def test_one_feature_closed_form(spark):
    # Price on one numeric feature: slope and intercept of the closed form.
    x = np.arange(5, dtype=float).reshape(-1, 1)
    y = np.array([3000, 5200, 6100, 8400, 9300], dtype=float)
    b, w = elastic_net_optimum(x, y, 0.01, 0.8)
    assert w[0] == pytest.approx(1579.992944, rel=1e-8)
    assert b == pytest.approx(3240.014112, rel=1e-8)
    b, w = elastic_net_optimum(x, y, 500, 0.8)
    assert w[0] == pytest.approx(1242.153793, rel=1e-8)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_fit_reaches_optimum(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    rows = model_jobs.model_rows(spark, data_dir)
    train = rows.where("is_train")
    model = fm.fit_fare_model(train)
    arrays = fm.feature_arrays(model, train).join(train.select("fare_id", "Price"), "fare_id")
    pdf = arrays.select("scaled", "Price").toPandas()
    x = np.array(pdf["scaled"].tolist())
    y = pdf["Price"].to_numpy()
    reg = model.stages[-1]
    got = np.array(reg.coefficients.toArray())
    b, w = elastic_net_optimum(x, y, 0.01, 0.8, start=got)
    tol = 0.01 * y.std()
    assert abs(reg.intercept - b) <= max(0.01 * abs(b), tol)
    assert np.all(np.abs(got - w) <= np.maximum(0.01 * np.abs(w), tol))
    pred_ml = b + x @ w
    pred = reg.intercept + x @ got
    assert np.all(np.abs(pred - pred_ml) <= np.maximum(0.01 * np.abs(pred_ml), tol))


def test_indexes_and_slots_agree_with_model(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = model_jobs.model_rows(spark, data_dir)
    train = rows.where("is_train")
    model = fm.fit_fare_model(train)
    indexes = fm.category_indexes(train)
    vocab = fm.vocabulary(model)
    for column, values in vocab.items():
        got = [r["value"] for r in indexes.where(F.col("column") == column)
               .orderBy("category_index").collect()]
        assert got == values
    slots = fm.one_hot_slots(indexes).collect()
    width = 7 + sum(len(v) - 1 for v in vocab.values())
    assert {r["width"] for r in slots} == {width}
    assert len(model.stages[-1].coefficients) == width
    terms = fm.slot_terms(model)
    by_slot = {r["slot"]: f"{r['column']}={r['value']}" for r in slots if r["slot"] is not None}
    assert all(terms[s] == t for s, t in by_slot.items())
    assert sum(r["slot"] is None for r in slots) == 3


def test_split_is_stable_and_keyed(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    split = model_jobs.train_test_split(spark, data_dir)
    a = {r["fare_id"]: r["is_train"] for r in split.collect()}
    b = {r["fare_id"]: r["is_train"] for r in split.repartition(3).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.75 < share < 0.85
    # MD5('42:<id>') first eight hex digits mod 100 < 80, computed in Python.
    import hashlib
    for fid, side in list(a.items())[:200]:
        h = int(hashlib.md5(f"42:{fid}".encode()).hexdigest()[:8], 16)
        assert side == (h % 100 < 80)


def test_requests_null_rules(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    if not os.path.exists(os.path.join(data_dir, "fare_requests.parquet")):
        pytest.skip("no odd tables")
    scored = {r["request_id"]: r["prediction"] for r in model_jobs.score_fare_requests(spark, data_dir).collect()}
    from farescope.operators.prepare import request_features
    from farescope.sources.tables import read_table
    feats = request_features(read_table(spark, data_dir, "fare_requests")).collect()
    model = model_jobs.saved_model(spark, data_dir)
    vocab = fm.vocabulary(model)
    assert len(scored) == len(feats)
    for r in feats:
        priceable = r["journey_date"] is not None and all(r[c] in vocab[c] for c in vocab)
        assert (scored[r["request_id"]] is not None) == priceable


def test_cross_validation_grid(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = model_jobs.fare_model_cross_validation(spark, data_dir).collect()
    assert sorted((r["reg"], r["l1_ratio"]) for r in rows) == sorted(model_jobs.CV_GRID)
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1
    assert best[0]["mean_rmse"] == min(r["mean_rmse"] for r in rows)
    assert all(r["mean_rmse"] > 0 for r in rows)


def test_scorecard_metrics_match_definitions(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    card = model_jobs.fare_model_scorecard(spark, data_dir).first()
    scored = model_jobs.predict_test_fares(spark, data_dir).toPandas()
    err = scored["Price"] - scored["prediction"]
    assert card["n_test"] == len(scored)
    assert card["rmse"] == pytest.approx(float(np.sqrt((err ** 2).mean())), rel=1e-9)
    sst = ((scored["Price"] - scored["Price"].mean()) ** 2).sum()
    assert card["r2"] == pytest.approx(float(1 - (err ** 2).sum() / sst), rel=1e-9)
    rows = model_jobs.model_rows(spark, data_dir)
    assert card["n_train"] == rows.where("is_train").count()


def test_normalized_categories_model(spark, data_root):
    from farescope.functions.text import normal_form_text
    from farescope.operators import lookups
    from farescope.sources.tables import read_table
    data_dir = os.path.join(data_root, "sf0.001")
    plain = model_jobs.fare_model_scorecard(spark, data_dir).first()
    merged = model_jobs.fare_model_normalized_categories(spark, data_dir).first()
    assert merged["n_train"] == plain["n_train"]
    # Fewer spellings are unseen once variants share a name.
    assert merged["n_test"] >= plain["n_test"]
    rows = model_jobs.model_rows(spark, data_dir).select("fare_id", "Airline")
    carriers = read_table(spark, data_dir, "carriers")
    mapped = {r["fare_id"]: r["Airline"] for r in lookups.canonical_categories(
        model_jobs.model_rows(spark, data_dir), carriers, read_table(spark, data_dir, "cities")).collect()}
    names = {}
    for r in carriers.collect():
        for n in [r["carrier_name"], *r["aliases"]]:
            names[normal_form_text(n)] = r["carrier_name"]
    for r in rows.collect():
        assert mapped[r["fare_id"]] == names.get(normal_form_text(r["Airline"]), r["Airline"])


def test_wide_models_reach_the_optimum_without_gathering(spark, data_root):
    train = model_jobs.model_rows(spark, os.path.join(data_root, "sf0.001")).where("is_train").coalesce(1).persist()
    gathered = fm.fit_fare_model(train)
    spread = fm.fit_fare_model(train, fm.ModelSettings(max_gathered_features=10))
    assert spread.stages[-1].getSolver() == "l-bfgs"
    least, reached = (fm.predict(model, train).agg(F.expr("avg(pow(Price - prediction, 2))")).first()[0]
                      for model in (gathered, spread))
    assert reached <= 1.01 * least
    train.unpersist()


def test_later_sessions_load_the_model_until_the_fares_change(spark, data_root, tmp_path, monkeypatch):
    fares = spark.read.parquet(os.path.join(data_root, "sf0.001", "fare_rows.parquet"))
    table = str(tmp_path / "fare_rows.parquet")
    fares.write.parquet(table)
    fitted = model_jobs.saved_model(spark, str(tmp_path))

    # A session that names the same folder gets a new one of its own below it.
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    fits = []
    fit = model_jobs.train_and_save
    monkeypatch.setattr(model_jobs, "train_and_save", lambda *args, **kw: fits.append(args) or fit(*args, **kw))
    loaded = model_jobs.saved_model(spark, str(tmp_path))
    assert not fits
    assert loaded.stages[-1].coefficients == fitted.stages[-1].coefficients

    fares.where("fare_id % 2 = 0").write.mode("append").parquet(table)
    model_jobs.saved_model(spark, str(tmp_path))
    assert len(fits) == 1


def test_fit_reads_sums_instead_of_a_vector_for_each_fare(spark, data_root):
    """The regression and the scaler see the same moments as over all fares."""
    train = model_jobs.model_rows(spark, os.path.join(data_root, "sf0.001")).where("is_train").withColumn("year", F.lit(2019)).persist()
    model = fm.fit_fare_model(train)
    assert model.stages[-1].summary.numInstances == len(fm.slot_terms(model)) + 2 < train.count()
    rows = fm.feature_arrays(model, train).join(train.select("fare_id", "Price"), "fare_id").toPandas()
    raw, scaled = (np.array(rows[c].tolist()) for c in ("features", "scaled"))
    scaler = model.stages[-2]
    assert np.array_equal(scaler.originalMin.toArray(), raw.min(axis=0)) and np.array_equal(scaler.originalMax.toArray(), raw.max(axis=0))
    labels = [list(values) for values in model.stages[0].labelsArray]
    low, high, products = fm._feature_products(train, fm.NUMERIC_FEATURES, labels)
    every = np.column_stack([np.ones(len(raw)), scaled, rows["Price"]])
    varies = np.r_[True, low < high, True]
    assert np.allclose(products[np.ix_(varies, varies)], (every.T @ every / len(every))[np.ix_(varies, varies)], rtol=1e-9)
    points = fm._equal_points(products, low == high)
    same = np.column_stack([np.ones(len(points)), points])
    assert np.allclose((same.T @ same / len(same))[np.ix_(varies, varies)], products[np.ix_(varies, varies)], rtol=1e-6, atol=1e-9)
    assert (points[:, fm.NUMERIC_FEATURES.index("year")] == 0.5).all()
    train.unpersist()
