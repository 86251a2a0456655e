"""Jobs that retrain, compare and watch models, against direct evaluations on the rows."""

from __future__ import annotations

from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_fits import brute_descent, products
from yearcast.operators.drift import distribution_gaps
from yearcast.operators.scoring import score_with_models
from yearcast.plans import monitoring, retraining
from yearcast.plans.common import curated_songs
from yearcast.sources import tables


def usable(p):
    return p.year is not None and p.features is not None and len(p.features) == 12 and all(x is not None and np.isfinite(x) for x in p.features)


def newest(rows):
    found = {}
    for p in rows:
        if p.song_id not in found or p.updated_at > found[p.song_id].updated_at:
            found[p.song_id] = p
    return found


def table_of(points):
    return np.array([p.features for p in points]), np.array([p.year for p in points])


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors)))) if len(errors) else None


@pytest.fixture(scope="module")
def songs(spark, sf001):
    return curated_songs(spark, sf001).orderBy("song_id").collect()


@pytest.fixture(scope="module")
def points(spark, sf001):
    # Timestamps of rows come in local time.
    month = lambda t: t.astimezone(UTC).strftime("%Y-%m-01")
    return [(month(p.loaded_at), p) for p in tables.song_points(spark, sf001).collect()]


def ridge(x, y, reg=0.1, w0=None):
    if w0 is None:
        return brute_descent(x, y, step=1.0, max_iter=500, reg=reg, intercept=True, tol=0.001)[:2]
    # From given weights: descend on what is left to explain.
    z, w = np.hstack([x, np.ones((len(x), 1))]), w0
    for t in range(1, 501):
        eta = 1 / np.sqrt(t)
        new = (1 - eta * reg) * w - eta * z.T @ (z @ w - y) / len(y)
        done = t >= 2 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1.0)
        w = new
        if done:
            break
    return w, t


def test_cross_validation_matches_direct_fits(spark, sf001, songs):
    import hashlib

    kept = [s for s in songs if s.split != "test"]
    fold = np.array([int(hashlib.md5(f"fold:42:{s.song_id}".encode()).hexdigest()[:8], 16) % 5 for s in kept])
    x, y = np.array([s.features for s in kept]), np.array([s.label for s in kept])
    got = retraining.ridge_cross_validation(spark, sf001).collect()
    assert [r.reg_param for r in got] == [0.1, 1e-10, 1e-5, 1.0]
    for row in got:
        errors = []
        for k in range(5):
            w, _ = ridge(x[fold != k], y[fold != k], row.reg_param)
            errors.append(rmse(x[fold == k] @ w[:-1] + w[-1] - y[fold == k]))
        np.testing.assert_allclose([row.mean_rmse, row.min_rmse, row.max_rmse], [np.mean(errors), min(errors), max(errors)], rtol=1e-7)
    assert [r.candidate for r in got if r.is_best] == [min(got, key=lambda r: r.mean_rmse).candidate]


def test_backtest_matches_a_replay(spark, sf001, points):
    months = sorted({m for m, _ in points})
    want = {}
    for month in months:
        before = newest(p for m, p in points if m < month)
        now = newest(p for m, p in points if m <= month)
        train = [p for p in before.values() if usable(p)]
        new = [p for i, p in now.items() if i not in before and usable(p)]
        if train and new:
            (x, y), (nx, ny) = table_of(train), table_of(new)
            w, _ = ridge(x, y - y.min())
            want[month] = (len(train), len(new), rmse(ny - y.mean()), rmse(nx @ w[:-1] + w[-1] + y.min() - ny))
    got = {str(r.month): tuple(r)[1:] for r in retraining.monthly_backtest(spark, sf001).collect()}
    assert got.keys() == want.keys() and len(got) > 3
    for month, row in want.items():
        assert got[month] == pytest.approx(row, rel=1e-7)


def test_continued_training_matches_a_replay_and_resumes(spark, sf0001, tmp_path, monkeypatch):
    stored = tables.song_points(spark, sf0001)
    rows = [(p.loaded_at.astimezone(UTC).strftime("%Y-%m-01"), p) for p in stored.collect()]
    months = sorted({m for m, _ in rows})
    split = {s.song_id: s.split for s in stored.select("song_id", retraining.song_split(F.col("song_id")).alias("split")).distinct().collect()}
    want, w, offset = {}, None, None
    for month in months:
        known = [p for p in newest(p for m, p in rows if m <= month).values() if usable(p)]
        train = [p for p in known if split[p.song_id] == "train"]
        if train:
            offset = min(p.year for p in known) if offset is None else offset
            x, y = table_of(train)
            w, n = ridge(x, y - offset, w0=w)
            held = [p for p in known if split[p.song_id] == "validation"]
            error = rmse([np.dot(p.features, w[:-1]) + w[-1] + offset - p.year for p in held])
            want[month] = (len(train), offset, *w, n, error)
    # The first run sees the first months only.
    first = stored.where(F.col("loaded_at") < F.lit(datetime.fromisoformat(months[2]).replace(tzinfo=UTC)))
    monkeypatch.setattr(tables, "song_points", lambda *_: first)
    assert retraining.continue_training_by_month(spark, sf0001, str(tmp_path)).count() == len([m for m in want if m < months[2]])
    monkeypatch.setattr(tables, "song_points", lambda *_: stored)
    got = {str(r.month): (r.n_train, r.label_offset, *r.weights, r.intercept, r.iterations, r.validation_rmse) for r in retraining.continue_training_by_month(spark, sf0001, str(tmp_path)).collect()}
    assert got.keys() == want.keys()
    for month, row in want.items():
        assert got[month] == pytest.approx(row, rel=1e-6, abs=1e-6)


def test_published_model_predicts_like_the_winner(spark, sf001, songs, tmp_path):
    x = {s: np.array([r.features for r in songs if r.split == s]) for s in ("train", "validation")}
    y = {s: np.array([r.year for r in songs if r.split == s]) for s in x}
    offset = songs[0].label_offset
    mean = x["train"].mean(0)
    w, _ = ridge(products(x["train"] - mean), y["train"] - offset, 1e-10)
    predicted = products(x["validation"] - mean) @ w[:-1] + w[-1] + offset
    report = str(tmp_path / "report")
    model = retraining.publish_best_model(spark, sf001, model_id="none", output=str(tmp_path / "models"), comparison=report)
    errors = {r.model: (r.validation_rmse, r.published) for r in spark.read.parquet(report).collect()}
    assert errors["interaction"] == (pytest.approx(rmse(predicted - y["validation"]), rel=1e-6), True)
    asked = [(i, "yr-current", v.tolist()) for i, v in enumerate(x["validation"][:50])]
    scored = score_with_models(spark.createDataFrame(asked, "request_id long, model_id string, features array<double>"), model)
    got = {r.request_id: r.predicted_year for r in scored.collect()}
    np.testing.assert_allclose([got[i] for i in range(50)], predicted[:50], rtol=1e-7)


def test_drift_of_a_model_by_month(spark, sf001, points):
    weights = {r.term: r for r in tables.model_weights(spark, sf001).where("model_id = 'yr-ridge-v3'").collect()}
    errors = {}
    for p in newest(p for _, p in points).values():
        if usable(p):
            predicted = weights[-1].weight + weights[-1].label_offset + sum(weights[j].weight * p.features[j] for j in range(12))
            errors.setdefault(p.updated_at.astimezone(UTC).strftime("%Y-%m-01"), []).append(predicted - p.year)
    got = {str(r.month): tuple(r)[1:] for r in monitoring.model_drift_by_month(spark, sf001).collect()}
    assert got.keys() == errors.keys()
    for month, e in errors.items():
        assert got[month] == pytest.approx((len(e), rmse(e), np.mean(e)), rel=1e-8, abs=1e-8)
    assert {(r.rmse, r.bias) for r in monitoring.model_drift_by_month(spark, sf001, "no such model").collect()} == {(None, None)}


def test_drift_of_requested_features(spark, sf001, songs):
    asked = {}
    for r in {r.request_id: r for r in tables.score_requests(spark, sf001).collect()}.values():
        if r.features is not None and len(r.features) == 12 and all(x is not None and np.isfinite(x) for x in r.features):
            asked.setdefault(r.requested_at.astimezone(UTC).strftime("%Y-%m-01"), []).append(r.features)
    train = np.array([s.features for s in songs if s.split == "train"])
    got = {(str(r.month), r.pos): tuple(r)[2:] for r in monitoring.request_feature_drift(spark, sf001).collect()}
    assert len(got) == 12 * len(asked)
    for month, rows in asked.items():
        x = np.array(rows)
        for pos in range(12):
            at = np.concatenate([x[:, pos], train[:, pos]])
            share = [np.searchsorted(np.sort(v[:, pos]), at, side="right") / len(v) for v in (x, train)]
            assert got[month, pos] == pytest.approx((len(x), x[:, pos].mean() - train[:, pos].mean(), np.abs(share[0] - share[1]).max()), abs=1e-9)


def test_gaps_with_ties_and_without_overlap(spark):
    reference = spark.createDataFrame([(0, float(v)) for v in [1, 1, 1, 2]], "pos int, value double")
    samples = spark.createDataFrame([(0, 0, 1.0), (0, 0, 2.0), (1, 0, 9.0), (2, 0, -1.0), (0, 5, 1.0)], "group long, pos int, value double")
    assert {(r.group, r.pos): r.gap for r in distribution_gaps(samples, reference).collect()} == {(0, 0): 0.25, (1, 0): 1.0, (2, 0): 1.0}


def test_gaps_need_no_python_workers(spark):
    values = spark.range(100).select(F.lit(0).cast("long").alias("group"), F.lit(0).alias("pos"), F.col("id").cast("double").alias("value"))
    gaps = distribution_gaps(values.where("value >= 50"), values.select("pos", "value"))
    assert "Arrow" not in gaps._jdf.queryExecution().toString()
    assert [tuple(r) for r in gaps.collect()] == [(0, 0, 0.5)]


# ---------------------------------------------------------------- interaction grid


def errors_on(songs, split, weights):
    x, y = np.array([s.features for s in songs if s.split == split]), np.array([s.label for s in songs if s.split == split])
    return (products(x) if len(weights) > 13 else x) @ weights[:-1] + weights[-1] - y
