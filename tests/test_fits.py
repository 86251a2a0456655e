"""Fits from moments agree with a brute-force evaluation of the update rules
on the rows themselves, and the moment aggregates agree with each other."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from yearcast.operators.descent import ridge_descent
from yearcast.operators.moments import Moments, moment_sums
from yearcast.operators.wide import PlainInputs, ProductInputs, fit_wide
from yearcast.plans import fits
from yearcast.plans.common import curated_songs


def brute_descent(x, y, *, step, max_iter, reg, intercept, tol):
    """Update rule evaluated directly on the rows (mean gradient per step)."""
    z = np.hstack([x, np.ones((len(x), 1))]) if intercept else x
    w = np.zeros(z.shape[1])
    if intercept:
        w[-1] = 1.0
    curve = []
    it = 0
    for t in range(1, max_iter + 1):
        curve.append(np.sqrt(np.mean((z @ w - y) ** 2)))
        eta = step / np.sqrt(t)
        g = z.T @ (z @ w - y) / len(y)
        w_new = (1 - eta * reg) * w - eta * g
        it = t
        done = t >= 2 and tol > 0 and np.linalg.norm(w_new - w) < tol * max(np.linalg.norm(w_new), 1.0)
        w = w_new
        if done:
            break
    return w, it, curve


@pytest.fixture(scope="module")
def train_rows(spark, sf001):
    songs = curated_songs(spark, sf001).filter(F.col("split") == "train").orderBy("song_id").collect()
    x = np.array([r.features for r in songs])
    y = np.array([r.label for r in songs])
    return x, y


@pytest.fixture(scope="module")
def fit_data(spark, sf001):
    data = fits.FitData.from_folder(spark, sf001)
    yield data
    data.close()


def test_plain_descent_matches_rows(fit_data, train_rows):
    x, y = train_rows
    res, _ = fits.fit_plain(fit_data, max_iter=50)
    w, _, curve = brute_descent(x, y, step=1.0, max_iter=50, reg=0.0, intercept=False, tol=0.0)
    np.testing.assert_allclose(res.weights, w, rtol=1e-8, atol=1e-8)
    np.testing.assert_allclose(res.train_rmse, curve, rtol=1e-8)
    assert res.train_rmse[0] == pytest.approx(np.sqrt(np.mean(y**2)), rel=1e-12)


@pytest.mark.parametrize("reg", [0.1, 1e-10, 1.0])
def test_ridge_matches_rows(fit_data, train_rows, reg):
    x, y = train_rows
    res, model = fits.fit_ridge(fit_data, 500, 1.0, reg)
    w, it, _ = brute_descent(x, y, step=1.0, max_iter=500, reg=reg, intercept=True, tol=0.001)
    assert res.iterations == it
    np.testing.assert_allclose(res.weights, w, rtol=1e-7, atol=1e-7)
    assert model.intercept == pytest.approx(w[-1], rel=1e-7)


def test_interaction_fit_matches_rows(fit_data, train_rows):
    x, y = train_rows
    res, _ = fits.fit_ridge(fit_data, 150, 0.01, 0.01, features="interaction")
    xi = np.hstack([x, np.einsum("ni,nj->nij", x, x).reshape(len(x), -1)])
    w, it, _ = brute_descent(xi, y, step=0.01, max_iter=150, reg=0.01, intercept=True, tol=0.001)
    assert res.status == "ok"
    assert res.iterations == it
    np.testing.assert_allclose(res.weights, w, rtol=1e-7, atol=1e-7)


def test_degree_four_moments_agree_with_sql(spark, sf001):
    songs = curated_songs(spark, sf001)
    sql = {r["split"]: Moments.from_row(r, 12, 2) for r in moment_sums(songs, degree=2, by=["split"]).collect()}
    arrow = {r["split"]: Moments.from_row(r, 12, 4) for r in moment_sums(songs, degree=4, by=["split"]).collect()}
    assert set(sql) == set(arrow)
    for split in sql:
        for key, value in sql[split].values.items():
            assert arrow[split].values[key] == pytest.approx(value, rel=1e-10, abs=1e-9), key


def test_tree_reduction_matches_single_level(spark, sf001):
    songs = curated_songs(spark, sf001).repartition(12)
    one = moment_sums(songs, degree=2, by=["split"], fan_in=1).collect()
    tree = moment_sums(songs, degree=2, by=["split"], fan_in=3).collect()
    a = {r["split"]: r.asDict() for r in one}
    b = {r["split"]: r.asDict() for r in tree}
    for split in a:
        for key, value in a[split].items():
            if key != "split":
                assert b[split][key] == pytest.approx(value, rel=1e-12), key


def test_fitting_on_no_rows_raises():
    with pytest.raises(ValueError):
        Moments.empty(12, 2).system("base")


def test_divergence_is_reported_not_raised():
    g = np.array([[4.0, 0.0], [0.0, 1.0]])
    r = np.array([1.0, 1.0])
    res = ridge_descent(g, r, 1.0, max_iter=200, step=50.0, reg=0.0, tol=0.0)
    assert res.status in ("unstable", "diverged")


def test_descent_sample_fit_shape(spark, sf001):
    rows = fits.descent_sample_fit(spark, sf001).collect()
    assert [r.iteration for r in rows] == [1, 2, 3, 4, 5]
    assert all(len(r.weights) == 3 for r in rows)


def products(x, degree=2):
    """Features followed by all ordered products of up to ``degree`` factors."""
    parts = [x]
    for _ in range(1, degree):
        parts.append(np.einsum("ni,nj->nij", parts[-1], x).reshape(len(x), -1))
    return np.hstack(parts)


def validation_rows(spark, folder):
    songs = curated_songs(spark, folder).filter(F.col("split") == "validation").collect()
    return np.array([r.features for r in songs]), np.array([r.label for r in songs])


def soft_descent(x, y, step, max_iter, l1):
    z = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(z.shape[1])
    w[-1] = 1.0
    for t in range(1, max_iter + 1):
        eta = step / np.sqrt(t)
        new = w - eta * z.T @ (z @ w - y) / len(y)
        new = np.sign(new) * np.maximum(np.abs(new) - eta * l1, 0)
        done = t >= 2 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1.0)
        w = new
        if done:
            break
    return w, t


def test_interaction_fit_on_centred_features_matches_rows(spark, sf001, train_rows):
    x, y = train_rows
    vx, vy = validation_rows(spark, sf001)
    w, it, _ = brute_descent(products(x - x.mean(0)), y, step=1.0, max_iter=500, reg=1e-10, intercept=True, tol=0.001)
    row = fits.interaction_ridge_fit(spark, sf001).first()
    assert (row.status, row.iterations) == ("ok", it)
    np.testing.assert_allclose([*row.weights, row.intercept], w, rtol=1e-6, atol=1e-6)
    error = products(vx - x.mean(0)) @ w[:-1] + w[-1] - vy
    assert row.validation_rmse == pytest.approx(np.sqrt(np.mean(error**2)), rel=1e-7)


def test_columns_are_null_when_the_interaction_fit_breaks(spark, sf001):
    row = fits.interaction_ridge_fit(spark, sf001, step=1e6)
    assert row.first().status != "ok" and row.first()[:4] == (None,) * 4


def test_sparse_fit_matches_rows_and_drops_inputs(spark, sf001, train_rows):
    x, y = train_rows
    w, it = soft_descent(products(x - x.mean(0)), y, 1.0, 500, 0.1)
    row = fits.sparse_interaction_fit(spark, sf001).first()
    assert (row.status, row.iterations, row.n_used) == ("ok", it, np.count_nonzero(w[:-1]))
    assert 0 < row.n_used < 156
    np.testing.assert_allclose([*row.weights, row.intercept], w, rtol=1e-6, atol=1e-6)
    # Weights of x_i x_j and x_j x_i.
    pairs = np.array(row.weights[12:]).reshape(12, 12)
    np.testing.assert_array_equal(pairs, pairs.T)


def test_minibatches_of_all_rows_are_full_batches(spark, sf001, train_rows):
    x, y = train_rows
    w, _, _ = brute_descent(x, y, step=1.0, max_iter=60, reg=0.1, intercept=True, tol=0.0)
    row = fits.minibatch_sgd_fit(spark, sf001, max_iter=60, fraction=1.0).first()
    np.testing.assert_allclose([*row.weights, row.intercept], w, rtol=1e-7, atol=1e-7)
    row = fits.minibatch_sgd_fit(spark, sf001).first()
    assert row.status == "ok" and row.validation_rmse < np.std(y) * 1.2


def test_moments_grouped_by_a_column_named_like_the_merge_buckets(spark, sf001):
    songs = curated_songs(spark, sf001).withColumn("_bucket", F.col("song_id") % 3)
    for degree in (2, 4):
        rows = moment_sums(songs, degree=degree, by=["_bucket"]).collect()
        assert sorted(r["_bucket"] for r in rows) == [0, 1, 2]


def test_wide_fit_matches_rows(spark, sf001, train_rows):
    x, y = train_rows
    row = fits.wide_ridge_fit(spark, sf001, max_iter=40).first()
    w, it, _ = brute_descent(products(x - x.mean(0), 3), y, step=1.0, max_iter=40, reg=1e-10, intercept=True, tol=0.001)
    assert (row.width, len(row.weights), row.status, row.iterations) == (1884, 1884, "ok", it)
    np.testing.assert_allclose([*row.weights, row.intercept], w, rtol=1e-6, atol=1e-6)
    vx, vy = validation_rows(spark, sf001)
    error = products(vx - x.mean(0), 3) @ w[:-1] + w[-1] - vy
    assert row.validation_rmse == pytest.approx(np.sqrt(np.mean(error**2)), rel=1e-6)


@pytest.mark.parametrize("inputs", [ProductInputs(12, 2), PlainInputs(12)], ids=["products", "plain"])
def test_a_pass_per_iteration_gives_the_same_fit_as_moments(spark, sf001, inputs):
    data = fits.FitData.from_folder(spark, sf001)
    centred = data.centred()
    train = centred.songs.filter("split = 'train'")
    both = [fit_wide(train, inputs, matrix_columns=n, max_iter=8, reg=0.01) for n in (1000, 0)]
    fits._close(centred, data)
    np.testing.assert_allclose(both[0].weights, both[1].weights, rtol=1e-8, atol=1e-8)
    np.testing.assert_allclose(both[0].train_rmse, both[1].train_rmse, rtol=1e-8)


def test_inputs_of_several_blocks(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 600)) / 25
    y = x @ rng.normal(size=600) + 3
    rows = spark.createDataFrame([(v.tolist(), float(t)) for v, t in zip(x, y, strict=True)], "features array<double>, label double")
    res = fit_wide(rows.repartition(3), PlainInputs(600), max_iter=30, reg=0.01)
    w, it, _ = brute_descent(x, y, step=1.0, max_iter=30, reg=0.01, intercept=True, tol=0.001)
    assert res.iterations == it
    np.testing.assert_allclose(res.weights, w, rtol=1e-8, atol=1e-9)
