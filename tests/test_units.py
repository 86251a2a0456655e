"""The reference's self-contained expectations, checked through the
DataFrame operators: squared error, RMSE, gradient, scoring, interactions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from yearcast.functions.vectors import dot, dot_columns, two_way_interactions
from yearcast.operators.model import LinearModel
from yearcast.operators.scoring import error_sums, error_sums_arrow, rmse_from


def test_squared_error(spark):
    df = spark.createDataFrame([(3.0, 1.0)], "label double, prediction double")
    (v,) = df.select(F.pow(F.col("label") - F.col("prediction"), 2)).first()
    assert v == 4.0


def test_rmse_of_pairs(spark):
    df = spark.createDataFrame([(3.0, [1.0]), (1.0, [2.0]), (2.0, [2.0])], "label double, features array<double>")
    model = LinearModel(weights=[1.0], intercept=None)
    sums = error_sums(df, {"m": model})
    n, sse = sums[()]["m"]
    assert n == 3
    assert math.isclose(rmse_from(n, sse), 1.29099444874, rel_tol=1e-10)


@pytest.mark.parametrize(
    "w, y, x, expected",
    [
        ([1.0, 1.0, 1.0], 2.0, [3.0, 1.0, 4.0], [18.0, 6.0, 24.0]),
        ([0.24, 1.2, -1.4], 3.0, [-1.4, 4.2, 2.1], [1.7304, -5.1912, -2.5956]),
    ],
)
def test_gradient_summand(spark, w, y, x, expected):
    df = spark.createDataFrame([(y, x)], "label double, features array<double>")
    r = dot(F.col("features"), w) - F.col("label")
    got = df.select(*[(r * F.col("features")[j]).alias(f"g{j}") for j in range(3)]).first()
    assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(got, expected))


def test_scoring_keeps_label(spark):
    df = spark.createDataFrame([(2.0, [1.0, 0.5]), (1.5, [0.5, 0.5])], "label double, features array<double>")
    model = LinearModel(weights=[1.0, 1.5], intercept=None)
    rows = df.select("label", model.predict(F.col("features")).alias("p")).collect()
    assert [(r.label, r.p) for r in rows] == [(2.0, 1.75), (1.5, 1.25)]
    via_column = df.select(dot_columns(F.col("features"), F.array(F.lit(1.0), F.lit(1.5)))).collect()
    assert [r[0] for r in via_column] == [1.75, 1.25]


@pytest.mark.parametrize(
    "x, expected",
    [
        ([2.0, 3.0], [2.0, 3.0, 4.0, 6.0, 6.0, 9.0]),
        ([1.0, 2.0, 3.0], [1.0, 2.0, 3.0, 1.0, 2.0, 3.0, 2.0, 4.0, 6.0, 3.0, 6.0, 9.0]),
        ([3.0], [3.0, 9.0]),
    ],
)
def test_two_way_interactions_in_order(spark, x, expected):
    df = spark.createDataFrame([(1.0, x)], "label double, features array<double>")
    row = df.select("label", two_way_interactions(F.col("features")).alias("f")).first()
    assert row.f == expected
    assert row.label == 1.0
    assert len(row.f) == len(x) + len(x) ** 2


def test_model_width_and_finiteness(spark):
    # Made-up rows: a short vector, a NaN element and a null element.
    df = spark.createDataFrame(
        [([1.0, 2.0],), ([1.0],), ([1.0, float("nan")],), ([1.0, None],), (None,)], "features array<double>"
    )
    model = LinearModel(weights=[1.0, 1.0], intercept=0.5)
    got = [r[0] for r in df.select(model.predict(F.col("features"))).collect()]
    assert got == [3.5, None, None, None, None]


def test_interaction_model_matches_expanded_dot(spark):
    x = [0.2, 0.7, 0.4]
    weights = [float(i + 1) / 10 for i in range(3 + 9)]
    model = LinearModel(weights=weights, intercept=1.5, kind="interaction")
    df = spark.createDataFrame([(x,)], "features array<double>")
    got = df.select(model.predict(F.col("features"))).first()[0]
    v = x + [a * b for a in x for b in x]
    assert math.isclose(got, 1.5 + sum(w * t for w, t in zip(weights, v)), rel_tol=1e-12)


def test_arrow_and_sql_scoring_agree(spark):
    rows = [(float(i % 7), [((i * 13 + j * 5) % 11) / 10 for j in range(4)], "a" if i % 3 else "b") for i in range(200)]
    df = spark.createDataFrame(rows, "label double, features array<double>, split string")
    models = {
        "lin": LinearModel(weights=[1.0, -2.0, 0.5, 3.0], intercept=0.25),
        "int": LinearModel(weights=[0.1 * k for k in range(4 + 16)], intercept=-1.0, kind="interaction"),
    }
    a = error_sums(df, {"lin": models["lin"]}, by=["split"])
    b = error_sums_arrow(df, models, by=["split"])
    for key in a:
        assert a[key]["lin"][0] == b[key]["lin"][0]
        assert math.isclose(a[key]["lin"][1], b[key]["lin"][1], rel_tol=1e-10)
    c = error_sums(df, {"int": models["int"]}, by=["split"])
    for key in c:
        assert math.isclose(c[key]["int"][1], b[key]["int"][1], rel_tol=1e-10)


def test_arrow_scoring_two_level_merge(spark):
    rows = [(float(i % 5), [((i * 7 + j) % 9) / 10 for j in range(3)], "a" if i % 2 else "b") for i in range(500)]
    df = spark.createDataFrame(rows, "label double, features array<double>, split string")
    models = {k: LinearModel(weights=[0.1 * k, 0.2, -0.3], intercept=float(k)) for k in range(70)}
    flat = error_sums_arrow(df.coalesce(1), models, by=["split"])
    tree = error_sums_arrow(df.repartition(100), models, by=["split"])
    for key in flat:
        for k in models:
            assert flat[key][k][0] == tree[key][k][0]
            assert math.isclose(flat[key][k][1], tree[key][k][1], rel_tol=1e-10)
