"""Linear models: prediction expressions, coefficient tables, stored models.

A model is ``intercept + sum_t weight_t * v[t]`` where ``v`` is the feature
vector (kind ``linear``) or the features followed by all d^2 ordered pairwise
products, ``i`` outer and ``j`` inner (kind ``interaction``).  A prediction is
defined only when ``v`` has exactly as many elements as the model has weights,
all non-null and finite.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yearcast.functions.vectors import all_finite, dot_columns, two_way_interactions

KINDS = ("linear", "interaction")


def base_width(kind: str, n_weights: int) -> int | None:
    """Width of the raw feature vector that a model of ``n_weights`` expects."""
    if kind == "linear":
        return n_weights
    # d + d^2 = n  =>  d = (-1 + sqrt(1 + 4n)) / 2
    d = int(round((-1 + math.sqrt(1 + 4 * n_weights)) / 2))
    return d if d + d * d == n_weights else None


@dataclass
class LinearModel:
    """A fitted or stored linear model held on the Spark driver."""

    weights: list[float]
    intercept: float | None = None
    kind: str = "linear"
    label_offset: float = 0.0

    @property
    def input_width(self) -> int | None:
        return base_width(self.kind, len(self.weights))

    def raw_prediction(self, features: Column) -> Column:
        """Unrolled ``intercept + w . v`` on ``features[i]``; no validity check."""
        d = self.input_width
        if d is None:
            return F.lit(None).cast("double")
        x = [features[j] for j in range(d)]
        expr: Column = F.lit(float(self.intercept or 0.0))
        for j in range(d):
            expr = expr + x[j] * F.lit(float(self.weights[j]))
        if self.kind == "interaction":
            # w_ab and w_ba multiply the same product, so each pair is added once.
            for a in range(d):
                for b in range(a, d):
                    c = self.weights[d + a * d + b]
                    if a != b:
                        c += self.weights[d + b * d + a]
                    expr = expr + (x[a] * x[b]) * F.lit(float(c))
        return expr

    def predict(self, features: Column) -> Column:
        """Prediction, null unless ``features`` has the model's width and is finite."""
        d = self.input_width
        if d is None:
            return F.lit(None).cast("double")
        return F.when(all_finite(features, d), self.raw_prediction(features))

    def uncentred(self, means: Sequence[float]) -> "LinearModel":
        """The same model for features from which ``means`` have not been subtracted."""
        d, m = len(means), np.array(means)
        own = np.array(self.weights[:d])
        constant = float(self.intercept or 0.0) - own @ m
        weights = own
        if self.kind == "interaction":
            pairs = np.array(self.weights[d:]).reshape(d, d)
            constant += m @ pairs @ m
            weights = np.concatenate([own - pairs @ m - m @ pairs, self.weights[d:]])
        return replace(self, weights=weights.tolist(), intercept=float(constant))

    def for_years(self) -> "LinearModel":
        """A model that predicts the year itself, not the label."""
        return replace(self, intercept=float(self.intercept or 0.0) + self.label_offset, label_offset=0.0)

    def coefficient_rows(self) -> list[tuple[int, float]]:
        rows = []
        if self.intercept is not None:
            rows.append((-1, float(self.intercept)))
        rows += [(t, float(w)) for t, w in enumerate(self.weights)]
        return rows

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Coefficient table: ``term`` (-1 for the intercept) and ``weight``."""
        schema = T.StructType([T.StructField("term", T.IntegerType()), T.StructField("weight", T.DoubleType())])
        return spark.createDataFrame(self.coefficient_rows(), schema)

    def table_rows(self, model_id: str) -> list[tuple]:
        """Rows in the model-weights layout: model_id, kind, term, weight, label_offset."""
        return [(model_id, self.kind, t, w, float(self.label_offset)) for t, w in self.coefficient_rows()]


def distinct_model_rows(model_weights: DataFrame) -> DataFrame:
    """Model rows with repeated (model_id, term) rows counted once."""
    return model_weights.dropDuplicates(["model_id", "term"])


def load_model(model_weights: DataFrame, model_id: str) -> LinearModel:
    """Bring one stored model to the Spark driver.

    The filter on ``model_id`` reaches the Parquet scan; a model has at most
    d + d^2 + 1 rows, so the transfer is bounded by the model's width.
    """
    rows = distinct_model_rows(model_weights.filter(F.col("model_id") == F.lit(model_id))).collect()
    if not rows:
        raise KeyError(f"no model named {model_id!r}")
    kind = rows[0]["kind"]
    offset = float(rows[0]["label_offset"])
    intercept = None
    by_term = {}
    for r in rows:
        if r["term"] == -1:
            intercept = float(r["weight"])
        else:
            by_term[int(r["term"])] = float(r["weight"])
    weights = [by_term.get(t, 0.0) for t in range(max(by_term) + 1)] if by_term else []
    return LinearModel(weights=weights, intercept=intercept, kind=kind, label_offset=offset)


def model_table(model_weights: DataFrame) -> DataFrame:
    """One row per stored model: model_id, kind, label_offset, intercept, weights, n_weights.

    ``weights`` is ordered by term; the intercept is 0 when the model has none.
    """
    rows = distinct_model_rows(model_weights)
    grouped = rows.groupBy("model_id").agg(
        F.first("kind").alias("kind"),
        F.max("label_offset").alias("label_offset"),
        F.coalesce(F.sum(F.when(F.col("term") == -1, F.col("weight"))), F.lit(0.0)).alias("intercept"),
        F.sort_array(
            F.collect_list(F.when(F.col("term") >= 0, F.struct(F.col("term"), F.col("weight"))))
        ).alias("_terms"),
    )
    return grouped.select(
        "model_id",
        "kind",
        "label_offset",
        "intercept",
        F.transform("_terms", lambda s: s["weight"]).alias("weights"),
        F.size("_terms").alias("n_weights"),
    )


def model_input(features: Column, kind: Column) -> Column:
    """The vector a stored model multiplies: features, or features and products."""
    return F.when(kind == F.lit("interaction"), two_way_interactions(features)).otherwise(features)


def joined_prediction(features: Column, kind: Column, weights: Column, intercept: Column, n_weights: Column) -> Column:
    """Prediction for rows joined with their model's row (null when undefined)."""
    v = model_input(features, kind)
    ok = all_finite(v, n_weights)
    return F.when(ok, intercept + dot_columns(v, weights))
