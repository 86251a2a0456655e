"""Scoring rows with models and measuring error.

``score_with_models`` joins each request to the stored model it names.  The
model table is tiny next to the requests, and one model is named by most of
them, so a shuffle join on ``model_id`` would put that model's requests in a
single task.  The model side is therefore broadcast after checking its size;
beyond the limit the join falls back to a shuffle join and relies on adaptive
execution to split the hot key's partition.

``error_sums`` scores any number of driver-held models against the same rows
in one aggregate, grouped by an optional key, so a whole parameter grid is
validated in a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.functions.vectors import all_finite
from yearcast.operators.model import LinearModel, joined_prediction, model_table
from yearcast.operators.moments import _tree_buckets, batch_groups, unused_name

# Largest number of weights, over all models, broadcast to every task: 8 bytes each.
BROADCAST_WEIGHT_LIMIT = 4_000_000


def score_with_models(
    requests: DataFrame,
    model_weights: DataFrame,
    key: str = "request_id",
    broadcast_limit: int = BROADCAST_WEIGHT_LIMIT,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Score each distinct request with the model it names.

    Output: request columns key, song_id (when present), model_id and those
    named by ``carry``, plus prediction, predicted_year and status ('unknown_model', 'bad_features' or
    'ok').  Rows repeating ``key`` are retries and count once.
    """
    reqs = requests.dropDuplicates([key])
    models = model_table(model_weights).withColumn("_known", F.lit(True))
    models = models.select(
        F.col("model_id").alias("_model_id"), "kind", "label_offset", "intercept", "weights", "n_weights", "_known"
    )
    # Every row of the table holds a weight; no model is larger than its rows.
    if model_weights.count() <= broadcast_limit:
        models = F.broadcast(models)
    joined = reqs.join(models, reqs["model_id"] == models["_model_id"], "left")
    pred = joined_prediction(F.col("features"), F.col("kind"), F.col("weights"), F.col("intercept"), F.col("n_weights"))
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown_model"))
        .when(F.col("_prediction").isNull(), F.lit("bad_features"))
        .otherwise(F.lit("ok"))
    )
    keep = [c for c in (key, "song_id", "model_id", *carry) if c in requests.columns]
    scored = joined.withColumn("_prediction", pred).withColumn("status", status)
    ok = F.col("status") == F.lit("ok")
    return scored.select(
        *keep,
        F.when(ok, F.col("_prediction")).alias("prediction"),
        F.when(ok, F.col("_prediction") + F.col("label_offset")).alias("predicted_year"),
        "status",
    )


# Beyond this many prediction terms in total, models are scored with NumPy.
SQL_TERM_LIMIT = 200


def error_sums(
    df: DataFrame,
    models: Mapping[object, LinearModel],
    label: str = "label",
    features: str = "features",
    by: list[str] | None = None,
) -> dict[tuple, dict[object, tuple[int, float]]]:
    """Sum of squared errors of every model over the rows, per group.

    Returns ``{group: {model_key: (n, sse)}}``, from one pass over ``df`` for
    each feature width among the models.  A model's ``n`` counts the rows that
    it can score: those with a label and as many finite features as it takes.
    A few narrow models become ``sum`` expressions of one aggregate, compiled
    to JVM code; larger sets (a whole grid, interaction models) are scored by
    ``error_sums_arrow`` with one matrix product per Arrow batch.
    """
    same_width: dict[int, dict[object, LinearModel]] = {}
    for key, model in models.items():
        if model.input_width is not None:
            same_width.setdefault(model.input_width, {})[key] = model
    found: dict[tuple, dict[object, tuple[int, float]]] = {} if by else {(): {}}
    for width, alike in same_width.items():
        usable = df.where(F.col(label).isNotNull() & all_finite(F.col(features), width))
        few = sum(len(m.weights) + 1 for m in alike.values()) <= SQL_TERM_LIMIT
        sums = (_error_sums_sql if few else error_sums_arrow)(usable, alike, label, features, by)
        for group, errors in sums.items():
            found.setdefault(group, {}).update(errors)
    return {group: {k: errors.get(k, (0, None)) for k in models} for group, errors in found.items()}


def _error_sums_sql(
    df: DataFrame, models: Mapping[object, LinearModel], label: str, features: str, by: list[str] | None
) -> dict[tuple, dict[object, tuple[int, float]]]:
    """``error_sums`` as ``sum`` expressions of one aggregate."""
    by = list(by or [])
    keys = list(models)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, k in enumerate(keys):
        pred = models[k].raw_prediction(F.col(features))
        aggs.append(F.sum(F.pow(F.col(label) - pred, 2)).alias(f"_sse{i}"))
    rows = df.groupBy(*by).agg(*aggs).collect()
    out: dict[tuple, dict[object, tuple[int, float]]] = {}
    for row in rows:
        group = tuple(row[c] for c in by)
        n = int(row["_n"])
        out[group] = {k: (n, row[f"_sse{i}"]) for i, k in enumerate(keys)}
    return out


def rmse_from(n: int, sse: float | None) -> float | None:
    """Square root of the mean squared error; null for no rows."""
    if not n or sse is None:
        return None
    return float((sse / n) ** 0.5)


def _score_partitions(by: list[str], label: str, features: str, d: int, blocks: list[tuple]):
    """Per-partition scorer for ``mapInArrow``.

    ``blocks`` holds (kind, W, b): a weight matrix with one column per model
    and the intercepts, for the linear and the interaction models.
    """

    def run(batches):
        import numpy as np
        import pyarrow as pa

        acc: dict = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            y_all = batch.column(label).to_numpy(zero_copy_only=False).astype(float)
            x_all = batch.column(features).flatten().to_numpy(zero_copy_only=False).astype(float)
            x_all = x_all.reshape(batch.num_rows, d)
            for key, idx in batch_groups(batch, by):
                x = x_all[idx]
                y = y_all[idx]
                parts = []
                for kind, w, b in blocks:
                    v = x
                    if kind == "interaction":
                        v = np.concatenate([x, (x[:, :, None] * x[:, None, :]).reshape(len(y), d * d)], axis=1)
                    err = y[:, None] - (v @ w + b[None, :])
                    parts.append(np.einsum("ij,ij->j", err, err))
                sse = np.concatenate(parts) if parts else np.zeros(0)
                vec = np.concatenate([[float(len(y))], sse])
                acc[key] = acc[key] + vec if key in acc else vec
        for key, vec in acc.items():
            cols = {c: pa.array([v], batch.schema.field(c).type) for c, v in zip(by, key)}
            cols["_sums"] = [vec.tolist()]
            yield pa.RecordBatch.from_pydict(cols)

    return run


def error_sums_arrow(
    df: DataFrame,
    models: Mapping[object, LinearModel],
    label: str = "label",
    features: str = "features",
    by: list[str] | None = None,
) -> dict[tuple, dict[object, tuple[int, float]]]:
    """``error_sums`` computed with NumPy on Arrow batches.

    The models' weights (a matrix of at most candidates x (d + d^2) values,
    known on the Spark driver) travel with the task closure.  Each task emits
    one vector of squared-error sums per group; the vectors are merged with
    Spark ML's ``Summarizer.sum``.  Rows must hold ``d`` non-null features.
    """
    import numpy as np
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    by = list(by or [])
    keys = list(models)
    widths = {m.input_width for m in models.values()}
    if len(widths) != 1 or None in widths:
        raise ValueError("models scored together must take the same feature width")
    d = widths.pop()
    order = []
    blocks = []
    for kind in ("linear", "interaction"):
        chosen = [k for k in keys if models[k].kind == kind]
        if not chosen:
            continue
        w = np.array([models[k].weights for k in chosen], dtype=float).T
        b = np.array([models[k].intercept or 0.0 for k in chosen], dtype=float)
        blocks.append((kind, w, b))
        order += chosen
    src = df.select(*by, F.col(label).cast("double").alias(label), F.col(features))
    fields = [src.schema[c].dataType.simpleString() for c in by]
    schema = ", ".join([f"{c} {t}" for c, t in zip(by, fields)] + ["_sums array<double>"])
    parts = src.mapInArrow(_score_partitions(by, label, features, d, blocks), schema)
    vec = array_to_vector(F.col("_sums"))
    buckets = _tree_buckets(df, None)
    if buckets > 1:
        # First merge per (group, partition bucket), so the final merge reads
        # at most ``buckets`` vectors per group.
        bucket = (F.spark_partition_id() % F.lit(buckets)).alias(unused_name(by))
        parts = parts.groupBy(*by, bucket).agg(Summarizer.sum(vec).alias("_v"))
        vec = F.col("_v")
    merged = parts.groupBy(*by).agg(Summarizer.sum(vec).alias("_v"))
    rows = merged.select(*by, vector_to_array("_v").alias("_sums")).collect()
    out: dict[tuple, dict[object, tuple[int, float]]] = {}
    for row in rows:
        vec = row["_sums"]
        n = int(round(vec[0]))
        out[tuple(row[c] for c in by)] = {k: (n, vec[1 + i]) for i, k in enumerate(order)}
    return out
