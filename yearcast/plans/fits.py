"""Model fitting jobs on the curated songs.

Each job makes two passes over the data at most: one aggregate of second
moments per split (``operators.moments``), from which the Spark driver runs
the update rule for as many candidates and iterations as needed, and one
aggregate that scores the fitted models against the rows.  The curated table
is persisted between the two passes.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.functions.splits import SPLIT_NAMES
from yearcast.functions.vectors import all_finite
from yearcast.operators.descent import DEFAULT_TOL, descend, first_weights, plain_descent, ridge_descent
from yearcast.operators.model import LinearModel
from yearcast.operators.moments import Moments, moment_sums
from yearcast.operators.scoring import error_sums, rmse_from
from yearcast.operators.wide import ProductInputs, fit_wide, wide_errors
from yearcast.plans.common import curated_songs, output_dir
from yearcast.sources import schemas, tables

N_FEATURES = 12
RIDGE = {"max_iter": 500, "step": 1.0, "reg": 0.1}


class FitData:
    """Curated songs prepared for fitting: persisted rows and per-split moments."""

    def __init__(self, songs: DataFrame, d: int = N_FEATURES):
        self.d = d
        self.means = [0.0] * d
        self.songs = songs.persist(StorageLevel.MEMORY_AND_DISK)
        self._moments: dict[int, dict[str, Moments]] = {}
        self.label_offset: float | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "FitData":
        return cls(curated_songs(spark, folder))

    def moments(self, degree: int = 2, split: str = "train") -> Moments:
        """Moments of one split; all splits are computed in the same pass.

        A pass of a higher degree also serves lower-degree requests.
        """
        have = [k for k in self._moments if k >= degree]
        if have:
            degree = min(have)
        if degree not in self._moments:
            rows = moment_sums(
                self.songs, d=self.d, degree=degree, by=["split"], carry_max=["label_offset"]
            ).collect()
            per = {r["split"]: Moments.from_row(r, self.d, degree) for r in rows}
            for r in rows:
                if r["label_offset"] is not None:
                    self.label_offset = float(r["label_offset"])
            self._moments[degree] = per
        return self._moments[degree].get(split) or Moments.empty(self.d, degree)

    def offset(self) -> float:
        if self.label_offset is None:
            self.moments(2)
        return 0.0 if self.label_offset is None else self.label_offset

    def errors(self, models: dict, splits=SPLIT_NAMES) -> dict[str, dict]:
        """``{split: {model_key: (n, rmse)}}`` for every model, in one pass."""
        rows = self.songs.filter(F.col("split").isin(list(splits)))
        sums = error_sums(rows, models, by=["split"])
        out = {s: {k: (0, None) for k in models} for s in splits}
        for (split,), per in sums.items():
            out[split] = {k: (n, rmse_from(n, sse)) for k, (n, sse) in per.items()}
        return out

    def centred(self) -> "FitData":
        """The same songs with the training mean of each feature subtracted; ``means`` has what was taken."""
        train = self.moments(2, "train")
        means = [train.mean(j) for j in range(self.d)]
        features = F.array(*[F.col("features")[j] - F.lit(means[j]) for j in range(self.d)])
        other = FitData(self.songs.withColumn("features", features), self.d)
        other.means = means
        return other

    def close(self) -> None:
        self.songs.unpersist()


# ---------------------------------------------------------------- plain descent


def fit_plain(data: FitData, max_iter: int = 50, step: float = 1.0, keep_history: bool = False):
    """Plain descent on the training moments; returns (result, model)."""
    g, r, yy, _ = data.moments(2, "train").system("base", intercept=False)
    res = plain_descent(g, r, yy, max_iter=max_iter, step=step, keep_history=keep_history)
    model = LinearModel(weights=[float(v) for v in res.weights], intercept=None, label_offset=data.offset())
    return res, model


def gradient_descent_fit(spark: SparkSession, folder: str, max_iter: int = 50, step: float = 1.0) -> DataFrame:
    """Linear model without intercept by plain batch gradient descent, scored on validation."""
    data = FitData.from_folder(spark, folder)
    try:
        res, model = fit_plain(data, max_iter, step)
        n_train = data.moments(2, "train").n
        (_, v_rmse) = data.errors({"gd": model}, splits=("validation",))["validation"]["gd"]
    finally:
        data.close()
    schema = "weights array<double>, iterations int, n_train bigint, validation_rmse double"
    return spark.createDataFrame([(model.weights, int(max_iter), n_train, v_rmse)], schema)


def gd_training_curve(spark: SparkSession, folder: str, max_iter: int = 50, step: float = 1.0) -> DataFrame:
    """Training RMSE before each update of plain gradient descent.

    The errors come from the same training moments as the fit, so the whole
    curve costs one pass over the data.
    """
    data = FitData.from_folder(spark, folder)
    try:
        res, _ = fit_plain(data, max_iter, step)
    finally:
        data.close()
    rows = [(t + 1, float(e)) for t, e in enumerate(res.train_rmse)]
    return spark.createDataFrame(rows, "iteration int, train_rmse double")


def descent_sample_fit(spark: SparkSession, folder: str, n: int = 10, k: int = 3, max_iter: int = 5) -> DataFrame:
    """Plain descent on the first ``n`` training songs and their first ``k`` features."""
    from yearcast.plans.features import first_rows

    sample = first_rows(spark, folder, n).select("label", F.slice("features", 1, k).alias("features"))
    row = moment_sums(sample, d=k, degree=2).collect()[0]
    m = Moments.from_row(row, k, 2)
    g, r, yy, _ = m.system("base", intercept=False)
    res = plain_descent(g, r, yy, max_iter=max_iter, keep_history=True)
    rows = [
        (t + 1, float(res.train_rmse[t]), [float(v) for v in res.history[t]]) for t in range(res.iterations)
    ]
    return spark.createDataFrame(rows, "iteration int, train_rmse double, weights array<double>")


# ---------------------------------------------------------------- ridge


def fit_ridge(data: FitData, max_iter=500, step=1.0, reg=0.1, tol=None, features="base"):
    """Ridge descent on the training moments; returns (result, model)."""
    degree = 4 if features == "interaction" else 2
    g, r, yy, _ = data.moments(degree, "train").system(features, intercept=True)
    res = ridge_descent(g, r, yy, max_iter=max_iter, step=step, reg=reg, tol=tol)
    model = LinearModel(
        weights=[float(v) for v in res.weights[:-1]],
        intercept=float(res.weights[-1]),
        kind="interaction" if features == "interaction" else "linear",
        label_offset=data.offset(),
    )
    return res, model


def ridge_fit(spark: SparkSession, folder: str, max_iter: int = 500, step: float = 1.0, reg: float = 0.1) -> DataFrame:
    """Ridge model with intercept, then its train and validation RMSE."""
    data = FitData.from_folder(spark, folder)
    try:
        res, model = fit_ridge(data, max_iter, step, reg)
        errs = data.errors({"ridge": model}, splits=("train", "validation"))
    finally:
        data.close()
    schema = "weights array<double>, intercept double, iterations int, train_rmse double, validation_rmse double"
    row = (model.weights, model.intercept, res.iterations, errs["train"]["ridge"][1], errs["validation"]["ridge"][1])
    return spark.createDataFrame([row], schema)


def _ridge_model(spark: SparkSession, folder: str) -> tuple[LinearModel, object]:
    data = FitData.from_folder(spark, folder)
    try:
        res, model = fit_ridge(data, **RIDGE)
    finally:
        data.close()
    return model, res


def ridge_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """The ridge model's coefficients: term -1 is the intercept, then positions 0-11."""
    model, _ = _ridge_model(spark, folder)
    return model.coefficients(spark)


def ridge_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every validation song scored with the ridge model, label beside prediction."""
    model, _ = _ridge_model(spark, folder)
    songs = curated_songs(spark, folder).filter(F.col("split") == "validation")
    pred = model.raw_prediction(F.col("features"))
    return songs.select("song_id", "label", pred.alias("prediction")).withColumn(
        "predicted_year", F.col("prediction") + F.lit(model.label_offset)
    )


def ridge_training_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Training RMSE before each update and the largest weight after it."""
    model, res = _ridge_model(spark, folder)
    rows = [(t + 1, float(res.train_rmse[t]), float(res.max_abs_weight[t])) for t in range(res.iterations)]
    return spark.createDataFrame(rows, "iteration int, train_rmse double, max_abs_weight double")


def write_model_coefficients(
    spark: SparkSession, folder: str, model_id: str = "yr-ridge-fit", output: str | None = None
) -> DataFrame:
    """Fit the ridge model and publish it in the model-weights layout.

    The model table is partitioned by ``model_id`` and written with dynamic
    partition overwrite, so only this model's earlier rows are replaced.
    """
    model, _ = _ridge_model(spark, folder)
    rows = spark.createDataFrame(model.table_rows(model_id), schemas.MODEL_WEIGHTS)
    return publish_model(rows, model_id, output_dir(spark, output, "model_weights"))


def publish_model(rows: DataFrame, model_id: str, target: str) -> DataFrame:
    """Write one model's rows to the model table ``target``, replacing earlier rows of that model only."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("model_id")
        .parquet(target)
    )
    written = rows.sparkSession.read.schema(rows.schema).parquet(target).filter(F.col("model_id") == F.lit(model_id))
    return written.select("model_id", "kind", F.col("term").cast("int"), "weight", "label_offset")


def predict_release_year(spark: SparkSession, folder: str) -> DataFrame:
    """Train the ridge model and predict a release year for every request."""
    model, _ = _ridge_model(spark, folder)
    reqs = tables.score_requests(spark, folder).dropDuplicates(["request_id"])
    pred = F.when(all_finite(F.col("features"), N_FEATURES), model.raw_prediction(F.col("features")))
    return reqs.select("request_id", (pred + F.lit(model.label_offset)).alias("predicted_year"))


# ---------------------------------------------------------------- interactions


def fit_centred_interactions(data: FitData, max_iter: int = 500, step: float = 1.0, reg: float = 1e-10, l1: float = 0.0):
    """Descent on centred features and their products; returns (result, model, validation RMSE).

    Uncentred, the products' second moments are so large that a step of 1.0
    throws the weights beyond all precision.  The fit needs moments of degree
    four of the centred features, not the 156-wide rows; validation is scored
    only when the fit kept its precision.
    """
    g, r, yy, _ = data.moments(4, "train").system("interaction", intercept=True)
    res = descend(g, r, yy, max_iter=max_iter, step=step, reg=reg, l1=l1, tol=DEFAULT_TOL, w0=first_weights(len(r)))
    model = LinearModel([float(v) for v in res.weights[:-1]], float(res.weights[-1]), "interaction", data.offset())
    if res.status != "ok":
        return res, model, None
    return res, model, data.errors({"m": model}, splits=("validation",))["validation"]["m"][1]


def interaction_ridge_fit(
    spark: SparkSession, folder: str, max_iter: int = 500, step: float = 1.0, reg: float = 1e-10
) -> DataFrame:
    """Ridge model on the centred features and their 144 ordered products, scored on validation."""
    data = FitData.from_folder(spark, folder)
    centred = None
    try:
        centred = data.centred()
        res, model, v_rmse = fit_centred_interactions(centred, max_iter, step, reg)
    finally:
        _close(centred, data)
    row = (model.weights, model.intercept, res.iterations, v_rmse) if res.status == "ok" else (None,) * 4
    schema = "weights array<double>, intercept double, iterations int, validation_rmse double, status string"
    return spark.createDataFrame([(*row, res.status)], schema)


def sparse_interaction_fit(
    spark: SparkSession, folder: str, max_iter: int = 500, step: float = 1.0, reg: float = 0.1
) -> DataFrame:
    """The interaction model with an L1 penalty, which drops inputs that matter little (weight 0)."""
    data = FitData.from_folder(spark, folder)
    centred = None
    try:
        centred = data.centred()
        res, model, v_rmse = fit_centred_interactions(centred, max_iter, step, 0.0, l1=reg)
    finally:
        _close(centred, data)
    used = sum(w != 0.0 for w in model.weights)
    row = (model.weights, model.intercept, used, res.iterations, v_rmse) if res.status == "ok" else (None,) * 5
    schema = "weights array<double>, intercept double, n_used int, iterations int, validation_rmse double, status string"
    return spark.createDataFrame([(*row, res.status)], schema)


def _close(*prepared: FitData | None) -> None:
    for data in prepared:
        if data is not None:
            data.close()


def wide_ridge_fit(
    spark: SparkSession, folder: str, degree: int = 3, max_iter: int = 500, step: float = 1.0, reg: float = 1e-10
) -> DataFrame:
    """Ridge model on centred features and all their ordered products of up to ``degree`` factors (1,884 inputs for 3)."""
    inputs = ProductInputs(N_FEATURES, degree)
    data = FitData.from_folder(spark, folder)
    centred = None
    try:
        centred = data.centred()
        if not data.moments(2, "train").n:
            raise ValueError("cannot fit on no rows")
        train = centred.songs.filter(F.col("split") == "train")
        res = fit_wide(train, inputs, step=step, max_iter=max_iter, reg=reg)
        errors = wide_errors(centred.songs, inputs, res.weights, "split") if res.status == "ok" else {}
    finally:
        _close(centred, data)
    row = (None,) * 5
    if res.status == "ok":
        weights = [float(v) for v in res.weights]
        row = (weights[:-1], weights[-1], res.iterations, errors.get("train"), errors.get("validation"))
    schema = (
        "width int, weights array<double>, intercept double, iterations int, train_rmse double, "
        "validation_rmse double, status string"
    )
    return spark.createDataFrame([(inputs.width, *row, res.status)], schema)


def minibatch_sgd_fit(
    spark: SparkSession,
    folder: str,
    max_iter: int = 200,
    step: float = 1.0,
    reg: float = 0.1,
    fraction: float = 0.1,
    buckets: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Ridge model by mini-batch stochastic gradient descent.

    Training rows are hashed into ``buckets`` by song key; iteration ``t``
    uses a seeded random choice of ``fraction * buckets`` buckets as its
    mini-batch.  Moments are computed once per bucket in a single pass, so each
    iteration's gradient is exact for its mini-batch without another scan.
    """
    songs = curated_songs(spark, folder)
    data = FitData(songs)
    try:
        train = data.songs.filter(F.col("split") == "train").withColumn(
            "_bucket", F.pmod(F.xxhash64(F.lit(seed), F.col("song_id")), F.lit(buckets)).cast("int")
        )
        rows = moment_sums(train, degree=2, by=["_bucket"]).collect()
        per_bucket = {r["_bucket"]: Moments.from_row(r, N_FEATURES, 2) for r in rows}
        rng = np.random.default_rng(seed)
        k = max(1, int(round(fraction * buckets)))
        w = np.zeros(N_FEATURES + 1)
        w[-1] = 1.0
        iterations = 0
        for t in range(1, max_iter + 1):
            chosen = rng.choice(buckets, size=k, replace=False)
            batch = _sum_moments([per_bucket[b] for b in chosen if b in per_bucket])
            if batch is None or batch.n == 0:
                continue
            g, r, yy, _ = batch.system("base", intercept=True)
            eta = step / np.sqrt(t)
            w = (1.0 - eta * reg) * w - eta * (g @ w - r)
            iterations = t
        status = "ok" if np.all(np.isfinite(w)) and np.max(np.abs(w)) <= 1e12 else "unstable"
        model = LinearModel(weights=[float(v) for v in w[:-1]], intercept=float(w[-1]), label_offset=data.offset())
        errs = data.errors({"sgd": model}, splits=("train", "validation")) if status == "ok" else None
    finally:
        data.close()
    schema = (
        "weights array<double>, intercept double, iterations int, fraction double, "
        "train_rmse double, validation_rmse double, status string"
    )
    row = (
        model.weights,
        model.intercept,
        iterations,
        float(fraction),
        errs["train"]["sgd"][1] if errs else None,
        errs["validation"]["sgd"][1] if errs else None,
        status,
    )
    return spark.createDataFrame([row], schema)


def _sum_moments(parts: list[Moments]) -> Moments | None:
    return sum(parts[1:], parts[0]) if parts else None
