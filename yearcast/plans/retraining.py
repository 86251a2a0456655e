"""Choosing, replaying, continuing and publishing the ridge model.

All jobs here work on second moments.  Moments of disjoint groups of songs add
up, and those of replaced versions can be taken out again, so folds and months
need one pass over the data, not one per fit.
"""

from __future__ import annotations

import itertools
import os
from datetime import date

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearcast.functions.timeparts import utc_month
from yearcast.operators.curate import N_FEATURES, point_reason, song_split
from yearcast.operators.descent import ridge_descent
from yearcast.operators.merge import path_exists
from yearcast.operators.model import LinearModel, distinct_model_rows, load_model
from yearcast.operators.moments import Moments, moment_sums
from yearcast.operators.scoring import error_sums, rmse_from
from yearcast.operators.search import Candidate, fit_candidate
from yearcast.plans.common import curated_songs, output_dir
from yearcast.plans.fits import RIDGE, FitData, fit_centred_interactions, fit_ridge, publish_model
from yearcast.plans.searches import REG_CANDIDATES
from yearcast.plans.stored_models import MONITORED_MODEL
from yearcast.sources import schemas, tables
from yearcast.streaming.moments import apply_batch, current_moments, current_points

PUBLISHED_MODEL = "yr-current"


def ridge_cross_validation(spark: SparkSession, folder: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Each ridge penalty's error over ``folds`` folds of the train and validation songs.

    One pass gives the moments of every fold.  A fit's training songs are all
    folds but one, whose moments are added up, and one more pass scores every
    fit on the fold that it left out.
    """
    hashed = F.conv(F.substring(F.md5(F.concat(F.lit(f"fold:{seed}:"), F.col("song_id").cast("string"))), 1, 8), 16, 10)
    songs = curated_songs(spark, folder).filter("split <> 'test'").withColumn("fold", (hashed.cast("long") % folds).cast("int"))
    songs = songs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        of = {r["fold"]: Moments.from_row(r, N_FEATURES, 2) for r in moment_sums(songs, by=["fold"]).collect()}
        fitted = {}
        for fold, (i, reg) in itertools.product(sorted(of), enumerate(REG_CANDIDATES)):
            others = sum((m for k, m in sorted(of.items()) if k != fold), Moments.empty(N_FEATURES, 2))
            if others.n:
                fitted[i, fold] = fit_candidate(others, Candidate(i, RIDGE["step"], RIDGE["max_iter"], reg))
        usable = {key: scored.model for key, scored in fitted.items() if scored.status == "ok"}
        errors = error_sums(songs, usable, by=["fold"]) if usable else {}
    finally:
        songs.unpersist()
    rows = []
    for i, reg in enumerate(REG_CANDIDATES):
        own = [rmse_from(*errors[fold,][i, fold]) for fold in sorted(of) if (i, fold) in usable]
        whole = bool(of) and len(own) == len(of)
        rows.append((i, reg, *((float(np.mean(own)), min(own), max(own)) if whole else (None,) * 3)))
    best = min((r for r in rows if r[2] is not None), key=lambda r: (r[2], r[0]), default=None)
    schema = "candidate int, reg_param double, mean_rmse double, min_rmse double, max_rmse double, is_best boolean"
    return spark.createDataFrame([(*r, r is best) for r in rows], schema)


# ---------------------------------------------------------------- month by month


def versions_by_month(points: DataFrame) -> DataFrame:
    """Each song's latest version at the end of every month in which rows of it were loaded.

    Columns: song_id, month, now, before (the version until then, null for a
    new song); both are structs of updated_at, year and features.
    """
    version = F.struct("updated_at", "year", "features")
    monthly = points.groupBy("song_id", utc_month(F.col("loaded_at")).alias("month")).agg(F.max_by(version, "updated_at").alias("loaded"))
    by_month = Window.partitionBy("song_id").orderBy("month")
    # The newest version wins even if an older one arrives after it.
    latest = F.max("loaded").over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    return monthly.withColumn("now", latest).select("song_id", "month", "now", F.lag("now").over(by_month).alias("before"))


def _usable(rows: DataFrame) -> DataFrame:
    return rows.where(point_reason(F.col("year"), F.col("features")).isNull())


def _first_years(changes: DataFrame, months: list[date]) -> dict[date, float]:
    """The smallest year among the songs known before each month, from (month, sign, year) of added and replaced versions."""
    by_year = Window.partitionBy("year").orderBy("month")
    spans = (
        changes.groupBy("year", "month")
        .agg(F.sum("sign").alias("change"))
        .select("year", "month", F.sum("change").over(by_year).alias("n"), F.lead("month").over(by_year).alias("next"))
        .where("n > 0")
    )
    covered = F.filter(F.array(*map(F.lit, months)), lambda m: (m > F.col("month")) & (F.col("next").isNull() | (m <= F.col("next"))))
    return dict(spans.select("year", F.explode(covered).alias("at")).groupBy("at").agg(F.min("year")).collect())


def monthly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """For each month, the error on its new songs of the ridge model fitted on all songs known before it.

    Every month adds the moments of its versions and takes out those of the
    versions they replace; the sums are carried from month to month.
    """
    versions = versions_by_month(tables.song_points(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changed = versions.where("before is null or now.updated_at > before.updated_at")
        added = changed.select("month", F.lit(1).alias("sign"), "now.year", "now.features")
        replaced = changed.where("before is not null").select("month", F.lit(-1).alias("sign"), "before.year", "before.features")
        changes = _usable(added.unionByName(replaced))
        sums = {(r["month"], r["sign"]): Moments.from_row(r, N_FEATURES, 2) for r in moment_sums(changes, label="year", by=["month", "sign"]).collect()}
        months = sorted({month for month, _ in sums})
        offsets = _first_years(changes, months) if months else {}
        known, trained, models = Moments.empty(N_FEATURES, 2), {}, {}
        for month in months:
            if known.n:
                offset = offsets[month]
                g, r, yy, n = known.shifted(offset).system("base", intercept=True)
                res = ridge_descent(g, r, yy, **RIDGE)
                trained[month] = n
                models[month, "baseline"] = LinearModel([0.0] * N_FEATURES, known.values["y"] / n)
                if res.status == "ok":
                    models[month, "ridge"] = LinearModel(res.weights[:-1].tolist(), float(res.weights[-1]), label_offset=offset).for_years()
            nothing = Moments.empty(N_FEATURES, 2)
            known = known + sums.get((month, 1), nothing) - sums.get((month, -1), nothing)
        new = _usable(versions.where("before is null").select("month", "now.year", "now.features"))
        errors = error_sums(new, models, label="year", by=["month"]) if models else {}
    finally:
        versions.unpersist()
    rows = []
    for month, n_train in trained.items():
        if (month,) in errors:
            found = errors[month,]
            n_new = found[month, "baseline"][0]
            rows.append((month, n_train, n_new, *(rmse_from(*found.get((month, kind), (0, None))) for kind in ("baseline", "ridge"))))
    return spark.createDataFrame(rows, "month date, n_train bigint, n_new bigint, baseline_rmse double, ridge_rmse double")


TRAINED_COLUMNS = (
    "month date, n_train bigint, label_offset double, weights array<double>, intercept double, iterations int, validation_rmse double"
)


def _loaded_in(month: date) -> Column:
    """Rows loaded in a UTC month, as a range of times that the scan can skip files by."""
    following = date(month.year + month.month // 12, month.month % 12 + 1, 1)
    first, end = (F.timestamp_seconds(F.lit((day - date(1970, 1, 1)).days * 86_400)) for day in (month, following))
    return (F.col("loaded_at") >= first) & (F.col("loaded_at") < end)


def continue_training_by_month(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The ridge model after each month, every fit starting from the month before.

    ``output`` keeps the models and the training state (each song's latest
    version and the moments of the training songs).  A later run with the same
    folder reads only months loaded since.
    """
    target = output_dir(spark, output, "continued_training")
    state, models = os.path.join(target, "state"), os.path.join(target, "models")
    points = tables.song_points(spark, folder)
    trained = spark.read.schema(TRAINED_COLUMNS).parquet(models) if path_exists(spark, models) else None
    last = trained.orderBy(F.desc("month")).first() if trained is not None else None
    months = points.select(utc_month(F.col("loaded_at")).alias("month")).distinct()
    if last:
        months = months.where(F.col("month") > F.lit(last["month"]))
    weights = np.array([*last["weights"], last["intercept"]]) if last else None
    offset = last["label_offset"] if last else None
    for (month,) in months.orderBy("month").collect():
        apply_batch(spark, points.where(_loaded_in(month)), state)
        known, first_year = current_moments(spark, state)
        if not known.n:
            continue
        offset = first_year if offset is None else offset
        g, r, yy, n = known.shifted(offset).system("base", intercept=True)
        res = ridge_descent(g, r, yy, **RIDGE, w0=weights)
        weights = res.weights
        model = LinearModel(weights[:-1].tolist(), float(weights[-1]), label_offset=offset)
        held = _usable(current_points(spark, state)).where(song_split(F.col("song_id")) == "validation")
        error = rmse_from(*error_sums(held, {"m": model.for_years()}, label="year")[()]["m"])
        row = (month, n, float(offset), model.weights, model.intercept, res.iterations, error)
        spark.createDataFrame([row], TRAINED_COLUMNS).write.mode("append").parquet(models)
    if not path_exists(spark, models):
        return spark.createDataFrame([], TRAINED_COLUMNS)
    return spark.read.schema(TRAINED_COLUMNS).parquet(models)


# ---------------------------------------------------------------- publishing


def publish_best_model(
    spark: SparkSession, folder: str, model_id: str = MONITORED_MODEL, output: str | None = None, comparison: str | None = None
) -> DataFrame:
    """Publish the stored model, a new ridge fit or a new interaction fit, whichever has the lowest validation error.

    Each model's error is written to the table ``comparison``, the winner's rows
    to the model table ``output`` as ``yr-current``, where they replace earlier ones.
    """
    stored_rows = tables.model_weights(spark, folder)
    found: dict[str, LinearModel] = {}
    try:
        stored = load_model(stored_rows, model_id)
        if stored.input_width == N_FEATURES:
            found[model_id] = stored
    except KeyError:
        pass
    data = FitData.from_folder(spark, folder)
    centred = None
    try:
        res, ridge = fit_ridge(data, **RIDGE)
        if res.status == "ok":
            found["ridge"] = ridge
        centred = data.centred()
        res, interaction, _ = fit_centred_interactions(centred)
        if res.status == "ok":
            found["interaction"] = interaction.uncentred(centred.means)
        held = data.songs.where("split = 'validation'")
        sums = error_sums(held, {name: model.for_years() for name, model in found.items()}, label="year")[()]
    finally:
        for prepared in filter(None, (centred, data)):
            prepared.close()
    if not found:
        raise ValueError("no model can be published")
    errors = {name: rmse_from(*sums[name]) for name in found}
    best = min(found, key=lambda name: float("inf") if errors[name] is None else errors[name])
    report = spark.createDataFrame([(name, errors[name], name == best) for name in found], "model string, validation_rmse double, published boolean")
    report.write.mode("overwrite").parquet(output_dir(spark, comparison, "model_comparison"))
    if best == model_id:
        rows = distinct_model_rows(stored_rows.where(F.col("model_id") == model_id)).withColumn("model_id", F.lit(PUBLISHED_MODEL))
    else:
        rows = spark.createDataFrame(found[best].table_rows(PUBLISHED_MODEL), schemas.MODEL_WEIGHTS)
    return publish_model(rows, PUBLISHED_MODEL, output_dir(spark, output, "model_weights"))
