"""Jobs that score with stored models (``model_weights``).

Requests name their model, so they are joined to a per-model table (one row
per model, size-checked and broadcast).  Jobs about a single named model bring
that model's weights to the Spark driver (bounded by the model's width) and
score with an unrolled expression that stays inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearcast.functions.timeparts import utc_date
from yearcast.operators.model import load_model
from yearcast.operators.scoring import score_with_models
from yearcast.plans.common import curated_songs, output_dir
from yearcast.sources import tables

MONITORED_MODEL = "yr-ridge-v3"
FIXED_WEIGHTS_MODEL = "yr-gd-v1"


def score_with_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each distinct request with the stored model it names."""
    return score_with_models(tables.score_requests(spark, folder), tables.model_weights(spark, folder))


def _scored_songs(spark: SparkSession, folder: str, model_id: str) -> DataFrame:
    """Curated songs with label = year - the model's offset and its prediction."""
    model = load_model(tables.model_weights(spark, folder), model_id)
    songs = curated_songs(spark, folder)
    return songs.select(
        "song_id",
        "split",
        "year",
        (F.col("year") - F.lit(model.label_offset)).alias("label"),
        model.predict(F.col("features")).alias("prediction"),
        F.lit(model.label_offset).alias("model_offset"),
    )


def score_fixed_weights(spark: SparkSession, folder: str, model_id: str = FIXED_WEIGHTS_MODEL) -> DataFrame:
    """Curated songs scored with a stored weight vector, label beside prediction."""
    return _scored_songs(spark, folder, model_id).select("song_id", "label", "prediction")


def squared_error(spark: SparkSession, folder: str, model_id: str = MONITORED_MODEL) -> DataFrame:
    """Per-song squared error of a stored model against the known year."""
    scored = _scored_songs(spark, folder, model_id)
    return scored.select(
        "song_id", "split", "label", "prediction", F.pow(F.col("label") - F.col("prediction"), 2).alias("squared_error")
    )


def rmse_of_scored_rows(spark: SparkSession, folder: str, model_id: str = MONITORED_MODEL) -> DataFrame:
    """RMSE of a stored model on each split present."""
    scored = _scored_songs(spark, folder, model_id)
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("rmse"),
    )


def rmse_by_year(spark: SparkSession, folder: str, model_id: str = MONITORED_MODEL) -> DataFrame:
    """Error and bias of a stored model for each release year."""
    scored = _scored_songs(spark, folder, model_id)
    err = F.col("prediction") - F.col("label")
    return scored.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
    )


def worst_predictions(spark: SparkSession, folder: str, k: int = 20, model_id: str = MONITORED_MODEL) -> DataFrame:
    """The ``k`` songs with the largest absolute error in years, ranked from 1.

    The top-k runs per task before a merge of at most k rows per task.
    """
    scored = _scored_songs(spark, folder, model_id)
    pred_year = F.col("prediction") + F.col("model_offset")
    ranked = scored.select(
        "song_id", "year", pred_year.alias("predicted_year"), F.abs(pred_year - F.col("year")).alias("abs_error")
    )
    top = ranked.orderBy(F.desc_nulls_last("abs_error"), F.asc("song_id")).limit(k)
    order = Window.orderBy(F.desc_nulls_last("abs_error"), F.asc("song_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "song_id", "year", "predicted_year", "abs_error")


def gradient_at_weights(spark: SparkSession, folder: str, model_id: str = FIXED_WEIGHTS_MODEL) -> DataFrame:
    """Least-squares gradient of a stored weight vector summed over training songs."""
    model = load_model(tables.model_weights(spark, folder), model_id)
    songs = curated_songs(spark, folder).filter(F.col("split") == "train")
    d = len(model.weights)
    residual = model.predict(F.col("features")) - (F.col("year") - F.lit(model.label_offset))
    with_r = songs.select(residual.alias("_r"), "features")
    agg = with_r.agg(*[F.sum(F.col("_r") * F.col("features")[j]).alias(f"g{j}") for j in range(d)])
    structs = [F.struct(F.lit(j).alias("pos"), F.col(f"g{j}").alias("gradient")) for j in range(d)]
    return agg.select(F.inline(F.array(*structs))).select(F.col("pos").cast("int"), "gradient")


def score_and_write_predictions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Score all requests and write the predictions partitioned by request date.

    Dynamic partition overwrite replaces the dates a run writes, so a rerun
    does not add rows.  Returns the rows that this run wrote, without those of
    other dates in ``output``.
    """
    reqs = tables.score_requests(spark, folder)
    scored = score_with_models(reqs, tables.model_weights(spark, folder), carry=("requested_at",))
    date = utc_date(F.col("requested_at"))
    # Gathers each date into few files; adaptive execution splits large dates.
    out = scored.withColumn("request_date", date).drop("requested_at").hint("rebalance", F.col("request_date"))
    target = output_dir(spark, output, "predictions")
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("request_date")
        .parquet(target)
    )
    dates = reqs.select(date.alias("run_date")).distinct()
    written = spark.read.schema(out.schema).parquet(target)
    return written.join(dates, written["request_date"].eqNullSafe(dates["run_date"]), "left_semi").select(
        "request_id", "song_id", "model_id", "prediction", "predicted_year", "status",
        F.col("request_date").cast("date"),
    )


def request_accuracy_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Online accuracy per model: predictions for requests about curated songs
    against those songs' curated years."""
    scored = score_with_model(spark, folder).filter((F.col("status") == "ok") & F.col("song_id").isNotNull())
    songs = curated_songs(spark, folder).select("song_id", F.col("year").alias("_year"))
    joined = scored.join(songs, "song_id")
    err = F.col("predicted_year") - F.col("_year")
    return joined.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse")
    )
