"""Jobs that notice when a stored model or its inputs no longer fit the songs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.functions.timeparts import utc_month
from yearcast.functions.vectors import all_finite
from yearcast.operators.curate import N_FEATURES, classify_latest
from yearcast.operators.drift import distribution_gaps
from yearcast.operators.model import load_model
from yearcast.plans.common import curated_songs
from yearcast.plans.stored_models import MONITORED_MODEL
from yearcast.sources import tables


def model_drift_by_month(spark: SparkSession, folder: str, model_id: str = MONITORED_MODEL) -> DataFrame:
    """A stored model's error and bias in years, per UTC month in which the songs were last updated."""
    songs = classify_latest(tables.song_points(spark, folder), columns=[]).where("reason is null")
    predicted = F.lit(None).cast("double")
    try:
        model = load_model(tables.model_weights(spark, folder), model_id)
        if model.input_width == N_FEATURES:
            predicted = model.for_years().predict(F.col("features"))
    except KeyError:
        pass  # Without its model a month still has its number of songs.
    error = predicted - F.col("year")
    return songs.groupBy(utc_month(F.col("updated_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("bias")
    )


def request_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's requested features are from those of the training songs, per position.

    ``mean_shift`` is the difference of the means, ``max_gap`` the largest
    difference between the shares of values up to any number.
    """
    requests = tables.score_requests(spark, folder).dropDuplicates(["request_id"]).where(all_finite(F.col("features"), N_FEATURES))
    months = F.months_between(utc_month(F.col("requested_at")), F.lit("1970-01-01").cast("date")).cast("long")
    # Months before 1970 would be negative; a thousand years keep all numbers above 0.
    asked = requests.select((months + 12_000).alias("group"), F.posexplode("features").alias("pos", "value"))
    trained = curated_songs(spark, folder).where("split = 'train'").select(F.posexplode("features").alias("pos", "value"))
    means = trained.groupBy("pos").agg(F.avg("value").alias("trained_mean"))
    sent = asked.groupBy("group", "pos").agg(F.count(F.lit(1)).alias("n_requests"), F.avg("value").alias("sent_mean"))
    found = sent.join(F.broadcast(means), "pos", "left").join(distribution_gaps(asked, trained), ["group", "pos"], "left")
    return found.select(
        F.add_months(F.lit("1970-01-01").cast("date"), (F.col("group") - 12_000).cast("int")).alias("month"),
        "pos",
        "n_requests",
        (F.col("sent_mean") - F.col("trained_mean")).alias("mean_shift"),
        F.col("gap").alias("max_gap"),
    )
