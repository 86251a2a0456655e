"""Jobs over typed song records (``song_points``).

Songs arrive as versions: a later ``updated_at`` replaces an earlier one, and
rows sharing a song and an update time are copies.  Curation keeps each song's
latest version when it is usable (a year and 12 finite features), shifts the
year so the smallest is 0 and assigns a split from the song key.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.functions.splits import split_name, split_u
from yearcast.functions.timeparts import utc_date, utc_month
from yearcast.operators.curate import classify_latest, rejected_songs, shift_label, song_split
from yearcast.operators.merge import merge_latest
from yearcast.plans.common import all_splits, baseline_by_split, curated_songs, output_dir
from yearcast.sources import tables
from yearcast.workspace import write_parquet


def labelled_song_splits(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Write the curated labelled table (with its split column) and the
    quarantine of rejected latest versions; return the labelled table.

    Both outputs come from one classification of the latest versions, which
    is persisted so the source is read and shuffled once.
    """
    latest = classify_latest(tables.song_points(spark, folder), columns=[]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = latest.filter(F.col("reason").isNotNull()).select("song_id", "updated_at", "reason")
        write_parquet(rejects, output_dir(spark, quarantine, "quarantine_points"))
        kept = latest.filter(F.col("reason").isNull()).drop("reason", "updated_at")
        labelled = labelled_from_kept(kept)
        return write_parquet(labelled, output_dir(spark, output, "labelled_songs"))
    finally:
        latest.unpersist()


def labelled_from_kept(kept: DataFrame) -> DataFrame:
    """Shift the label and assign splits to usable latest versions."""
    shifted = shift_label(kept)
    return shifted.select(
        "song_id", "year", "label", "label_offset", "features", song_split(F.col("song_id")).alias("split")
    )


def quarantine_bad_points(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write songs whose latest version is unusable, with the reason; return them."""
    rejects = rejected_songs(tables.song_points(spark, folder))
    return write_parquet(rejects, output_dir(spark, output, "quarantine_points"))


def upsert_song_points(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge all song records into a current-state table keyed by song_id.

    Starts from an empty target (or the given one) and keeps the version with
    the greatest updated_at.  Returns the target's content.
    """
    path = output_dir(spark, target, "song_state")
    return merge_latest(spark, tables.song_points(spark, folder), path)


def split_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Split of every distinct song_id, valid or not: song_id, u, split."""
    ids = tables.song_points(spark, folder).select("song_id").distinct()
    u = split_u(F.col("song_id").cast("string"))
    return ids.select("song_id", u.alias("u")).withColumn("split", split_name(F.col("u")))


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count and label statistics of each split of the curated songs."""
    songs = curated_songs(spark, folder)
    per_split = songs.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("label").alias("mean_label"),
        F.min("label").alias("min_label"),
        F.max("label").alias("max_label"),
        F.avg("year").alias("mean_year"),
    )
    out = all_splits(spark, per_split)
    return out.select(
        "split",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "mean_label",
        "min_label",
        "max_label",
        "mean_year",
    )


def baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Error of predicting the training mean label in each split."""
    return baseline_by_split(spark, curated_songs(spark, folder))


def songs_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Curated songs per release year, their share and how many are in train."""
    songs = curated_songs(spark, folder)
    total = songs.select(F.count(F.lit(1))).scalar()
    per_year = songs.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
    )
    return per_year.select("year", "n", (F.col("n") / total).alias("share"), "n_train")


def feature_width_check(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of feature-array widths over each song's latest version."""
    latest = classify_latest(tables.song_points(spark, folder), columns=[])
    width = F.size("features")
    widths = latest.select(F.when(F.col("features").isNotNull(), width).cast("int").alias("width"))
    return widths.groupBy("width").agg(F.count(F.lit(1)).alias("n_songs")).select(
        "width", "n_songs", F.coalesce(F.col("width") == 12, F.lit(False)).alias("expected")
    )


def repeated_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies and multi-version songs among the song records.

    Three aggregation levels: per distinct row (all columns), per version
    (song_id, updated_at) and per song.  Each level aggregates map-side first,
    so a heavily repeated song never lands whole in one task.  Rows are equal
    when every column is; Spark's grouping treats NaN as equal to NaN and
    null as equal to null, also inside arrays.
    """
    points = tables.song_points(spark, folder)
    per_row = points.groupBy(*points.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_version = per_row.groupBy("song_id", "updated_at").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    per_song = per_version.groupBy("song_id").agg(
        F.sum("_rows").alias("_rows"), F.sum("_distinct").alias("_distinct"), F.count(F.lit(1)).alias("_versions")
    )
    return per_song.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
        F.count(F.lit(1)).alias("n_songs"),
        F.count(F.when(F.col("_versions") >= 2, 1)).alias("n_multi_version"),
    )


def late_records_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of arrival: distinct rows and those more than a day late."""
    rows = tables.song_points(spark, folder).distinct()
    late = F.col("loaded_at") > F.col("updated_at") + F.expr("INTERVAL 24 HOURS")
    return rows.groupBy(utc_date(F.col("loaded_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
    )


def approx_distinct_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct songs loaded per UTC month (HyperLogLog++, ~1% error)."""
    points = tables.song_points(spark, folder)
    month = utc_month(F.col("loaded_at")).alias("month")
    return points.groupBy(month).agg(F.approx_count_distinct("song_id", rsd=0.01).cast("double").alias("approx_songs"))


def approx_label_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of release year over the curated songs.

    ``percentile_approx`` keeps a bounded-size sketch per task and merges the
    sketches, so the cost does not grow with a hot year.  Accuracy 10,000
    gives a rank error of at most n / 10,000.
    """
    qs = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    songs = curated_songs(spark, folder)
    arr = songs.agg(F.percentile_approx("year", qs, 10000).alias("_years"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_years").alias("year"))
    return arr.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("year").cast("double"))
