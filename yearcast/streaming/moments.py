"""Training second moments kept current while song records stream in.

Fits need only the moment sums of the curated training songs.  This job
keeps them up to date per micro-batch instead of rescanning the table:

* the latest version of each song is kept in segments (``operators.merge``),
  to which a micro-batch adds only the songs that it changed;
* for the songs touched by a micro-batch, the contribution of the version
  they had is subtracted and that of their new latest version added (a song
  whose new version is unusable only loses its old contribution);
* sums are kept for the unshifted year, with a count of usable songs per
  year, so the label offset (the smallest year, which can change when a
  version is replaced) is applied when the matrix is read.

Each micro-batch writes the next segment of the state and the next version of
the per-year counts and the sums; the sums are written last and mark the
version as committed.  Earlier versions of the song state are looked up by the
batch's songs alone, so a small batch neither shuffles nor rewrites the state.
A replayed micro-batch starts again from the last committed version, so
restarts neither lose nor double-count a contribution.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yearcast.operators.curate import latest_versions, point_reason, song_split
from yearcast.operators.merge import current_state, live_segments, segment_rows, write_segment, written_segments
from yearcast.operators.moments import Moments, moment_sums
from yearcast.sources import schemas
from yearcast.streaming.jobs import read_landing, start_available

D = 12
SUMS = "name string, value double"


def _path(root: str, version: int) -> str:
    return os.path.join(root, f"_v{version:08d}")


def committed_version(spark: SparkSession, target: str) -> int:
    """The last version whose sums were written (0 before the first batch)."""
    written = written_segments(spark, os.path.join(target, "sums"))
    return written[0].last if written else 0


def _kept(df: DataFrame) -> DataFrame:
    return df.filter(point_reason(F.col("year"), F.col("features"), D).isNull())


def apply_batch(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Fold one micro-batch of song records into the state and the sums.

    A batch that was folded in before changes nothing: none of its records is
    newer than the state.
    """
    prev = committed_version(spark, target)
    version = prev + 1
    songs = os.path.join(target, "state")
    columns = schemas.SONG_POINTS.names
    incoming = latest_versions(batch.select(*columns)).persist(StorageLevel.MEMORY_AND_DISK)
    incoming.count()  # With its size known, a small batch is broadcast to the state instead of shuffling it.
    stored = segment_rows(spark, live_segments(spark, songs, prev)).join(incoming.select("song_id"), "song_id", "left_semi")
    known = latest_versions(stored).select(F.col("song_id").alias("known_id"), F.struct(*columns).alias("before"))
    changed = (
        incoming.join(known, incoming["song_id"] == known["known_id"], "left")
        .where(F.col("before").isNull() | (F.col("updated_at") > F.col("before.updated_at")))
        .select(*columns, "before")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        added = _kept(changed.select("song_id", "year", "features")).withColumn("sign", F.lit(1))
        removed = _kept(changed.where("before is not null").select("before.song_id", "before.year", "before.features")).withColumn("sign", F.lit(-1))
        delta = added.unionByName(removed)
        train = delta.where(song_split(F.col("song_id")) == "train")
        sums = {r["sign"]: Moments.from_row(r, D, 2) for r in moment_sums(train, label="year", d=D, degree=2, by=["sign"]).collect()}
        nothing = Moments.empty(D, 2)
        total = (current_moments(spark, target)[0] + sums.get(1, nothing) - sums.get(-1, nothing)).values

        counts_root = os.path.join(target, "year_counts")
        counted = delta.groupBy("year").agg(F.sum("sign").alias("n"))
        if prev:
            counted = counted.unionByName(spark.read.parquet(_path(counts_root, prev)))
        counts = counted.groupBy("year").agg(F.sum("n").alias("n")).filter(F.col("n") > 0)
        counts.write.mode("overwrite").parquet(_path(counts_root, version))
        write_segment(spark, changed.select(*columns), songs, version)
    finally:
        changed.unpersist()
        incoming.unpersist()
    rows = spark.createDataFrame([(name, float(value)) for name, value in total.items()], SUMS)
    rows.coalesce(1).write.mode("overwrite").parquet(_path(os.path.join(target, "sums"), version))


def stream_feature_moments(
    spark: SparkSession, landing: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep the training moments current as song records land."""
    points = read_landing(spark, landing, schemas.SONG_POINTS, max_files_per_trigger)
    writer = points.writeStream.foreachBatch(lambda batch, _: apply_batch(spark, batch, target))
    return start_available(spark, writer, checkpoint)


def current_moments(spark: SparkSession, target: str) -> tuple[Moments, float | None]:
    """Moments of the training songs with their years as labels, and the smallest year of any song (null without songs)."""
    version = committed_version(spark, target)
    if not version:
        return Moments.empty(D, 2), None
    sums = dict(spark.read.schema(SUMS).parquet(_path(os.path.join(target, "sums"), version)).collect())
    first_year = spark.read.parquet(_path(os.path.join(target, "year_counts"), version)).agg(F.min("year")).first()[0]
    return Moments(D, 2, sums), first_year


def current_points(spark: SparkSession, target: str) -> DataFrame:
    """Each song's latest version, as folded in so far."""
    return current_state(spark, os.path.join(target, "state"), until=committed_version(spark, target))


def gram_matrix(spark: SparkSession, target: str) -> DataFrame:
    """The current training moments as rows (i, j, value, n) for z = features, 1, label."""
    from yearcast.plans.features import gram_rows

    moments, first_year = current_moments(spark, target)
    return spark.createDataFrame(gram_rows(moments.shifted(first_year or 0.0)), "i int, j int, value double, n bigint")
