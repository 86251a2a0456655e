"""Structured Streaming jobs: continuous ingest, upsert, scoring and monitoring.

Every job reads Parquet files as they land in a folder, keeps its progress
and operator state in a checkpoint folder (so a stop and restart neither
loses nor repeats input) and writes to an output folder:

* Key de-duplication across micro-batches uses the streaming
  ``dropDuplicates`` state.  No watermark is set, because late files must
  count like the others; the state holds one entry per key.  It is kept on
  the executors' disks by RocksDB, unless the session names another store.
* Aggregates run in ``complete`` mode and each micro-batch replaces the
  published result, so a replayed batch rewrites the same rows.
* Row outputs from ``foreachBatch`` go to ``_batch=<id>`` folders written in
  overwrite mode: a micro-batch that is retried replaces its own output.

``run_available`` drives a job over the files present now (trigger
``availableNow``) and returns when they are processed.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from yearcast.functions.vectors import all_finite
from yearcast.operators.curate import line_split
from yearcast.operators.ingest import LINE_KEY, parse_lines
from yearcast.operators.merge import current_state, merge_latest
from yearcast.operators.model import LinearModel
from yearcast.operators.scoring import score_with_models
from yearcast.sources import schemas

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_landing(spark: SparkSession, landing: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files landing under ``landing``, at any depth."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("recursiveFileLookup", "true").load(landing)


def start_available(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a query over the files present now, with its state in RocksDB unless the session names a store.

    A query copies the session's settings when it starts, so the session keeps its own.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if STATE_STORE in spark.conf.getAll:
        return writer.start()
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_STORE)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"_batch={batch_id:08d}")


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All micro-batch outputs written under ``root`` (empty when none)."""
    from yearcast.operators.merge import _fs

    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


# ---------------------------------------------------------------- delivered lines


LINES_VALID_SCHEMA = "src_file string, line_no bigint, year double, features array<double>"
LINES_REJECT_SCHEMA = "src_file string, line_no bigint, value string, reason string"


def stream_ingest_lines(
    spark: SparkSession, landing: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Parse lines as files land; append valid rows and rejects to two tables.

    Outputs: ``<output>/labelled`` and ``<output>/quarantine``.  A key seen
    in an earlier micro-batch is dropped by the streaming de-duplication
    state.
    """
    lines = read_landing(spark, landing, schemas.SONG_LINES, max_files_per_trigger)
    distinct = lines.dropDuplicates(LINE_KEY)
    parsed = parse_lines(distinct)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = batch.filter(F.col("reason").isNull()).select(*LINE_KEY, "year", "features")
            rejects = batch.filter(F.col("reason").isNotNull()).select(*LINE_KEY, "value", "reason")
            valid.write.mode("overwrite").parquet(_batch_path(os.path.join(output, "labelled"), batch_id))
            rejects.write.mode("overwrite").parquet(_batch_path(os.path.join(output, "quarantine"), batch_id))
        finally:
            batch.unpersist()

    return start_available(spark, parsed.writeStream.foreachBatch(write), checkpoint)


def _complete_to_table(agg: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Publish a complete-mode aggregate: each micro-batch replaces the table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return start_available(agg.sparkSession, agg.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def _valid_stream_lines(spark: SparkSession, landing: str, max_files_per_trigger: int | None) -> DataFrame:
    lines = read_landing(spark, landing, schemas.SONG_LINES, max_files_per_trigger)
    parsed = parse_lines(lines.dropDuplicates(LINE_KEY))
    return parsed.filter(F.col("reason").isNull())


def stream_split_counts(
    spark: SparkSession, landing: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Running count of distinct valid lines per (split, year)."""
    valid = _valid_stream_lines(spark, landing, max_files_per_trigger)
    counts = valid.groupBy(line_split(F.col("src_file"), F.col("line_no")).alias("split"), "year").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _complete_to_table(counts, output, checkpoint)


def stream_label_range(
    spark: SparkSession, landing: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Running label offset (smallest year) and largest year of the valid lines."""
    valid = _valid_stream_lines(spark, landing, max_files_per_trigger)
    agg = valid.agg(F.count(F.lit(1)).alias("n"), F.min("year").alias("min_year"), F.max("year").alias("max_year"))
    out = agg.select(
        "n",
        "min_year",
        "max_year",
        F.when(F.col("n") > 0, F.lit(0.0)).alias("min_label"),
        (F.col("max_year") - F.col("min_year")).alias("max_label"),
    )
    return _complete_to_table(out, output, checkpoint)


# ---------------------------------------------------------------- song records


def stream_upsert_songs(
    spark: SparkSession, landing: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the current-state song table (newest version wins).

    The merge is idempotent, so a micro-batch replayed after a failure leaves
    the same state, and an older version never replaces a newer one.
    """
    points = read_landing(spark, landing, schemas.SONG_POINTS, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, batch, target)

    return start_available(spark, points.writeStream.foreachBatch(write), checkpoint)


def current_songs(spark: SparkSession, target: str) -> DataFrame:
    """The current-state song table written by ``stream_upsert_songs``."""
    return current_state(spark, target)


# ---------------------------------------------------------------- requests


SCORED_SCHEMA = (
    "request_id bigint, song_id bigint, model_id string, prediction double, predicted_year double, status string"
)


def stream_score_requests(
    spark: SparkSession,
    landing: str,
    model_weights: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score requests as they arrive, once per request_id, into a Parquet table.

    The file sink records committed files in its own log, so a restart
    neither loses nor repeats predictions; retries of a scored request are
    dropped by the de-duplication state.
    """
    scored = score_with_models(read_landing(spark, landing, schemas.SCORE_REQUESTS, max_files_per_trigger), model_weights)
    return start_available(spark, scored.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)


def stream_request_counts(
    spark: SparkSession, landing: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Requests per UTC hour of request time and model, with how many came late."""
    reqs = read_landing(spark, landing, schemas.SCORE_REQUESTS, max_files_per_trigger).dropDuplicates(["request_id"])
    late = F.col("received_at") > F.col("requested_at") + F.expr("INTERVAL 1 HOUR")
    counts = reqs.groupBy(F.window("requested_at", "1 hour").alias("w"), "model_id").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count(F.when(late, 1)).alias("n_late")
    )
    out = counts.select(F.col("w.start").alias("window_start"), "model_id", "n_requests", "n_late")
    return _complete_to_table(out, output, checkpoint)


def stream_windowed_rmse(
    spark: SparkSession,
    landing: str,
    model: LinearModel,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """A stored model's RMSE in years per UTC day of song updates.

    Copies (same song and update time) count once; every version counts.
    """
    points = read_landing(spark, landing, schemas.SONG_POINTS, max_files_per_trigger)
    distinct = points.dropDuplicates(["song_id", "updated_at"])
    usable = distinct.filter(F.col("year").isNotNull() & all_finite(F.col("features"), 12))
    pred_year = model.raw_prediction(F.col("features")) + F.lit(model.label_offset)
    err = pred_year - F.col("year")
    agg = usable.groupBy(F.window("updated_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse")
    )
    return _complete_to_table(agg.select(F.col("w.start").alias("window_start"), "n", "rmse"), output, checkpoint)
