"""Streaming jobs over small made-up landing files: repeats across batches,
late files and a restart from the checkpoint give the batch result."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from yearcast.operators.model import LinearModel
from yearcast.sources import schemas
from yearcast.streaming import jobs, moments

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def _land(spark, landing, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, name))


def _line(year, x=0.5):
    return f"{year}," + ",".join([str(x)] * 12)


def test_ingest_survives_restart_and_repeats(spark):
    root = tempfile.mkdtemp(prefix="stream-lines-")
    landing, out, ck = (os.path.join(root, p) for p in ("landing", "out", "ck"))
    # Made-up delivered files; the second repeats a line of the first.
    first = [("a.csv", 1, _line(2001), T0), ("a.csv", 2, "", T0), ("a.csv", 3, _line(1999), T0)]
    second = [("a.csv", 1, _line(2001), T0), ("b.csv", 1, _line(2005, 0.25), T0), ("b.csv", 2, "2001;0.5", T0)]
    _land(spark, landing, "f1", first, schemas.SONG_LINES)
    jobs.run_available(jobs.stream_ingest_lines(spark, landing, out, ck))
    _land(spark, landing, "f2", second, schemas.SONG_LINES)
    jobs.run_available(jobs.stream_ingest_lines(spark, landing, out, ck))
    valid = jobs.read_batches(spark, os.path.join(out, "labelled"), jobs.LINES_VALID_SCHEMA)
    rejects = jobs.read_batches(spark, os.path.join(out, "quarantine"), jobs.LINES_REJECT_SCHEMA)
    assert sorted((r.src_file, r.line_no, r.year) for r in valid.collect()) == [
        ("a.csv", 1, 2001.0), ("a.csv", 3, 1999.0), ("b.csv", 1, 2005.0)
    ]
    assert sorted((r.src_file, r.line_no, r.reason) for r in rejects.collect()) == [
        ("a.csv", 2, "blank"), ("b.csv", 2, "width")
    ]


def test_label_range_and_upsert(spark):
    root = tempfile.mkdtemp(prefix="stream-songs-")
    landing, out, ck, target, ck2 = (os.path.join(root, p) for p in ("landing", "out", "ck", "target", "ck2"))
    feats = [0.5] * 12
    # Made-up song versions: song 1 is corrected later, then an older copy arrives late.
    newer = (1, 1990.0, feats, T0 + dt.timedelta(days=2), T0 + dt.timedelta(days=2))
    older = (1, 1980.0, feats, T0, T0 + dt.timedelta(days=5))
    other = (2, 2001.0, None, T0, T0)
    _land(spark, landing, "b1", [newer, other], schemas.SONG_POINTS)
    jobs.run_available(jobs.stream_upsert_songs(spark, landing, target, ck2))
    _land(spark, landing, "b2", [older, newer], schemas.SONG_POINTS)
    jobs.run_available(jobs.stream_upsert_songs(spark, landing, target, ck2))
    state = {r.song_id: r.year for r in jobs.current_songs(spark, target).collect()}
    assert state == {1: 1990.0, 2: 2001.0}


def test_incremental_moments_retract_replaced_versions(spark):
    root = tempfile.mkdtemp(prefix="stream-moments-")
    landing, target, ck = (os.path.join(root, p) for p in ("landing", "target", "ck"))
    rows = []
    for i in range(40):
        x = [((i * 7 + j * 3) % 10) / 10 for j in range(12)]
        rows.append((i, 1950.0 + i, x, T0, T0))
    _land(spark, landing, "b1", rows, schemas.SONG_POINTS)
    jobs.run_available(moments.stream_feature_moments(spark, landing, target, ck))
    # Made-up corrections: new versions of songs 0-9, one of them unusable.
    fixes = [(i, 1960.0 + i, [0.1] * 12, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=1)) for i in range(9)]
    fixes.append((9, None, [0.1] * 12, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=1)))
    _land(spark, landing, "b2", fixes, schemas.SONG_POINTS)
    jobs.run_available(moments.stream_feature_moments(spark, landing, target, ck))

    from yearcast.operators.curate import labelled_songs
    from yearcast.operators.moments import Moments, moment_sums
    from yearcast.plans.features import gram_rows

    allrows = spark.createDataFrame(rows + fixes, schemas.SONG_POINTS)
    train = labelled_songs(allrows).filter(F.col("split") == "train")
    expect = gram_rows(Moments.from_row(moment_sums(train, degree=2).collect()[0], 12, 2))
    got = {(r.i, r.j): (r.value, r.n) for r in moments.gram_matrix(spark, target).collect()}
    for i, j, value, n in expect:
        assert got[(i, j)][1] == n
        assert abs(got[(i, j)][0] - value) <= 1e-9 * max(1.0, abs(value))


def test_windowed_rmse(spark):
    root = tempfile.mkdtemp(prefix="stream-rmse-")
    landing, out, ck = (os.path.join(root, p) for p in ("landing", "out", "ck"))
    model = LinearModel(weights=[0.0] * 12, intercept=50.0, label_offset=1950.0)
    day2 = T0 + dt.timedelta(days=1, hours=3)
    rows = [
        (1, 2000.0, [0.5] * 12, T0, T0),
        (1, 2000.0, [0.5] * 12, T0, T0),
        (2, 2004.0, [0.5] * 12, T0 + dt.timedelta(hours=5), T0),
        (3, 1990.0, [0.5] * 12, day2, day2),
        (4, None, [0.5] * 12, day2, day2),
    ]
    _land(spark, landing, "b1", rows, schemas.SONG_POINTS)
    jobs.run_available(jobs.stream_windowed_rmse(spark, landing, model, out, ck))
    got = {r.window_start: (r.n, r.rmse) for r in spark.read.parquet(out).collect()}
    assert got[T0] == (2, (8.0 ** 0.5))
    assert got[dt.datetime(2026, 1, 2)] == (1, 10.0)
