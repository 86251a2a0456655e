"""Split repeatability, upsert laws, search selection and resumable grids."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from yearcast.operators.merge import merge_latest
from yearcast.plans import songs
from yearcast.sources import tables


def test_split_ignores_partitioning(spark, sf001, monkeypatch):
    base = songs.split_assignment(spark, sf001)
    want = {r.song_id: r.split for r in base.collect()}
    points = tables.song_points(spark, sf001)
    for n in (1, 2, 7):
        shuffled = points.orderBy(F.rand(n)).repartition(n)
        monkeypatch.setattr(tables, "song_points", lambda spark, folder, shuffled=shuffled: shuffled)
        again = songs.split_assignment(spark, sf001)
        assert {r.song_id: r.split for r in again.collect()} == want
    assert set(want.values()) == {"train", "validation", "test"}


def test_labelled_and_rejected_cover_every_song(spark, odd):
    kept = {r.song_id for r in songs.labelled_song_splits(spark, odd).select("song_id").collect()}
    rejected = {r.song_id for r in songs.quarantine_bad_points(spark, odd).select("song_id").collect()}
    every = {r.song_id for r in tables.song_points(spark, odd).select("song_id").distinct().collect()}
    assert kept.isdisjoint(rejected)
    assert kept | rejected == every


def test_merge_is_order_and_batch_independent(spark, sf001):
    points = tables.song_points(spark, sf001)
    whole = merge_latest(spark, points, tempfile.mkdtemp(prefix="merge-a-"))
    target = tempfile.mkdtemp(prefix="merge-b-")
    halves = points.randomSplit([0.5, 0.5], seed=7)
    merge_latest(spark, halves[1], target)
    merge_latest(spark, halves[0], target)
    again = merge_latest(spark, halves[1], target)
    cols = ["song_id", "updated_at", "year"]
    assert sorted(whole.select(cols).collect()) == sorted(again.select(cols).collect())
    assert again.count() == points.select("song_id").distinct().count()


def test_approximate_results_stay_in_bounds(spark, sf001):
    curated = songs.labelled_song_splits(spark, sf001)
    years = sorted(r.year for r in curated.select("year").collect())
    n = len(years)
    for r in songs.approx_label_quantiles(spark, sf001).collect():
        smaller = sum(1 for y in years if y < r.year)
        at_most = sum(1 for y in years if y <= r.year)
        assert smaller <= (r.q + 0.01) * n and at_most >= (r.q - 0.01) * n
    exact = (
        tables.song_points(spark, sf001)
        .groupBy(F.trunc(F.to_date("loaded_at"), "month").alias("month"))
        .agg(F.countDistinct("song_id").alias("n"))
    )
    want = {r.month: r.n for r in exact.collect()}
    for r in songs.approx_distinct_songs(spark, sf001).collect():
        assert abs(r.approx_songs - want[r.month]) <= 0.05 * want[r.month]


def test_approximate_deciles_stay_in_bounds(spark, sf001):
    from yearcast.plans import features

    curated = songs.labelled_song_splits(spark, sf001).select("features").collect()
    n = len(curated)
    columns = [sorted(r.features[j] for r in curated) for j in range(12)]
    rows = features.approx_feature_histograms(spark, sf001).collect()
    assert len(rows) == 12 * 9
    by_pos = {}
    for r in rows:
        col = columns[r.pos]
        assert r.value in col
        smaller = sum(1 for v in col if v < r.value)
        at_most = sum(1 for v in col if v <= r.value)
        target = r.k * n / 10
        assert smaller - 0.01 * n <= target <= at_most + 0.01 * n
        by_pos.setdefault(r.pos, []).append((r.k, r.value))
    for values in by_pos.values():
        ordered = [v for _, v in sorted(values)]
        assert ordered == sorted(ordered)
