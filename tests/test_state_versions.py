"""State that streams and merges keep must outlive any number of versions and restarts."""

import os
from datetime import datetime

from yearcast.operators.merge import current_state, live_segments, merge_latest, superseded, write_segment
from yearcast.sources.schemas import SONG_POINTS
from yearcast.streaming.jobs import read_landing, run_available
from yearcast.streaming.moments import apply_batch, gram_matrix


def songs(spark, *ids):
    at = datetime(2026, 1, 1)
    return spark.createDataFrame([(i, 2000.0, [0.5] * 12, at, at) for i in ids], SONG_POINTS)


def test_merge_continues_after_five_digits(spark, tmp_path):
    target = str(tmp_path / "songs")
    songs(spark, 1).write.parquet(os.path.join(target, "_v99999"))
    merge_latest(spark, songs(spark, 2), target)
    merge_latest(spark, songs(spark, 3), target)
    assert sorted(r.song_id for r in current_state(spark, target).collect()) == [1, 2, 3]


def test_moments_accept_new_songs_and_ignore_replays(spark, tmp_path):
    target = str(tmp_path / "moments")
    counts = []
    for batch in (songs(spark, *range(30)), songs(spark, *range(30, 60)), songs(spark, *range(30, 60))):
        apply_batch(spark, batch, target)
        counts.append(gram_matrix(spark, target).first().n)
    assert 0 < counts[0] < counts[1] == counts[2]


def test_landing_files_are_found_at_any_depth(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    for i, folder in enumerate((landing / "a", landing / "date=1" / "hour=2")):
        songs(spark, i).write.parquet(str(folder))
    stream = read_landing(spark, str(landing), SONG_POINTS).writeStream.format("parquet")
    run_available(stream.option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start(out))
    assert sorted(r.song_id for r in spark.read.parquet(out).collect()) == [0, 1]


def test_small_merges_leave_a_large_segment_alone(spark, tmp_path):
    target = str(tmp_path / "songs")
    merge_latest(spark, songs(spark, *range(20_000)), target)
    first = live_segments(spark, target)[0].path
    for i in range(6):
        state = merge_latest(spark, songs(spark, i, 20_000 + i), target)
        live = live_segments(spark, target)
        assert live[-1].path == first
        assert len(live) <= 4
        assert state.count() == state.select("song_id").distinct().count() == 20_001 + i
    assert superseded(spark, target) and first not in superseded(spark, target)


def test_a_merge_tried_again_replaces_its_first_attempt(spark, tmp_path):
    target = str(tmp_path / "songs")
    for number in (1, 2):
        write_segment(spark, songs(spark, number), target, number)
    for attempt in (8, 9):
        write_segment(spark, songs(spark, attempt), target, 3)
    assert sorted(r.song_id for r in current_state(spark, target).collect()) == [1, 2, 9]
    assert sorted(r.song_id for r in current_state(spark, target, until=2).collect()) == [1, 2]
