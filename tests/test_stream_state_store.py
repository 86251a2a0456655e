"""The store that streams keep their state in."""

from datetime import datetime

from yearcast.sources.schemas import SCORE_REQUESTS
from yearcast.streaming import jobs


def test_streams_keep_their_keys_in_rocksdb_and_leave_the_session_alone(spark, tmp_path):
    at = datetime(2026, 1, 1)
    spark.createDataFrame([(1, 1, "m", [0.5], at, at)] * 2, SCORE_REQUESTS).write.parquet(str(tmp_path / "landing" / "a"))
    query = jobs.stream_request_counts(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "progress"))
    jobs.run_available(query)
    assert spark.read.parquet(str(tmp_path / "out")).first().n_requests == 1
    assert list((tmp_path / "progress" / "state").rglob("*.zip"))  # RocksDB's snapshots; the other store writes none.
    assert jobs.STATE_STORE not in spark.conf.getAll
