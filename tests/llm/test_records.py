"""Operators on vectors, conversations and web captures, on small made-up rows."""

import hashlib
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from yearcast.llm.chat_format import INSTRUCTION_TEMPLATE, format_conversations
from yearcast.llm.embedding_dedup import near_duplicate_vectors
from yearcast.llm.jobs import conversation_digests
from yearcast.llm.revisits import resolve_revisits


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    vectors = np.concatenate([c + 0.12 * rng.normal(size=(n, 16)) for n, c in zip([700, *[3] * 39], centres, strict=True)])
    rows = [(i, v.tolist(), i % 2, "x") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0]]
    rows += [(2000 + i, v, 1, "x") for i, v in enumerate(odd)] + [(3000, vectors[0].tolist(), None, "x"), (3001, vectors[1].tolist(), 1, "x")]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, component string")).collect()}
    use = {i: np.array(v) / np.linalg.norm(v) for i, v, label, _ in rows if label is not None and (i < 2000 or i == 3001)}
    label = {i: x for i, _, x, _ in rows}
    links = {i: {j for j in use if j != i and label[i] == label[j] and use[i] @ use[j] >= 0.93} for i in use}
    assert {i: got[i].n_links for i in got} == {i: len(links.get(i, ())) for i in got}
    for i, near in links.items():
        assert {got[j].component_id for j in near} <= {got[i].component_id}
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert all(got[i].kept for i in [*range(2000, 2006), 3000])


def test_lone_pairs_in_a_dense_cone_are_found(spark, tmp_path):
    rng = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    # A third of the vectors has mutual cosines near 0.85, in pairs at 0.935.
    first = unit(rng.normal(size=(3000, 191)))
    other = rng.normal(size=first.shape)
    other = unit(other - (other * first).sum(axis=1, keepdims=True) * first)
    share = (0.935 - 0.85) / 0.15
    aside = np.concatenate([first, share * first + np.sqrt(1 - share**2) * other])
    cone = np.column_stack([np.full(6000, np.sqrt(0.85)), np.sqrt(0.15) * aside])
    vectors = np.concatenate([cone, rng.normal(size=(12000, 192))])
    table = pa.table({"vec_id": np.arange(18000), "embedding": list(vectors), "label": np.zeros(18000, dtype=np.int32)})
    pq.write_table(table, tmp_path / "vectors.parquet")
    got = near_duplicate_vectors(spark.read.parquet(str(tmp_path / "vectors.parquet"))).where("vec_id >= 3000 and vec_id < 6000")
    assert got.where("component_id <> vec_id - 3000 or n_links <> 1").count() <= 3


def test_chat_text_reads_back():
    # Made-up turns with markers and escapes inside their texts.
    turns = [("user", "a\\[INST]b</s>[/INST"), ("assistant", "[ROLE]x[TEXT]\\\\"), ("to[TEXT]ol", "<"), ("", "[[/INST]"), ("system", "")]
    segments, wrong = INSTRUCTION_TEMPLATE.segments(turns)
    assert INSTRUCTION_TEMPLATE.read("".join(text for text, _ in segments)) == turns
    assert [INSTRUCTION_TEMPLATE.unescape(text) for text, trained in segments if trained] == ["[ROLE]x[TEXT]\\\\"]
    assert wrong == 2


def test_conversations_of_odd_rows(spark):
    # Made-up turns.
    rows = [(1, 1, "assistant", "b", 0), (1, 0, "user", "a", 0), (2, 0, None, None, 0), (2, 0, None, None, 0), (None, None, "user", "x", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments int")
    assert {r.conv_id: (r.n_turns, r.wrong_turn) for r in conversation_digests(table).collect()} == {1: (2, None), 2: (2, 0), None: (1, None)}
    assert format_conversations(table.limit(0)).count() == 0


def test_no_row_holds_more_than_a_turn(spark):
    # Made-up turns; a third of them have no conversation id.
    said = [(i % 3 or None, i, ("user", "assistant")[i // 3 % 2], f"text {i}") for i in range(3000)]
    table = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    assert format_conversations(table).selectExpr("max(size(segments))").first()[0] == 3
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r.conv_id: r for r in conversation_digests(table).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got.keys() == {None, 1, 2}
    for conv_id, row in got.items():
        turns = [(role, text) for i, _, role, text in said if i == conv_id]
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (row.n_turns, row.wrong_turn, row.turns_sha256) == (1000, None, hashlib.sha256(whole.encode()).hexdigest())


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda n: datetime(2026, 1, 1) + timedelta(days=n)
    tag = lambda value, *more: [("ETag", value), *more]
    # Made-up captures.
    rows = [
        (1, "http://A.example:80", day(1), 200, tag("v1", ("Date", "1"), ("Content-Length", "5")), "old"),
        (2, "http://a.example/#top", day(3), 200, tag("v2", ("Date", "3"), ("Content-Length", "3")), "new"),
        (3, "http://a.example/", day(2), 304, tag("W/v1", ("date", "2"), ("Content-Length", "0")), None),
        (4, "http://a.example/", day(4), 304, tag("v1"), None),
        (5, "http://a.example/", day(1), 304, None, None),
        (6, None, day(9), 304, None, None),
        (7, "http://a.example/", day(5), 304, None, None),
    ]
    schema = "record_id long, url string, captured_at timestamp, status int, headers array<struct<name: string, value: string>>, body string"
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {i: (r.outcome, r.refers_to, r.body) for i, r in got.items()} == {
        3: ("resolved", 1, "old"), 4: ("changed", 2, None), 5: ("no response", None, None), 6: ("no response", None, None), 7: ("resolved", 2, "new"),
    }
    assert sorted(map(tuple, got[3].headers)) == [("Content-Length", "5"), ("ETag", "W/v1"), ("date", "2")]
    assert resolve_revisits(spark.createDataFrame([], schema)).count() == 0


def test_revisits_match_a_search_of_all_earlier_captures(spark):
    rng = np.random.default_rng(5)
    # Made-up captures of pages whose addresses differ in the user's case, the host's case or the port.
    urls = {
        "http://Ann:Pw@a.example/x": "http://Ann:Pw@a.example/x",
        "HTTP://Ann:Pw@A.example:80/x#end": "http://Ann:Pw@a.example/x",
        "http://ann:pw@a.example/x": "http://ann:pw@a.example/x",
        "http://a.example/X@y": "http://a.example/X@y",
        "http://A.example?q=B@C": "http://a.example/?q=B@C",
    }
    rows = []
    for i in range(400):
        status, tag = int(rng.choice([200, 304, 404])), [None, "1", "2"][rng.integers(3)]
        rows.append((i, str(rng.choice(list(urls))), datetime(2026, 1, 1 + int(rng.integers(28))), status, tag and [("etag", tag)], f"body {i}"))
    expect = {}
    for i, url, at, status, tag, _ in rows:
        if status == 304:
            earlier = [(row[2], row[0]) for row in rows if row[3] == 200 and urls[row[1]] == urls[url] and row[2] < at]
            found = max(earlier)[1] if earlier else None
            outcome = "no response" if found is None else "changed" if tag and tag != rows[found][4] else "resolved"
            expect[i] = (urls[url], outcome, found)
    schema = "record_id long, url string, captured_at timestamp, status int, headers array<struct<name: string, value: string>>, body string"
    got = resolve_revisits(spark.createDataFrame(rows, schema).repartition(5)).collect()
    assert {r.record_id: (r.url, r.outcome, r.refers_to) for r in got} == expect
    assert len({outcome for _, outcome, _ in expect.values()}) == 3
