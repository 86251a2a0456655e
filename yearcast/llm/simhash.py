"""SimHash near-duplicates, searched through Golay-code indices.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
the text's word shingles.  Two fingerprints link when they differ in at most
two bits.  The search cuts fingerprints into three segments.  Two errors
always leave one segment intact whose cyclic successor has at most one error,
so each fingerprint gets keys of an exact segment plus a Golay index of the
next one; fingerprints that share a key are compared bit by bit.

A key shared by many different fingerprints is not paired up.  Its
fingerprints meet through midpoints instead: two fingerprints are at most two
bits apart exactly when some value is at most one bit from both.  That finds
the same components with work in proportion to the number of fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.llm import golay
from yearcast.llm.components import connected_components

HASH_SEED = 42
#: Segments as (lowest bit, bits); the last one is padded with zeros for the code.
SEGMENTS = ((41, 23), (18, 23), (0, 18))
MAX_DISTANCE = 2
#: Keys with more fingerprints than this are searched through midpoints.
CROWDED_KEY = 32
#: Shingles hashed at a time, which bounds memory for very long texts.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text.

    A-Z are lower-cased, words are separated by ASCII white space and every
    run of ``shingle_words`` words counts as often as it occurs.  A shorter
    text is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], spaces + 1))[: len(words) - size + 1].tolist()
    ends = np.concatenate((spaces, [len(joined)]))[size - 1 :].tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        until = at + SHINGLES_AT_ONCE
        hashes = b"".join([digest(joined[s:e], HASH_SEED) for s, e in zip(starts[at:until], ends[at:until], strict=True)])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)), np.uint64, len(batch))
        yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "bits"])


def fuzzy_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs such that fingerprints at most two bits apart share a key."""
    parts = [(bits.view(np.uint64) >> np.uint64(low)).astype(np.int64) & ((1 << size) - 1) for low, size in SEGMENTS]
    rows, keys = [], []
    for i, exact in enumerate(parts):
        row, index = golay.codeword_indices(parts[(i + 1) % len(parts)])
        rows.append(row)
        keys.append((i << 40) | (exact[row] << 12) | index)
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = batch.column(0).to_numpy()
        rows, keys = fuzzy_keys(bits)
        yield pa.record_batch([pa.array(keys), pa.array(bits[rows])], names=["key", "bits"])


def _links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most two bits apart."""
    keyed = prints.select("bits").mapInArrow(_keyed, "key long, bits long").checkpoint()
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    grouped = keyed.join(shared, "key")
    few = grouped.where(F.col("n") <= CROWDED_KEY)
    other = few.select("key", F.col("bits").alias("b"))
    compared = (
        few.select("key", F.col("bits").alias("a"))
        .join(other, "key")
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE))
        .select("a", "b")
    )
    crowded = grouped.where(F.col("n") > CROWDED_KEY).select("bits").distinct()
    masks = F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)])
    near = crowded.select(F.col("bits").alias("a"), F.explode(masks).alias("mask")).select(
        "a", F.col("a").bitwiseXOR(F.col("mask")).alias("midpoint")
    )
    first = near.groupBy("midpoint").agg(F.min("a").alias("b"))
    through = near.join(first, "midpoint").where("a <> b").select("a", "b")
    return compared.unionByName(through)


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle_words: int = 3) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints at most two bits apart, the row itself included.  Null texts
    count as empty; all texts without words share fingerprint zero, which
    links like any other.  Rows without an id take part in links but never
    give a component its id unless it has no other.  Repeated rows and ids
    each give their row.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.encode(F.col(text_col), "UTF-8").alias("text"))
    marked = texts.mapInArrow(partial(_fingerprints, shingle_words=shingle_words), "doc_id long, bits long").checkpoint()
    prints = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = connected_components(_links(prints)).select(F.col("node").alias("bits"), F.col("component"))
    grouped = prints.join(linked, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(smallest, "component").select("bits", "component_id")
    return marked.join(groups, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
