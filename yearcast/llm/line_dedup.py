"""Fuzzy line deduplication by MinHash over character shingles.

Lines that say nearly the same in different documents, such as menus, notices
and quoted passages, are reduced to one.  Each line gets a MinHash signature
of its character shingles, cut into bands; lines that share a band are
candidates.  Candidates are verified by the exact Jaccard similarity of their
shingle sets, verified links are joined by distributed union-find, and of each
component the first line in document order stays.

Within a band every line is first compared with one common partner.  Most
groups are then one component, and only groups that still hold several have
their remaining pairs compared.  Small groups do so pair by pair.  Large ones,
such as thousands of variants of one passage, are cut into slices; each task
compares two slices as matrices and returns no more links than it has lines.

Tables of lines grow with the corpus, so they are joined by merging; none is
broadcast, which would take memory on the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearcast.llm.components import connected_components, spanning_links

#: Characters whose shingles are hashed at a time; fits the processor's cache.
CHARACTERS_AT_ONCE = 1 << 16
#: Pairs of lines compared at a time; a pair's number takes 12 bits.
PAIRS_AT_ONCE = 1 << 12
LINE_END = "\n"
#: Any character that is not white space in Unicode's sense.
NOT_BLANK = r"(?U)\S"
#: Bands with more lines than this are compared as slices of about ``SLICE`` lines.
SMALL_BAND = 48
SLICE = 512
#: Distinct shingles per matrix product.
SHINGLES_AT_ONCE = 1 << 13


def _shingle_hashes(lines: list[str], shingle: int, factor: np.uint32 | np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, line after line, and how many each line has.

    Lines have ``shingle`` characters or more; hashes are as wide as ``factor``.
    """
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    count = lengths - shingle + 1
    last = len(codes) - shingle + 1
    hashes = np.zeros(last, dtype=factor.dtype)
    for i in range(shingle):
        hashes *= factor
        hashes += codes[i : i + last]
    # Only shingles that lie within one line remain.
    starts = np.cumsum(count) - count
    return hashes[np.arange(count.sum()) + np.repeat(np.cumsum(lengths) - lengths - starts, count)], count


def _smallest_hashes(lines: list[str], shingle: int, hashes: int) -> np.ndarray:
    """The smallest value of each hash function over each line's shingles, as a (lines, hashes) array."""
    found, count = _shingle_hashes(lines, shingle, np.uint32(0x01000193))
    starts = np.cumsum(count) - count
    found ^= found >> np.uint32(16)
    found *= np.uint32(0x85EBCA6B)
    found ^= found >> np.uint32(13)
    factors = np.random.default_rng(7).integers(1, 1 << 31, hashes, dtype=np.uint64) | 1
    return np.stack([np.minimum.reduceat(found * np.uint32(factor), starts) for factor in factors], axis=1)


def _band_keys(lines: list[str], shingle: int, bands: int, rows: int) -> np.ndarray:
    """Band keys of each line as a (lines, bands) array; lines have ``shingle`` characters or more.

    Long lines are hashed in pieces that overlap by all but one character of a shingle.
    """
    first = np.cumsum([0, *(max(1, -(-(len(line) - shingle + 1) // CHARACTERS_AT_ONCE)) for line in lines)])
    if first[-1] == len(lines):
        smallest = _smallest_hashes(lines, shingle, bands * rows)
    else:
        pieces = (line[at : at + CHARACTERS_AT_ONCE + shingle - 1] for line in lines for at in range(0, len(line) - shingle + 1, CHARACTERS_AT_ONCE))
        smallest = np.minimum.reduceat(np.concatenate([_smallest_hashes([piece], shingle, bands * rows) for piece in pieces]), first[:-1])
    keys = np.zeros((len(lines), bands), dtype=np.uint64)
    for i in range(bands * rows):
        band = keys[:, i // rows]
        mixed = band ^ (band >> np.uint64(29)) ^ smallest[:, i].astype(np.uint64) ^ np.uint64(i)
        keys[:, i // rows] = mixed * np.uint64(0x9E3779B97F4A7C15)
    return keys.view(np.int64)


def _signed_lines(batches: Iterator[pa.RecordBatch], shingle: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    def signed(lines: list[str]) -> pa.RecordBatch:
        ids = np.fromiter((xxhash.xxh64_intdigest(line.encode("utf-8", "replace"), 42) for line in lines), np.uint64, len(lines))
        keys = _band_keys(lines, shingle, bands, rows)
        return pa.record_batch([pa.array(keys.ravel()), pa.array(np.repeat(ids.view(np.int64), bands))], names=["band", "line"])

    for batch in batches:
        fresh = {line for text in batch.column(0).to_pylist() if text for line in text.split(LINE_END) if len(line) >= shingle}
        pending, size = [], 0
        for line in fresh:
            pending.append(line)
            size += len(line)
            if size >= CHARACTERS_AT_ONCE:
                yield signed(pending)
                pending, size = [], 0
        if pending:
            yield signed(pending)


def jaccard(a: list[str], b: list[str], shingle: int) -> np.ndarray:
    """Similarity of the sets of character shingles of ``a[i]`` and ``b[i]``, for up to 4,096 pairs.

    Shingles are told apart by 52 bits of their hashes.
    """

    def shingles(lines: list[str]) -> np.ndarray:
        hashes, count = _shingle_hashes(lines, shingle, np.uint64(0x9E3779B97F4A7C15))
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        pair = np.repeat(np.arange(len(lines), dtype=np.uint64), count)
        found = np.sort((pair << np.uint64(52)) | (hashes >> np.uint64(12)))
        return found[np.append(True, found[1:] != found[:-1])]

    def per_pair(found: np.ndarray) -> np.ndarray:
        return np.bincount((found >> np.uint64(52)).astype(np.int64), minlength=len(a))

    x, y = shingles(a), shingles(b)
    both = np.sort(np.concatenate([x, y]))
    common = per_pair(both[1:][both[1:] == both[:-1]])
    return common / (per_pair(x) + per_pair(y) - common)


def _similar(batches: Iterator[pa.RecordBatch], shingle: int, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = np.cumsum(pc.add(pc.utf8_length(batch.column(2)), pc.utf8_length(batch.column(3))).to_numpy())
        at = 0
        while at < len(batch):
            until = int(np.searchsorted(size, (size[at - 1] if at else 0) + CHARACTERS_AT_ONCE))
            part = batch.slice(at, min(max(until - at, 1), PAIRS_AT_ONCE))
            alike = jaccard(part.column(2).to_pylist(), part.column(3).to_pylist(), shingle) >= least
            yield part.select(["a", "b"]).filter(pa.array(alike))
            at += len(part)


def similar_lines(lines: list[str], shingle: int, least: float) -> np.ndarray:
    """Matrix that says which lines reach a Jaccard similarity with which."""
    sets = [{line[i : i + shingle] for i in range(len(line) - shingle + 1)} for line in lines]
    number: dict[str, int] = {}
    column = np.fromiter((number.setdefault(x, len(number)) for s in sets for x in s), np.int64)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, len(number), SHINGLES_AT_ONCE):
        here = slice(*np.searchsorted(column, [first, first + SHINGLES_AT_ONCE]))
        has = np.zeros((len(sets), SHINGLES_AT_ONCE), dtype=np.float32)
        has[row[here], column[here] - first] = 1.0
        common += has @ has.T
    size = np.array([len(s) for s in sets], dtype=np.float32)
    return common >= least * (size[:, None] + size[None, :] - common) - 1e-3


def _slice_links(group: pa.Table, shingle: int, least: float) -> pa.Table:
    line = group.column("line").to_numpy()
    member, root = spanning_links(similar_lines(group.column("words").to_pylist(), shingle, least))
    return pa.table({"a": line[member], "b": line[root]})


def _line_id(line: Column) -> Column:
    return F.xxhash64(line)


def _verified(pairs: DataFrame, texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Those (a, b) whose lines reach the similarity."""
    first = texts.select(F.col("line").alias("a"), F.col("words").alias("a_words"))
    second = texts.select(F.col("line").alias("b"), F.col("words").alias("b_words"))
    both = pairs.distinct().join(first.hint("merge"), "a").join(second.hint("merge"), "b").select("a", "b", "a_words", "b_words")
    return both.mapInArrow(partial(_similar, shingle=shingle, least=similarity), "a long, b long").checkpoint()


def line_components(
    docs: DataFrame,
    text_col: str = "text",
    *,
    similarity: float = 0.8,
    shingle: int = 8,
    bands: int = 7,
    rows: int = 3,
) -> DataFrame:
    """(node, component) of every line that is similar to a different one.

    Lines are named by the 64-bit hash of their text.  Lines shorter
    than a shingle have none to compare.
    """
    sign = partial(_signed_lines, shingle=shingle, bands=bands, rows=rows)
    text = docs.select(F.col(text_col).cast("string").alias("text"))
    in_band = Window.partitionBy("band")
    members = (
        text.mapInArrow(sign, "band long, line long")
        .select("band", "line", F.min("line").over(in_band).alias("partner"), F.max("line").over(in_band).alias("last"))
        .where("partner <> last")
        .select("band", "line", "partner")
        .distinct()
        .checkpoint()
    )
    texts = (
        text.select(F.explode(F.split("text", LINE_END)).alias("words"))
        .where(F.length("words") >= shingle)
        .withColumn("line", _line_id(F.col("words")))
        .join(members.select("line").distinct().hint("merge"), "line", "left_semi")
        .dropDuplicates(["line"])
        .checkpoint()
    )
    links = _verified(members.where("line <> partner").select(F.col("line").alias("a"), F.col("partner").alias("b")), texts, shingle, similarity)
    found = connected_components(links)
    placed = members.join(found.hint("merge"), members["line"] == found["node"], "left").select(
        "band", "line", "partner", F.coalesce("component", "line").alias("component")
    ).checkpoint()
    split = (
        placed.groupBy("band")
        .agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count(F.lit(1)).alias("n"))
        .where("x <> y")
        .select("band", "n")
    )
    apart = placed.join(split.hint("merge"), "band").checkpoint()
    few = apart.where((F.col("n") <= SMALL_BAND) & (F.col("line") != F.col("partner")))
    other = few.select("band", F.col("line").alias("b"), F.col("component").alias("b_component"))
    rest = few.withColumnRenamed("line", "a").join(other.hint("merge"), "band").where("a < b and component <> b_component").select("a", "b")
    slices = F.ceil(F.col("n") / SLICE).cast("int")
    own = F.pmod(F.col("line"), slices).cast("int")
    facing = F.transform(F.sequence(F.lit(0), slices - 1), lambda i: F.struct(F.least(i, own).alias("i"), F.greatest(i, own).alias("j")))

    def linked(group: pa.Table) -> pa.Table:
        return _slice_links(group, shingle, similarity)

    in_slices = (
        apart.where(F.col("n") > SMALL_BAND)
        .select("band", "line", F.explode(facing).alias("slices"))
        .join(texts.hint("merge"), "line")
        # Few rows but much work: a given number of partitions keeps them apart.
        .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "band", "slices")
        .groupBy("band", "slices")
        .applyInArrow(linked, "a long, b long")
    )
    more = _verified(rest, texts, shingle, similarity).unionByName(in_slices).checkpoint()
    if more.isEmpty():
        return found
    return connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **parameters) -> DataFrame:
    """The rows of ``docs`` with repeated lines taken out of their texts.

    Lines are what line feeds separate.  Of equal lines, and of lines linked by
    a similarity of 0.8 or more, directly or through others, the first stays.
    Documents are ordered by id, those without an id come last, and rows that
    share an id are ordered by a hash of their texts; of rows equal in both, one
    keeps its lines and the others lose them.  Lines too short for a shingle
    repeat only equal ones; blank lines stay everywhere.  All columns and rows
    are kept, whatever their names; null texts stay null, and a text may become
    empty.  ``parameters`` are those of ``line_components``.
    """
    components = line_components(docs, text_col, **parameters)
    text = F.col(text_col).cast("string")
    # Two hashes name a row by its id and text, so that no copy of the table needs to be numbered.
    named = [F.xxhash64(F.col(id_col).isNull(), F.col(id_col), text).alias("name"), F.hash(text, F.col(id_col)).alias("proof")]
    lines = (
        # Rows are named before their lines are taken apart, or every line would hash the whole text again.
        docs.select(F.col(id_col).alias("id"), *named, text.alias("text"))
        .select("id", "name", "proof", F.posexplode(F.split("text", LINE_END)).alias("at", "words"))
        .where(F.col("words").rlike(NOT_BLANK))
        .select("id", "name", "proof", "at", _line_id(F.col("words")).alias("line"))
    )
    found = components.hint("merge")
    placed = lines.join(found, lines["line"] == found["node"], "left").select(
        "id", "name", "proof", "at", F.coalesce("component", "line").alias("component")
    ).checkpoint()
    place = F.struct(F.col("id").isNull().alias("without_id"), "id", "name", "proof", "at")
    # Most lines stand alone; only the others are ordered.
    several = placed.groupBy("component").count().where("count > 1").select("component")
    repeated = placed.join(several.hint("merge"), "component").checkpoint()
    kept = repeated.groupBy("component").agg(F.min(place).alias("kept"))
    gone = (
        repeated.join(kept.hint("merge"), "component")
        .where(~place.eqNullSafe(F.col("kept")))
        .groupBy("name", "proof")
        .agg(F.collect_set("at").alias("gone"))
    )
    copy = F.row_number().over(Window.partitionBy("name", "proof").orderBy("name"))
    whole = docs.select(*named, F.struct("*").alias("row")).join(gone.hint("merge"), ["name", "proof"], "left").withColumn("copy", copy)
    own = F.col("row").getField(text_col).cast("string")
    left = F.filter(F.split(own, LINE_END), lambda _, i: ~F.array_contains("gone", i))
    blank = F.filter(F.split(own, LINE_END), lambda line: ~line.rlike(NOT_BLANK))
    cleaned = F.when(F.col("copy") > 1, F.array_join(blank, LINE_END)).when(F.col("gone").isNull(), own).otherwise(F.array_join(left, LINE_END))
    return whole.select(F.col("row").withField(text_col, cleaned).alias("row")).select("row.*")
