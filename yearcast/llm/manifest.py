"""A Merkle manifest of a dataset: one root digest that every document can be checked against.

Each document is a leaf.  The leaves of a source, in order of document id, form
a tree whose nodes have three children; the roots of the sources, in order of
their names, form one more.

A leaf's place comes from counting bits, so documents are never sorted.  The
ids of a source are kept as bitmaps of 32,768 ids each, trimmed to the bytes in
use, beside a directory of how many ids lie in earlier bitmaps.  Places then
key the work: leaves meet in arrays of 19,683 slots, which are nine levels of
the tree, and only one digest per array goes on.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearcast.operators.numbering import numbered

CHILDREN = 3
#: Levels of a tree that one array of slots covers.
LEVELS = 9
#: A bitmap covers this many low bits of an id; every level of the directory covers 20 more.
BITMAP_BITS = 15
DIRECTORY_BITS = 20
DIRECTORY_LEVELS = 2
#: Added to the bitmap numbers of documents without an id, which come first.
WITHOUT_ID = -(1 << 49)

#: The digests beside a node on its way up, lowest level first.
PATH = "array<struct<left: string, right: string>>"


def digest_of(*columns: Column) -> Column:
    """SHA-256 of the columns' texts, each behind its length in bytes, with ``-`` for null."""

    def framed(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def _earlier(counts: DataFrame, levels: int = DIRECTORY_LEVELS) -> DataFrame:
    """How many ids precede each bitmap: (tree, bitmap, before, size) from (tree, bitmap, n).

    No window holds more than the bitmaps below one entry of the directory.
    """
    preceding = lambda *group: F.coalesce(
        F.sum("n").over(Window.partitionBy(*group).orderBy("bitmap").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    if not levels:
        return counts.select("tree", "bitmap", preceding("tree").alias("before"), F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    own = counts.withColumn("entry", F.shiftright("bitmap", DIRECTORY_BITS))
    entries = own.groupBy("tree", F.col("entry").alias("bitmap")).agg(F.sum("n").alias("n"))
    upper = _earlier(entries, levels - 1).select("tree", F.col("bitmap").alias("entry"), F.col("before").alias("above"), "size")
    within = own.select("tree", "entry", "bitmap", preceding("tree", "entry").alias("within"))
    return within.join(upper, ["tree", "entry"]).select("tree", "bitmap", (F.col("within") + F.col("above")).alias("before"), "size")


def leaf_places(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, id, leaf, ...) with each leaf's ``place`` in its tree and the tree's ``size``.

    Leaves without an id precede the others, in order of their digests.
    """
    number = F.coalesce(F.col("id"), F.conv(F.substring("leaf", 1, 15), 16, 10).cast("long"))
    keyed = leaves.select(
        "*",
        (F.shiftright(number, BITMAP_BITS) + F.when(F.col("id").isNull(), WITHOUT_ID).otherwise(0)).alias("bitmap"),
        number.bitwiseAND((1 << BITMAP_BITS) - 1).cast("int").alias("bit"),
    )
    bitmaps = (
        keyed.groupBy("tree", "bitmap")
        .agg(F.bitmap_construct_agg(F.col("bit").cast("long")).alias("bits"), F.min("bit").alias("low"), F.max("bit").alias("high"))
        .selectExpr("tree", "bitmap", "low div 8 AS skipped", "substring(bits, cast(low div 8 AS int) + 1, cast(high div 8 - low div 8 AS int) + 1) AS bits")
        .checkpoint()
    )
    index = bitmaps.join(_earlier(bitmaps.select("tree", "bitmap", F.bitmap_count("bits").alias("n"))), ["tree", "bitmap"])
    byte = F.expr("cast(bit div 8 - skipped AS int)")
    own = F.conv(F.hex(F.substring("bits", byte + 1, F.lit(1))), 16, 10).cast("int")
    lower = F.bit_count(own.bitwiseAND(F.expr("shiftleft(1, bit % 8) - 1")))
    place = F.col("before") + F.bitmap_count(F.substring("bits", F.lit(1), byte)) + lower
    return keyed.join(index, ["tree", "bitmap"]).select(*leaves.columns, place.alias("place"), "size")


def _levels(size: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while CHILDREN**levels < size:
        levels += 1
    return levels


def _filled(table: pa.Table, height: int) -> tuple[list[list[str]], list[int]]:
    """The digests of one array of slots, level by level, and the slot of every row.

    Of several rows with one place, the smallest digest fills the slot.
    """
    place = table.column("place").to_numpy()
    slots = (place - place.min() // CHILDREN**height * CHILDREN**height).tolist()
    filled: list[str | None] = [None] * (max(slots) + 1)
    for slot, digest in zip(slots, table.column("leaf").to_pylist(), strict=True):
        filled[slot] = digest if filled[slot] is None else min(filled[slot], digest)
    levels = [filled]
    for _ in range(min(height, _levels(table.column("size")[0].as_py()))):
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + CHILDREN])) for i in range(0, len(below), CHILDREN)])
    return levels, slots


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _siblings(levels: list[list[str]], slot: int) -> list[dict[str, str]]:
    path = []
    for level in levels[:-1]:
        first = slot // CHILDREN * CHILDREN
        path.append({"left": "".join(level[first:slot]), "right": "".join(level[slot + 1 : first + CHILDREN])})
        slot //= CHILDREN
    return path


def _array_top(table: pa.Table, height: int) -> pa.Table:
    levels, _ = _filled(table, height)
    place = table.column("place")[0].as_py() // CHILDREN**height
    size = -(-table.column("size")[0].as_py() // CHILDREN**height)
    return pa.table({"tree": table.column("tree")[:1], "place": [place], "size": [size], "leaf": levels[-1]})


def _paths(nodes: pa.Table, upper: pa.Table, height: int) -> pa.Table:
    levels, slots = _filled(nodes, height)
    above = upper.column("path")[0].as_py()
    paths = pa.array([_siblings(levels, slot) + above for slot in slots], pa.list_(pa.struct({"left": pa.string(), "right": pa.string()})))
    root = pa.array([upper.column("root")[0].as_py()] * len(slots), pa.string())
    return pa.table({"tree": nodes.column("tree"), "place": nodes.column("place"), "path": paths, "root": root})


def _in_arrays(nodes: DataFrame, height: int):
    return nodes.groupBy("tree", F.expr(f"place div {CHILDREN**height}").alias("slots"))


def _array_paths(nodes: DataFrame, height: int) -> DataFrame:
    """(tree, place, path, root) of every array of slots that ``nodes`` (tree, place, size, leaf) fill."""
    arrays = _in_arrays(nodes.select("tree", "place", "size", "leaf"), height)
    tops = arrays.applyInArrow(lambda table: _array_top(table, height), "tree string, place long, size long, leaf string").checkpoint()
    if tops.where("size > 1").isEmpty():
        return tops.select("tree", "place", F.array().cast(PATH).alias("path"), F.col("leaf").alias("root"))
    return _node_paths(tops, height)


def _node_paths(nodes: DataFrame, height: int) -> DataFrame:
    """(tree, place, path, root) of every node of ``nodes`` (tree, place, size, leaf)."""
    upper = _in_arrays_of(_array_paths(nodes, height))
    found = lambda own, above: _paths(own, above, height)
    return _in_arrays(nodes, height).cogroup(upper).applyInArrow(found, f"tree string, place long, path {PATH}, root string").checkpoint()


def _in_arrays_of(paths: DataFrame):
    return paths.groupBy("tree", F.col("place").alias("slots"))


def _audited(leaves: pa.Table, upper: pa.Table, height: int) -> pa.Table:
    levels, slots = _filled(leaves, height)
    subroot, root = (upper.column(c)[0].as_py() for c in ("subroot", "root"))
    above = upper.column("path")[0].as_py()
    proofs, folded = [], []
    for slot, digest in zip(slots, leaves.column("received").to_pylist(), strict=True):
        path = _siblings(levels, slot) + above
        proofs.append(_digest("".join(step["left"] + step["right"] for step in path)))
        for step in path:
            digest = _digest(step["left"] + digest + step["right"])
        folded.append(digest)
    whole = lambda value: pa.array([value] * len(slots), pa.string())
    columns = [leaves.column(c) for c in ("tree", "id", "leaf")] + [whole(subroot), whole(root), pa.array(proofs, pa.string()), pa.array(folded, pa.string())]
    return pa.table(columns, names=["tree", "id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def audit_documents(
    docs: DataFrame,
    received: dict[str, Column] | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
    levels: int = LEVELS,
) -> DataFrame:
    """The manifest's entry for every row of ``docs``, and whether a received copy agrees with it.

    ``received`` gives the values of fields in the copy, where they may differ
    from those in ``docs``.  Columns: the id and source, ``leaf`` (the digest of
    the fields), ``subroot`` and ``root`` (of the source and of the dataset),
    ``proof_sha256`` (of all digests that lead from the leaf to the root),
    ``folded_root`` (the root that the received copy leads to) and ``verified``
    (whether it is the root).

    Rows without an id come first in their source, rows without a source first
    of all.  Rows of one source that share an id share a place, which the
    smallest of their digests takes: those that differ from it do not verify.
    An empty table gives an empty result.  Other columns are not read.  One
    task reduces so many ``levels`` of a tree at once.
    """
    values = {c: F.col(c) for c in fields}
    leaves = docs.select(
        # The mark keeps a missing name apart from an empty one, and before it.
        F.coalesce(F.concat(F.lit("+"), F.col(source_col).cast("string")), F.lit("")).alias("tree"),
        F.col(id_col).cast("long").alias("id"),
        digest_of(*values.values()).alias("leaf"),
        digest_of(*(values | (received or {})).values()).alias("received"),
    ).checkpoint()
    placed = leaf_places(leaves).checkpoint()
    in_source = _array_paths(placed, levels).checkpoint()
    subroots = numbered(in_source.groupBy("tree").agg(F.first("root").alias("leaf")), "tree", name="place")
    named = subroots.select(F.lit("").alias("tree"), "place", F.lit(subroots.count()).cast("long").alias("size"), "leaf")
    in_dataset = _node_paths(named, levels).select("place", F.col("path").alias("beyond"), F.col("root").alias("dataset_root"))
    upper = in_source.join(subroots.join(in_dataset, "place").select("tree", "beyond", "dataset_root"), "tree").select(
        "tree", "place", F.concat("path", "beyond").alias("path"), F.col("root").alias("subroot"), F.col("dataset_root").alias("root")
    )
    schema = "tree string, id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    audited = _in_arrays(placed, levels).cogroup(_in_arrays_of(upper)).applyInArrow(lambda own, above: _audited(own, above, levels), schema)
    source = F.when(F.col("tree") != "", F.substring("tree", F.lit(2), F.length("tree")))
    return audited.select(
        F.col("id").alias(id_col), source.alias(source_col), "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
