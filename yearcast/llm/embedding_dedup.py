"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector a key of concatenated random hyperplane signs and
sorts all vectors of a label by it.  Similar vectors share leading signs and
land close together, so each pass compares a vector only with its neighbours:
the order is cut into tiles, and a task compares one tile with itself and the
next.  Verified links of all passes are united into components.  Links of a
vector all lie in its component, so they are then counted there, in blocks.

The first number of passes follows from the table's size as if vectors were
spread evenly.  Where they are crowded, more of them share a key's leading signs
and neighbours may lie too far apart.  So each vector's chance of having missed
a partner is measured from the keys around it, and vectors that may have missed
one go on among themselves: through more passes, or compared pair by pair where
that is less work.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.llm.components import connected_components, spanning_links

TILE = 512
KEY_BITS = 62
#: Passes made at a time.
MOST_PASSES = 24
#: Vectors per block where all pairs are compared.
BLOCK = 2048


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Rows of unit length in double precision."""
    rows = np.array(vectors.to_pylist(), dtype=np.float64)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def _partitions(df: DataFrame) -> int:
    """Partitions for stages with few rows but much work per row."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Distinct (label, size, vector) that can link, with the smallest id and the number of rows."""
    v = F.col("vector")
    finite = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).cast("string").alias("label"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & v.isNotNull())
        .where(finite & F.exists(v, lambda x: x != 0))
        .groupBy("label", F.size(v).alias("size"), "vector")
        .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    )


def _same_sign(cosine: float) -> float:
    """Probability that a random hyperplane has two vectors on one side."""
    return 1 - math.acos(cosine) / math.pi


def passes_needed(rows: int, cosine: float, miss: float) -> int:
    """Passes after which a pair at the threshold has been missed with probability ``miss``."""
    meets = _same_sign(cosine) ** max(1.0, math.log2(max(2, rows) / TILE))
    return max(4, math.ceil(math.log(miss) / math.log(1 - min(meets, 0.99))))


def _linked(group: pa.Table, cosine: float) -> pa.Table:
    """Links that connect what is similar in a group, fewer than it has vectors."""
    found = [np.zeros((2, 0), dtype=np.int64)]
    node = group.column("node").to_numpy()
    kind = [f"{label}/{size}" for label, size in zip(group.column("label").to_pylist(), group.column("size").to_pylist(), strict=True)]
    kinds = np.array(kind)
    for value in set(kind):
        at = np.flatnonzero(kinds == value)
        unit = _matrix(group.column("vector").take(pa.array(at)))
        member, root = spanning_links(unit @ unit.T >= cosine)
        found.append(node[at][np.stack([member, root])])
    a, b = np.concatenate(found, axis=1)
    return pa.table({"a": a, "b": b})


def _log_missed(tiles: DataFrame, cosine: float) -> DataFrame:
    """(node, gain): logarithm of the chance that a vector missed a partner at the threshold in all passes.

    A vector meets all of its own and the two adjacent tiles.  Its partner is
    there if both share one more leading sign than the vector shares with the
    nearest keys beyond.
    """
    key = F.struct("pass", "kind", "key")
    ends = tiles.groupBy("tile").agg(F.min_by(key, "rank").alias("first"), F.max_by(key, "rank").alias("last")).checkpoint()
    after = ends.select((F.col("tile") - 2).alias("tile"), F.col("first").alias("after"))
    before = ends.select((F.col("tile") + 2).alias("tile"), F.col("last").alias("before"))

    def signs(beyond: str) -> Column:
        differs = F.col("key").bitwiseXOR(F.col(f"{beyond}.key"))
        same_order = (F.col(f"{beyond}.pass") == F.col("pass")) & (F.col(f"{beyond}.kind") == F.col("kind"))
        return F.when(same_order, KEY_BITS + 1 - F.when(differs == 0, 0).otherwise(F.length(F.bin(differs)))).otherwise(0)

    needed = F.greatest(signs("after"), signs("before"))
    meets = F.when(needed > KEY_BITS, 0.0).otherwise(F.least(F.pow(F.lit(_same_sign(cosine)), needed), F.lit(1 - 1e-9)))
    return tiles.join(after, "tile", "left").join(before, "tile", "left").groupBy("node").agg(F.sum(F.log1p(-meets)).alias("gain"))


def _window_links(nodes: DataFrame, passes: int, cosine: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Links between neighbours in each pass's order, at most one per vector, tile and pass; and ``_log_missed``."""

    def keys(batches):
        for batch in batches:
            unit = [np.array(v, dtype=np.float64) for v in batch.column(1).to_pylist()]
            signs = np.zeros((len(unit), passes), dtype=np.int64)
            for size in {len(v) for v in unit}:
                at = [i for i, v in enumerate(unit) if len(v) == size]
                planes = np.random.default_rng([seed, size]).normal(size=(size, passes * KEY_BITS))
                bits = (np.stack([unit[i] for i in at]) @ planes > 0).reshape(len(at), passes, KEY_BITS)
                signs[at] = bits @ (1 << np.arange(KEY_BITS - 1, -1, -1))
            yield pa.record_batch([batch.column(0), pa.array(signs.tolist(), pa.list_(pa.int64()))], names=["node", "keys"])

    keyed = nodes.select("node", "vector").mapInArrow(keys, "node long, keys array<long>")
    ordered = (
        nodes.select("node", "label", "size")
        .join(keyed, "node")
        .select("node", "label", "size", F.posexplode("keys").alias("pass", "key"))
        .repartitionByRange(_partitions(nodes), "pass", "label", "size", "key", "node")
        .sortWithinPartitions("pass", "label", "size", "key", "node")
        .select("node", "pass", F.xxhash64("label", "size").alias("kind"), "key", F.monotonically_increasing_id().alias("place"))
        .checkpoint()
    )
    # One number per partition turns places into ranks without gaps.
    part = F.shiftright("place", 33)
    ends = sorted((r["part"], r["n"]) for r in ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect())
    before, offsets = 0, {}
    for number, n in ends:
        offsets[number] = before
        before += n
    offset = F.element_at(F.create_map(*[F.lit(x) for pair in offsets.items() for x in pair]), part) if offsets else F.lit(0)
    rank = offset + F.col("place").bitwiseAND((1 << 33) - 1)
    tiles = ordered.select("node", "pass", "kind", "key", rank.alias("rank"), F.floor(rank / TILE).alias("tile"))

    links = (
        tiles.select("node", "pass", F.explode(F.array(F.col("tile"), F.col("tile") - 1)).alias("tile"))
        .join(nodes.select("node", "label", "size", "vector"), "node")
        .repartition(_partitions(nodes), "pass", "tile")
        .groupBy("pass", "tile")
        .applyInArrow(lambda group: _linked(group, cosine), "a long, b long")
    )
    return links, _log_missed(tiles, cosine)


def _all_links(nodes: DataFrame, cosine: float) -> DataFrame:
    """Links found by comparing every pair of vectors of a label, in blocks of about ``BLOCK``."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    facing = F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.struct(F.least(i, own).alias("i"), F.greatest(i, own).alias("j")))
    return (
        nodes.join(nodes.groupBy("label", "size").agg(F.count(F.lit(1)).alias("members")), ["label", "size"])
        .select("node", "label", "size", "vector", F.explode(facing).alias("pair"))
        .repartition(_partitions(nodes), "label", "size", "pair")
        .groupBy("label", "size", "pair")
        .applyInArrow(lambda group: _linked(group, cosine), "a long, b long")
    )


def _largest(nodes: DataFrame) -> int:
    """Vectors of the most frequent label and size."""
    return nodes.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0


def _find_links(nodes: DataFrame, cosine: float, miss: float, seed: int) -> DataFrame:
    """Links that connect all similar vectors, but for pairs missed with probability ``miss`` at most."""
    open_nodes = nodes.withColumn("missed", F.lit(0.0))
    passes, links = passes_needed(_largest(nodes), cosine, miss), None
    while True:
        found, gains = _window_links(open_nodes, passes, cosine, seed)
        found = found.checkpoint()
        links = found if links is None else links.unionByName(found)
        open_nodes = (
            open_nodes.join(gains, "node")
            .withColumn("missed", F.col("missed") + F.col("gain"))
            .where(F.col("missed") > math.log(miss))
            .select(*nodes.columns, "missed", (F.col("gain") / passes).alias("per_pass"))
            .checkpoint()
        )
        missed, per_pass = open_nodes.agg(F.avg("missed"), F.avg("per_pass")).first()
        if missed is None:
            return links
        more = (math.log(miss) - missed) / per_pass if per_pass else math.inf
        # A pass copies each vector twice, a comparison of all pairs once per block.
        if _largest(open_nodes) / BLOCK <= 2 * max(1.0, more):
            return links.unionByName(_all_links(open_nodes, cosine).checkpoint())
        open_nodes, passes, seed = open_nodes.drop("per_pass"), min(MOST_PASSES, max(1, math.ceil(more))), seed + 1


def _count_links(nodes: DataFrame, cosine: float) -> DataFrame:
    """(node, links): rows of other vectors linked to each vector, counted within components.

    A component is cut into blocks of about ``TILE`` vectors; each task compares
    two blocks and returns one number per vector.
    """
    members = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / TILE).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    # Small components share a group, so that there are fewer groups than components.
    bundle = F.when(blocks == 1, F.pmod(F.xxhash64("component"), F.lit(_partitions(nodes) * 4))).otherwise(F.col("component"))

    def count(group: pa.Table) -> pa.Table:
        node, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
        component, block = group.column("component").to_numpy(), group.column("own").to_numpy()
        across = group.column("i")[0].as_py() != group.column("j")[0].as_py()
        links = np.zeros(len(node), dtype=np.int64)
        order = np.argsort(component, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(component[order])) + 1):
            unit = _matrix(group.column("vector").take(pa.array(at)))
            linked = unit @ unit.T >= cosine
            np.fill_diagonal(linked, False)
            if across:
                linked &= block[at][:, None] != block[at][None, :]
            links[at] = linked @ copies[at]
        return pa.table({"node": node, "links": links})

    facing = F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.struct(F.least(i, F.col("own")).alias("i"), F.greatest(i, F.col("own")).alias("j")))
    return (
        nodes.join(members, "component")
        .withColumn("own", own)
        .select("node", "component", "copies", "vector", "own", (blocks > 1).alias("large"), bundle.alias("bundle"), F.explode(facing).alias("pair"))
        .select("*", "pair.i", "pair.j")
        .repartition(_partitions(nodes), "large", "bundle", "i", "j")
        .groupBy("large", "bundle", "i", "j")
        .applyInArrow(count, "node long, links long")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    *,
    cosine: float = 0.93,
    miss: float = 1e-3,
    seed: int = 42,
) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id, kept.

    Vectors link when their labels are equal and their cosine, in double
    precision, is at least ``cosine``.  ``n_links`` counts the other rows a row
    is linked to, ``component_id`` is the smallest id reachable, and ``kept``
    marks the row that has it.  Vectors that are null or zero, hold a null or
    non-finite component or have no label link with nothing; neither do rows
    without an id.  Vectors of different lengths never link.  Repeated rows
    are copies of each other.  An empty table gives an empty result.
    """
    nodes = usable_vectors(vectors, id_col, vector_col, label_col).checkpoint()
    found = connected_components(_find_links(nodes, cosine, miss, seed)).select("node", "component")
    placed = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint()
    counted = placed.join(_count_links(placed, cosine), "node", "left").select(
        "label", "vector", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).cast("string").alias("label")
    )
    known = F.when(F.col("vec_id").isNotNull(), F.lit(True))
    return rows.join(counted, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce(F.when(known, F.col("links")), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.when(known, F.col("component")), F.col("vec_id")).alias("component_id"),
        F.coalesce(~known | F.col("component").isNull() | (F.col("component") == F.col("vec_id")), F.lit(True)).alias("kept"),
    )
