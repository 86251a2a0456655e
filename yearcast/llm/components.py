"""Distributed union-find: connected components of an edge table.

Links are kept as (lo, hi) pairs and turned into stars around the smallest id
of each component.  Every round first hangs each node on the parents of its
neighbours and then ties all smaller neighbours of a node to the smallest of
them, so that even long paths take few rounds.  All state lives in one
checkpointed table of two long columns: nothing is gathered in one task or on
the Spark driver, and no table is broadcast.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(member, root) pairs that connect what a symmetric matrix of links connects.

    A block of n rows gives fewer than n pairs, however many links it holds.
    """
    everyone = np.arange(len(linked))
    root = everyone
    while True:
        smallest = np.minimum(root, np.where(linked, root, len(linked)).min(axis=1, initial=len(linked)))
        smallest = smallest[smallest]
        if (smallest == root).all():
            return everyone[root != everyone], root[root != everyone]
        root = smallest


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component of every node that ``edges`` names, as rows (node, component).

    ``edges`` holds undirected links between long ids; repeated links, links
    of a node to itself and links with a null end are allowed and add nothing.
    ``component`` is the smallest id reachable.  Nodes without a link to
    another node are not returned: they are their own component.
    """
    links = (
        edges.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("lo") < F.col("hi")))
        .distinct()
        .checkpoint()
    )
    while not _are_stars(links):
        links = _tie_neighbours(_lift(links).checkpoint()).checkpoint()
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _are_stars(links: DataFrame) -> bool:
    """Whether every node is either a centre or linked to one centre alone."""
    ends = links.select(F.col("hi").alias("node"), F.lit(1).alias("at")).unionByName(links.select(F.col("lo").alias("node"), F.lit(0).alias("at")))
    return ends.groupBy("node").agg(F.sum("at").alias("above"), F.min("at").alias("centre")).where("above > 1 or (above = 1 and centre = 0)").isEmpty()


def _parents(links: DataFrame) -> DataFrame:
    """The smallest neighbour of every node that has a smaller one."""
    return links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("parent"))


def _lift(links: DataFrame) -> DataFrame:
    """Links whose smaller end is replaced by its own parent, if it has one."""
    parents = _parents(links).hint("merge")
    return links.join(parents, links["lo"] == parents["node"], "left").select(F.coalesce("parent", "lo").alias("lo"), "hi").distinct()


def _tie_neighbours(links: DataFrame) -> DataFrame:
    """Each node linked to its parent, and its other smaller neighbours to that parent too."""
    parents = _parents(links)
    others = links.join(parents.hint("merge"), links["hi"] == parents["node"]).where("lo <> parent").select(F.col("parent").alias("lo"), F.col("lo").alias("hi"))
    return parents.select(F.col("parent").alias("lo"), F.col("node").alias("hi")).unionByName(others).distinct()
