"""Jobs that start from text files: any folder depth, pieces of any size, splits by text alone."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from yearcast.operators.numbering import numbered
from yearcast.sources.delivered import read_numbered_lines


def write(root, files):
    for name, text in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(root)


def test_lines_stay_in_their_tasks_while_numbered(spark, tmp_path, capsys):
    path = write(tmp_path / "few", {"a.txt": "x\n" * 50, "b/c.txt": "y\n"})
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    default = spark.conf.get(threshold)
    # As if the files were too large for Spark to expect a small table of pieces.
    spark.conf.set(threshold, "1")
    try:
        numbered_lines = read_numbered_lines(spark, path)
        capsys.readouterr()
        numbered_lines.explain()
    finally:
        spark.conf.set(threshold, default)
    # Dealt out by file and piece, large pieces could meet in one task.
    joins = re.findall(r"\w+Join", capsys.readouterr().out)
    assert joins == ["BroadcastHashJoin"] and numbered_lines.count() == 51


def test_rows_are_numbered_in_order(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("x"), F.lit(1).alias("at")).repartition(7)
    assert [(r.x, r.number) for r in numbered(rows, "x").orderBy("x").collect()] == [(i, i) for i in range(1000)]
    assert numbered(rows.limit(0), "x").count() == 0
