"""Delivered text files: reading raw lines and writing split folders.

The delivered format is one song per line, the year then the features,
comma-separated, without a header or quoting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``, at any depth: src_file, value.

    A line ends at a line feed, a carriage return or both together.  The file
    name comes from the scan's metadata column, so no per-file listing happens
    on the Spark driver.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(path)
    return df.select(F.col("_metadata.file_path").alias("src_file"), F.col("value"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: src_file, line_no, value.

    ``src_file`` is the path below ``path`` and ``line_no`` counts from 1 in
    each file.  Large files are read in pieces by several tasks: each piece
    counts its lines, and a line's number is its place in its piece after all
    lines of earlier pieces.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    # Written once, so that both uses see the same pieces.
    lines = text.select(
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("row"),
        "value",
    ).checkpoint()
    earlier = Window.partitionBy("src_file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        lines.groupBy("src_file", "piece")
        .agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
        .select("src_file", "piece", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("ahead"))
    )
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    root = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()
    # The scan gives paths as URLs, in which a plus sign stands for itself.
    whole = F.url_decode(F.replace("src_file", F.lit("+"), F.lit("%2B")))
    below = F.substring(whole, F.lit(len(root.rstrip("/")) + 2), F.length(whole))
    # The pieces take less room than Spark's own list of the files, so each task gets them all and no line moves.
    return lines.join(F.broadcast(pieces), ["src_file", "piece"]).select(below.alias("src_file"), (F.col("row") + F.col("ahead")).alias("line_no"), "value")


def delivered_line(year: str = "year", features: str = "features"):
    """The delivered text of a record: year and features, comma-separated.

    Doubles are written with Spark's cast to string, the shortest decimal
    form that reads back as the same value.
    """
    fields = F.concat(F.array(F.col(year).cast("string")), F.transform(F.col(features), lambda x: x.cast("string")))
    return F.array_join(fields, ",")


def write_text_lines(labelled: DataFrame, target: str, by: str = "split", values: tuple[str, ...] = ()) -> dict[str, int]:
    """Write one text folder per value of ``by`` under ``target`` (``<by>=<value>``).

    A single partitioned write produces all folders; mode ``overwrite``
    replaces the folders of a previous run.  Those of ``values`` without a line
    get an empty folder.  Returns lines written per value.
    """
    out = labelled.select(F.col(by), delivered_line().alias("value"))
    out.write.mode("overwrite").partitionBy(by).text(target)
    counts = labelled.groupBy(by).count().collect()
    written = {r[by]: int(r["count"]) for r in counts}
    for value in set(values) - set(written):
        out.select("value").limit(0).write.mode("overwrite").text(split_folder(target, value, by))
    return written


def split_folder(target: str, split: str, by: str = "split") -> str:
    """Folder holding the lines of one split written by ``write_text_lines``."""
    return os.path.join(target, f"{by}={split}")
