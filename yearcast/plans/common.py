"""Shared pieces of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yearcast.functions.splits import SPLIT_NAMES
from yearcast.operators.curate import labelled_songs
from yearcast.sources import tables
from yearcast.workspace import fresh_dir


def output_dir(spark: SparkSession, output: str | None, name: str) -> str:
    """The caller's output folder, or a fresh one under the shared folder."""
    return output if output else fresh_dir(spark, name)


def curated_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Curated labelled songs of the ``song_points`` table under ``folder``."""
    return labelled_songs(tables.song_points(spark, folder))


def split_frame(spark: SparkSession) -> DataFrame:
    """The three split names with their report order (a fixed three-row table)."""
    schema = T.StructType([T.StructField("split", T.StringType()), T.StructField("_order", T.IntegerType())])
    return spark.createDataFrame([(s, i) for i, s in enumerate(SPLIT_NAMES)], schema)


def all_splits(spark: SparkSession, per_split: DataFrame) -> DataFrame:
    """Left-join a per-split aggregate onto the three split names.

    Splits with no rows still get a row (with nulls).  Both sides have at most
    three rows.
    """
    return split_frame(spark).join(F.broadcast(per_split), "split", "left").orderBy("_order").drop("_order")


def baseline_by_split(spark: SparkSession, labelled: DataFrame) -> DataFrame:
    """Error of predicting the training mean label, for each of the three splits.

    Columns: split, n, train_mean, rmse.  The training mean is a scalar
    subquery; the per-split errors are one grouped aggregate.
    """
    m = labelled.filter(F.col("split") == "train").select(F.avg("label")).scalar()
    per_split = labelled.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("label") - m, 2))).alias("rmse"),
    )
    joined = all_splits(spark, per_split)
    return joined.select(
        "split",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        m.alias("train_mean"),
        F.col("rmse"),
    )
