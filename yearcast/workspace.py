"""Where jobs write their tables.

Jobs that must persist a result (a labelled table, a quarantine table, a
scored-candidates log) write under the shared folder that the cluster names in
``spark.checkpoint.dir``.  The setting is read from the session; callers that
want another location pass an explicit path instead.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured in the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder or pass an output path"
        )
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job under the shared folder."""
    return os.path.join(shared_dir(spark), "yearcast", f"{name}-{uuid.uuid4().hex}")


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads it back.

    Reading back cuts the lineage: later passes scan the written files instead
    of recomputing the plan, and a lost executor only costs a re-read.
    """
    spark = df.sparkSession
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)
