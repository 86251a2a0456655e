"""Readers for the input tables, each a Parquet dataset under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from yearcast.sources import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def song_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_points")


def song_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_lines")


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_requests")


def model_weights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_weights")


def tuning_grid(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tuning_grid")
