"""Jobs that write: reruns, empty splits, restarts with other parameters; text files as input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from yearcast.operators.model import LinearModel
from yearcast.operators.scoring import error_sums
from yearcast.plans import  stored_models
from yearcast.sources.delivered import split_folder, write_text_lines


def line(year: int, first: float = 0.5) -> str:
    """A made-up song line with 12 features."""
    return ",".join(map(str, [year, first, *range(1, 12)]))


def test_empty_split_gets_a_folder(spark, tmp_path):
    rows = spark.createDataFrame([("train", 1990.0, [1.0])], "split string, year double, features array<double>")
    assert write_text_lines(rows, str(tmp_path / "out"), values=("train", "test")) == {"train": 1}
    assert spark.read.text(split_folder(str(tmp_path / "out"), "test")).count() == 0


def test_written_predictions_are_those_of_the_run(spark, sf0001, tmp_path):
    out = str(tmp_path / "predictions")
    first = stored_models.score_and_write_predictions(spark, sf0001, out)
    n = first.count()
    # A date that an earlier run wrote.
    old = first.limit(1).withColumn("request_date", F.lit("1999-01-01").cast("date"))
    old.write.mode("append").partitionBy("request_date").parquet(out)
    assert stored_models.score_and_write_predictions(spark, sf0001, out).count() == n
    assert spark.read.parquet(out).count() == n + 1


@pytest.mark.parametrize("copies", [1, 100])
def test_errors_do_not_depend_on_the_number_of_models(spark, copies):
    rows = [(1.0, [1.0, 2.0]), (2.0, [3.0, 1.0]), (3.0, None), (4.0, [1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "label double, features array<double>")
    models = {("wide", i): LinearModel([1.0, 0.5]) for i in range(copies)}
    models |= {("narrow", i): LinearModel([2.0]) for i in range(copies * 2)}
    found = error_sums(df, models)[()]
    assert {found[k] for k in found if k[0] == "wide"} == {(2, 3.25)}
    assert {found[k] for k in found if k[0] == "narrow"} == {(1, 4.0)}
