"""How far a distribution has moved: exact gaps between cumulative shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Group number of the reference values.
REFERENCE = -1


def distribution_gaps(samples: DataFrame, reference: DataFrame) -> DataFrame:
    """(group, pos, gap): how far each group of ``samples`` (group, pos, value) is from ``reference`` (pos, value).

    The gap is the largest absolute difference, over all numbers, between the
    shares of values up to that number (the two-sample Kolmogorov-Smirnov
    distance).  Groups are numbers from 0.  Values are counted, then sorted in
    ranges; each range continues the counts of those below it, so no position is
    sorted in one task.  Positions without reference values are left out.
    """
    both = samples.select("pos", "value", F.col("group").cast("long").alias("group")).unionByName(reference.select("pos", "value", F.lit(REFERENCE).cast("long").alias("group")))
    counted = both.groupBy("pos", "value", "group").agg(F.count(F.lit(1)).alias("n"))
    ranged = counted.repartitionByRange("pos", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    of_reference = F.when(F.col("group") == REFERENCE, F.col("n")).otherwise(0)

    # A few rows per range: how many values lie below it, and how many there are in all.
    own = ranged.groupBy("pos", "part", "group").agg(F.sum("n").alias("n"))
    below = lambda *by: F.coalesce(F.sum("n").over(Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = lambda *by: F.sum("n").over(Window.partitionBy(*by))
    expected = (
        own.groupBy("pos", "part")
        .agg(F.sum(of_reference).alias("n"))
        .select("pos", "part", below("pos").alias("reference_before"), total("pos").alias("reference_total"))
        .where("reference_total > 0")
    )
    ranges = own.select("pos", "part", "group", below("pos", "group").alias("before"), total("pos", "group").alias("total")).join(expected, ["pos", "part"])

    # Between two values of a group its share stands still while the reference's
    # rises, so the gap is largest at one of the group's values or just below it.
    upto = ranged.select(
        "pos",
        "part",
        "group",
        "n",
        F.sum("n").over(Window.partitionBy("pos", "part", "group").orderBy("value")).alias("own"),
        F.sum(of_reference).over(Window.partitionBy("pos", "part").orderBy("value")).alias("expected"),
        F.sum(of_reference).over(Window.partitionBy("pos", "part", "value")).alias("expected_here"),
    ).where(F.col("group") != REFERENCE)
    at = F.expr("abs((before + own) / total - (reference_before + expected) / reference_total)")
    just_below = F.expr("abs((before + own - n) / total - (reference_before + expected - expected_here) / reference_total)")
    return upto.join(F.broadcast(ranges), ["pos", "part", "group"]).groupBy("group", "pos").agg(F.max(F.greatest(at, just_below)).alias("gap"))
