"""Numbering rows in order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ``monotonically_increasing_id`` numbers the rows of a partition in this many bits.
ROW_BITS = 33


def numbered(rows: DataFrame, *order: Column | str, name: str = "number") -> DataFrame:
    """``rows`` with their number, from 0, in the order of the given columns.

    Rows are sorted in ranges, each range counts its rows, and only these
    counts, one per range, are added up in one place.  Rows that are equal in
    all given columns are numbered in any order.
    """
    taken = {c.lower() for c in rows.columns}
    at = next(f"at{'_' * i}" for i in range(len(taken) + 1) if f"at{'_' * i}" not in taken)
    # Written once: sorting again could draw other ranges.
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(at, F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col(at), ROW_BITS)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(part.alias("part"))
        .count()
        .select(F.col("part").alias("numbered_part"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("numbered_before"))
    )
    number = F.col("numbered_before") + F.col(at).bitwiseAND((1 << ROW_BITS) - 1)
    return ranged.join(F.broadcast(offsets), part == F.col("numbered_part")).select(*[ranged[c] for c in rows.columns], number.alias(name))
