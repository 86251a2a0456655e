"""Curation of labelled records: latest versions, validity, label shift, split.

The latest version of each key is taken with a grouped ``max_by`` rather than
a window: the aggregate runs map-side first, so a key holding a large share of
the rows collapses to one row per task before the shuffle instead of landing
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.functions.splits import split_name, split_u
from yearcast.functions.vectors import _finite

N_FEATURES = 12
# Rejection reasons for a song's latest version, in the order they are tested.
POINT_REASONS = ("no_year", "no_features", "width", "null_value", "not_finite")


def latest_versions(df: DataFrame, key: str = "song_id", order: str = "updated_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Rows sharing ``key`` and ``order`` must be copies of each other.
    """
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_v"))
    return latest.select(key, *[F.col("_v")[c].alias(c) for c in others])


def point_reason(year: Column, features: Column, width: int = N_FEATURES) -> Column:
    """Why a version cannot be used for training, or null when it can."""
    return (
        F.when(year.isNull(), F.lit("no_year"))
        .when(features.isNull(), F.lit("no_features"))
        .when(F.size(features) != F.lit(width), F.lit("width"))
        .when(F.exists(features, lambda x: x.isNull()), F.lit("null_value"))
        .when(~F.forall(features, _finite), F.lit("not_finite"))
    )


def classify_latest(points: DataFrame, width: int = N_FEATURES, columns: list[str] | None = None) -> DataFrame:
    """Latest version per song with a ``reason`` column (null when usable).

    ``columns`` limits the carried columns (song_id, year, features and
    updated_at are always kept) so the scan reads only what is needed.
    """
    if columns is not None:
        base = ["song_id", "year", "features", "updated_at"]
        points = points.select(*base, *[c for c in columns if c not in base])
    latest = latest_versions(points)
    return latest.withColumn("reason", point_reason(F.col("year"), F.col("features"), width))


def shift_label(df: DataFrame, year: str = "year") -> DataFrame:
    """Add ``label = year - offset`` and ``label_offset``, offset = smallest year.

    The offset is a scalar subquery over the same rows: Spark runs it as its
    own small aggregate and inlines the value, without a join.
    """
    offset = df.select(F.min(year)).scalar()
    return df.withColumn("label_offset", offset).withColumn("label", F.col(year) - F.col("label_offset"))


def song_split(song_id: Column, seed: int = 42) -> Column:
    """Split of a song from its key alone."""
    return split_name(split_u(song_id.cast("string"), seed))


def line_split(src_file: Column, line_no: Column, seed: int = 42) -> Column:
    """Split of a delivered line from its file name and line number alone."""
    return split_name(split_u(F.concat(src_file, F.lit(":"), line_no.cast("string")), seed))


def labelled_songs(points: DataFrame) -> DataFrame:
    """Curated songs: latest usable version, shifted label and split.

    Columns: song_id, year, label, label_offset, features, split.
    """
    kept = classify_latest(points, columns=[]).filter(F.col("reason").isNull())
    shifted = shift_label(kept)
    return shifted.select(
        "song_id",
        "year",
        "label",
        "label_offset",
        "features",
        song_split(F.col("song_id")).alias("split"),
    )


def rejected_songs(points: DataFrame) -> DataFrame:
    """Songs whose latest version is unusable: song_id, updated_at, reason."""
    rejected = classify_latest(points, columns=[]).filter(F.col("reason").isNotNull())
    return rejected.select("song_id", "updated_at", "reason")
