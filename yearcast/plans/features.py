"""Feature jobs over the curated songs: element access, subsets, totals,
interactions, centring and per-position statistics.

Per-position statistics are computed as one aggregate with a column per
position (``features[j]`` for each ``j``) and then unpivoted, instead of
exploding every row into 12 rows: the aggregate runs map-side and the scan
reads each vector once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearcast.functions import vectors
from yearcast.operators.moments import Moments, moment_sums
from yearcast.plans.common import curated_songs

N_FEATURES = 12


def _unpivot_positions(agg: DataFrame, keys: list[str], fields: dict[str, str], d: int = N_FEATURES) -> DataFrame:
    """Turn columns ``<field><j>`` into rows (keys..., pos, field...)."""
    structs = [
        F.struct(F.lit(j).alias("pos"), *[F.col(f"{prefix}{j}").alias(name) for name, prefix in fields.items()])
        for j in range(d)
    ]
    return agg.select(*keys, F.inline(F.array(*structs)))


def feature_element(spark: SparkSession, folder: str, j: int = 2) -> DataFrame:
    """One feature by 0-based position for every curated song (null outside 0..11)."""
    songs = curated_songs(spark, folder)
    return songs.select("song_id", "split", vectors.feature_element(F.col("features"), j).alias("value"))


def feature_subset(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The first ``k`` features of every curated song, label and split kept."""
    songs = curated_songs(spark, folder)
    return songs.select("song_id", "label", "split", vectors.feature_subset(F.col("features"), k).alias("features"))


def row_feature_total(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the 12 feature values of every curated song."""
    songs = curated_songs(spark, folder)
    return songs.select("song_id", "split", vectors.row_total(F.col("features")).alias("total"))


def feature_totals_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Column sums of each feature position per split, with the split's size."""
    songs = curated_songs(spark, folder)
    agg = songs.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col("features")[j]).alias(f"t{j}") for j in range(N_FEATURES)],
    )
    out = _unpivot_positions(agg, ["split", "n"], {"total": "t"})
    return out.select("split", F.col("pos").cast("int"), "total", "n")


def first_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` training songs with the smallest song_id, ranked from 1.

    ``orderBy(...).limit(n)`` runs as a per-task top-n followed by a merge of
    at most n rows per task; the ranking window sees only those n rows.
    """
    songs = curated_songs(spark, folder)
    top = songs.filter(F.col("split") == "train").select("song_id", "label", "features").orderBy("song_id").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("song_id")).cast("int").alias("rank"), "song_id", "label", "features"
    )


def two_way_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Features followed by all 144 ordered pairwise products (156 values)."""
    songs = curated_songs(spark, folder)
    return songs.select(
        "song_id", "label", "split", vectors.two_way_interactions(F.col("features")).alias("features")
    )


def centre_features(spark: SparkSession, folder: str) -> DataFrame:
    """Subtract the training mean of each feature position from every song.

    The 12 means are one scalar subquery (an array) over the train rows, so
    validation and test rows never affect them.
    """
    songs = curated_songs(spark, folder)
    means = (
        songs.filter(F.col("split") == "train")
        .select(F.array(*[F.avg(F.col("features")[j]) for j in range(N_FEATURES)]))
        .scalar()
    )
    centred = F.array(*[F.col("features")[j] - means[j] for j in range(N_FEATURES)])
    return songs.select("song_id", "label", "split", centred.alias("features"))


def feature_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, population standard deviation and range per position."""
    songs = curated_songs(spark, folder)
    aggs = [F.count(F.lit(1)).alias("n")]
    for j in range(N_FEATURES):
        x = F.col("features")[j]
        aggs += [
            F.avg(x).alias(f"mean{j}"),
            F.stddev_pop(x).alias(f"sd{j}"),
            F.min(x).alias(f"min{j}"),
            F.max(x).alias(f"max{j}"),
        ]
    agg = songs.agg(*aggs)
    out = _unpivot_positions(
        agg, ["n"], {"mean": "mean", "stddev": "sd", "min_value": "min", "max_value": "max"}
    )
    return out.select(F.col("pos").cast("int"), "n", "mean", "stddev", "min_value", "max_value")


def feature_label_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of each feature position with the label (train rows).

    Null when the feature or the label has no variance.
    """
    songs = curated_songs(spark, folder).filter(F.col("split") == "train")
    aggs = []
    for j in range(N_FEATURES):
        x = F.col("features")[j]
        r = F.corr(x, F.col("label"))
        ok = (F.var_pop(x) > 0) & (F.var_pop("label") > 0)
        aggs.append(F.when(ok & ~F.isnan(r), r).alias(f"r{j}"))
    out = _unpivot_positions(songs.agg(*aggs), [], {"r": "r"})
    return out.select(F.col("pos").cast("int"), "r")


def gram_rows(m: Moments, d: int = N_FEATURES) -> list[tuple]:
    """Rows (i, j, mean of z_i z_j, n) for z = features, 1, label."""
    n = m.n
    z: list[tuple] = [("x", (j,)) for j in range(d)] + [("x", ()), ("y", ())]
    rows = []
    for i in range(len(z)):
        for j in range(i, len(z)):
            (ki, ti), (kj, tj) = z[i], z[j]
            if ki == "y" and kj == "y":
                s = m.values.get("yy", 0.0)
            elif kj == "y":
                s = m._ym(ti)
            else:
                s = m._m(ti + tj)
            rows.append((i, j, (s / n) if n else None, n))
    return rows


def feature_gram_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Second moments of (features, 1, label) over the training songs: 105 rows.

    One aggregate over the train rows produces every sum; the matrix is
    assembled from that single row.
    """
    songs = curated_songs(spark, folder).filter(F.col("split") == "train")
    row = moment_sums(songs, degree=2).collect()
    m = Moments.from_row(row[0], N_FEATURES, 2) if row else Moments.empty(N_FEATURES, 2)
    return spark.createDataFrame(gram_rows(m), "i int, j int, value double, n bigint")


def approx_feature_histograms(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate decile boundaries of every feature position.

    One aggregate of 12 ``percentile_approx`` sketches; each sketch has a
    bounded size, so the cost does not depend on how values are distributed.
    """
    songs = curated_songs(spark, folder)
    ks = list(range(1, 10))
    qs = [k / 10 for k in ks]
    agg = songs.agg(
        *[F.percentile_approx(F.col("features")[j], qs, accuracy).alias(f"q{j}") for j in range(N_FEATURES)]
    )
    structs = [
        F.struct(F.lit(j).alias("pos"), F.lit(k).alias("k"), F.col(f"q{j}")[k - 1].alias("value"))
        for j in range(N_FEATURES)
        for k in ks
    ]
    return agg.select(F.inline(F.array(*structs))).select(
        F.col("pos").cast("int"), F.col("k").cast("int"), F.col("value").cast("double")
    )
