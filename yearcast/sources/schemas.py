"""Declared schemas of the input tables.

Tables are always read with these schemas instead of inferring one, so a
delivery with an unexpected layout fails at the scan rather than deep inside a
job, and Parquet column pruning and filter pushdown apply.
"""

from pyspark.sql import types as T

FEATURES = T.ArrayType(T.DoubleType(), containsNull=True)

SONG_POINTS = T.StructType(
    [
        T.StructField("song_id", T.LongType()),
        T.StructField("year", T.DoubleType()),
        T.StructField("features", FEATURES),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SONG_LINES = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("song_id", T.LongType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("features", FEATURES),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

MODEL_WEIGHTS = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("term", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("label_offset", T.DoubleType()),
    ]
)

TUNING_GRID = T.StructType(
    [
        T.StructField("grid_id", T.StringType()),
        T.StructField("candidate", T.IntegerType()),
        T.StructField("step", T.DoubleType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("tol", T.DoubleType()),
    ]
)

TABLES = {
    "song_points": SONG_POINTS,
    "song_lines": SONG_LINES,
    "score_requests": SCORE_REQUESTS,
    "model_weights": MODEL_WEIGHTS,
    "tuning_grid": TUNING_GRID,
}
