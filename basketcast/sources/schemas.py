"""Declared schemas of the inputs and of the tables the jobs exchange."""

from pyspark.sql import types as T

BEHAVIOR_LOG = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("behavior", T.IntegerType()),
        T.StructField("geohash", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)
BEHAVIOR_LOG_REQUIRED = ("user_id", "item_id", "behavior", "category_id", "ts")

ITEM_CATALOG = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("geohash", T.StringType()),
        T.StructField("category_id", T.LongType()),
    ]
)
ITEM_CATALOG_REQUIRED = ("item_id", "category_id")

LOG_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

PAIRS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType())])

FEATURES = T.ArrayType(T.FloatType())

USER_FACTORS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("features", FEATURES),
    ]
)
ITEM_FACTORS = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("features", FEATURES)])
CATEGORY_FACTORS = T.StructType([T.StructField("category_id", T.LongType()), T.StructField("features", FEATURES)])

# One side of a factor model: an id and its latent vector.
FACTORS = T.StructType([T.StructField("id", T.LongType()), T.StructField("features", FEATURES)])
