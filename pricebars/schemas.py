"""Declared schemas of the input tables.

Every reader passes one of these, so nothing is inferred: a symbol such as
``0013`` stays text and timestamps keep one meaning whatever the files hold.
"""

from pyspark.sql import types as T

UNIVERSE = T.StructType(
    [
        T.StructField("company_name", T.StringType()),
        T.StructField("symbol", T.StringType()),
    ]
)

PORTFOLIOS = T.StructType(
    [
        T.StructField("portfolio", T.StringType()),
        T.StructField("symbols", T.ArrayType(T.StringType())),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("defined_at", T.TimestampType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("portfolio", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

BARS = T.StructType(
    [
        T.StructField("portfolio", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("t", T.LongType()),
        T.StructField("o", T.DoubleType()),
        T.StructField("h", T.DoubleType()),
        T.StructField("l", T.DoubleType()),
        T.StructField("c", T.DoubleType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("vw", T.DoubleType()),
        T.StructField("n", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

BAR_COLUMNS = [f.name for f in BARS.fields]

# Fields of one element of a response's ``results`` array, in bar column order.
RESULT_FIELDS = [
    ("t", "bigint"),
    ("o", "double"),
    ("h", "double"),
    ("l", "double"),
    ("c", "double"),
    ("v", "double"),
    ("vw", "double"),
    ("n", "bigint"),
]
