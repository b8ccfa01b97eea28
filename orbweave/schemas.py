"""Declared schemas of the tables the jobs read.

Schemas are declared on read, never inferred, so a file with a missing or
extra column fails or is padded the same way on every run.
"""

from pyspark.sql import types as T

PROFILES = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("country_code", T.IntegerType()),
        T.StructField("hobby", T.StringType()),
    ]
)

FRIENDS = T.StructType(
    [
        T.StructField("friend_rel", T.LongType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("my_friend", T.LongType()),
        T.StructField("since", T.DateType()),
        T.StructField("description", T.StringType()),
    ]
)

ACCESS_LOGS = T.StructType(
    [
        T.StructField("access_id", T.LongType()),
        T.StructField("by_who", T.LongType()),
        T.StructField("what_page", T.LongType()),
        T.StructField("access_type", T.StringType()),
        T.StructField("access_time", T.TimestampNTZType()),
    ]
)

POINTS = T.StructType(
    [
        T.StructField("x", T.LongType()),
        T.StructField("y", T.LongType()),
    ]
)

CENTROID_LINES = T.StructType(
    [
        T.StructField("centroid_set", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

FRIEND_LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLES = {
    "profiles": PROFILES,
    "friends": FRIENDS,
    "access_logs": ACCESS_LOGS,
    "points": POINTS,
    "centroid_lines": CENTROID_LINES,
    "large_centroid_lines": CENTROID_LINES,
    "friend_lines": FRIEND_LINES,
}
