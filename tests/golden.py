"""A tiny hand-checked campaign: eight users with fixed cohorts (ids are made up)."""

from pyspark.sql import types as T

ACTIVITY = [("u1", "s1"), *[("u1", "s3")] * 5, ("u2", "s2"), ("u3", "s1"), ("u4", "s2"), ("u4", "s5"),
            ("u5", "s4"), ("u6", "s5"), ("u6", "s6"), ("u7", "s9"), ("u8", "s7")]
SONG_ARTISTS = [("s1", "A"), ("s2", "A"), ("s3", "B"), ("s4", "B"), ("s4", "C"), ("s5", "C"),
                ("s6", "D"), ("s6", "D"), ("s7", "E")]
NOTIFICATION_ARTISTS = [("101", "A"), ("102", "A"), ("102", "B"), ("103", "D"), ("104", "C")]
CLICKS = [("101", "u1"), ("101", "u1"), ("101", "u5"), ("102", "u2"), ("102", "u5"), ("103", "u7"), ("104", "u4")]
COHORTS = [("u1", 2), ("u2", 2), ("u3", 10), ("u4", 10), ("u5", 5), ("u6", 7), ("u7", 7), ("u8", 10)]
IDS = ["101", "104"]


def frames(spark):
    plays = spark.createDataFrame(ACTIVITY, "user_id string, song_id string")
    credits = spark.createDataFrame(SONG_ARTISTS, "song_id string, artist_id string")
    targets = spark.createDataFrame(NOTIFICATION_ARTISTS, "notification_id string, artist_id string")
    clicks = spark.createDataFrame(CLICKS, "notification_id string, user_id string")
    cohorts = spark.createDataFrame(COHORTS, T.StructType([T.StructField("user_id", T.StringType()),
                                                           T.StructField("cohort_id", T.IntegerType())]))
    return plays, credits, targets, clicks, cohorts
