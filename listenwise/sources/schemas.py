"""Declared schemas of the raw inputs. Nothing is ever inferred."""

from pyspark.sql import types as T

LISTENS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("played_at", T.TimestampType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("play_date", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SONG_ARTISTS = T.StructType(
    [T.StructField("song_id", T.StringType()), T.StructField("artist_id", T.StringType())]
)

NOTIFICATION_CLICKS = T.StructType(
    [
        T.StructField("notification_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("clicked_at", T.TimestampType()),
    ]
)

NOTIFICATION_SENDS = T.StructType(
    [
        T.StructField("notification_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)

NOTIFICATION_ARTISTS = T.StructType(
    [T.StructField("notification_id", T.StringType()), T.StructField("artist_id", T.StringType())]
)

EMBEDDINGS = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

BY_NAME = {
    "listens": LISTENS,
    "song_artists": SONG_ARTISTS,
    "notification_clicks": NOTIFICATION_CLICKS,
    "notification_sends": NOTIFICATION_SENDS,
    "notification_artists": NOTIFICATION_ARTISTS,
    "embeddings": EMBEDDINGS,
}
