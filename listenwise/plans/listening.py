"""Listening, click and data-quality reports over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenwise.operators import activity, features, quality
from listenwise.operators.user_index import extend_user_index, read_user_index
from listenwise.plans.sql_common import CLEAN_CTES
from listenwise.session import work_path
from listenwise.sources.tables import Tables

_WITH = "WITH" + CLEAN_CTES
_COUNTS = _WITH + ",\ncounts AS (SELECT user_id, song_id, count(*) AS frequency FROM plays GROUP BY user_id, song_id)"


def play_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Plays per user and song: the implicit rating behind the taste vectors."""
    return features.play_counts(Tables(spark, root).plays)


PLAY_COUNTS_SQL = _COUNTS + "\nSELECT user_id, song_id, frequency FROM counts"


def index_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Dense user index, most distinct songs first: the row ids of the user-by-song matrix."""
    return features.index_users(features.play_counts(Tables(spark, root).plays))


INDEX_USERS_SQL = _WITH + """
SELECT user_id, (row_number() OVER (ORDER BY n DESC, user_id) - 1)::INTEGER AS user_index
FROM (SELECT user_id, count(*) AS n FROM pairs GROUP BY user_id)"""


def extend_user_index_job(spark: SparkSession, root: str) -> DataFrame:
    """A lasting user index after two loads: the plays received until a week before the latest, then all plays."""
    plays, index = Tables(spark, root).plays, work_path(spark, "user-index")
    latest = plays.agg(F.max("received_at")).scalar()
    week = 7 * 24 * 3_600_000_000
    extend_user_index(features.play_counts(plays.where(F.unix_micros("received_at") <= F.unix_micros(latest) - week)), index, load=1)
    extend_user_index(features.play_counts(plays), index, load=2)
    return read_user_index(spark, index)


EXTEND_USER_INDEX_SQL = _WITH + """,
early AS (SELECT * FROM plays WHERE received_at <= (SELECT max(received_at) FROM plays) - INTERVAL 168 HOURS),
first_load AS (
  SELECT user_id, row_number() OVER (ORDER BY count(DISTINCT song_id) DESC, user_id) - 1 AS i FROM early GROUP BY user_id
),
second_load AS (
  SELECT user_id, (SELECT count(*) FROM first_load) + row_number() OVER (ORDER BY count(DISTINCT song_id) DESC, user_id) - 1 AS i
  FROM plays WHERE user_id NOT IN (SELECT user_id FROM first_load) GROUP BY user_id
)
SELECT user_id, i::INTEGER AS user_index, 1 AS first_load FROM first_load
UNION ALL SELECT user_id, i::INTEGER, 2 FROM second_load"""


def index_songs_job(spark: SparkSession, root: str) -> DataFrame:
    """Dense song index, most distinct listeners first: the column ids of the matrix."""
    return features.index_songs(features.play_counts(Tables(spark, root).plays))


INDEX_SONGS_SQL = _WITH + """
SELECT song_id, (row_number() OVER (ORDER BY n DESC, song_id) - 1)::INTEGER AS song_index
FROM (SELECT song_id, count(*) AS n FROM pairs GROUP BY song_id)"""


def user_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    """Users mapped back from an assignment made on user indexes (index modulo 40 here)."""
    from listenwise.operators.models import user_cohorts

    users = features.index_users(features.play_counts(Tables(spark, root).plays))
    assignment = users.select("user_index", (F.col("user_index") % 40).cast("int").alias("cohort_id"))
    return user_cohorts(users, assignment)


USER_COHORTS_SQL = _WITH + """
SELECT user_id, ((row_number() OVER (ORDER BY n DESC, user_id) - 1) % 40)::INTEGER AS cohort_id
FROM (SELECT user_id, count(*) AS n FROM pairs GROUP BY user_id)"""


def user_song_matrix_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Size and sparsity of the user-by-song play matrix."""
    return features.user_song_matrix_stats(features.play_counts(Tables(spark, root).plays))


USER_SONG_MATRIX_STATS_SQL = _COUNTS + """
SELECT count(DISTINCT user_id) AS users, count(DISTINCT song_id) AS songs, count(*) AS pairs,
       coalesce(sum(frequency), 0)::BIGINT AS plays,
       count(*)::DOUBLE / (count(DISTINCT user_id)::DOUBLE * count(DISTINCT song_id)::DOUBLE) AS density,
       max(frequency) AS max_pair_frequency
FROM counts"""


def song_popularity_job(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners and whether it has credits, per played song."""
    t = Tables(spark, root)
    return activity.song_popularity(features.play_counts(t.plays), t.song_artists)


SONG_POPULARITY_SQL = _WITH + """
SELECT p.song_id, count(*) AS plays, count(DISTINCT p.user_id) AS listeners,
       p.song_id IN (SELECT song_id FROM song_artists WHERE artist_id IS NOT NULL AND artist_id <> ''
                     AND song_id IS NOT NULL) AS credited
FROM plays p GROUP BY p.song_id"""


def artist_reach_job(spark: SparkSession, root: str) -> DataFrame:
    """Listeners, plays and songs played per credited artist."""
    t = Tables(spark, root)
    return activity.artist_reach(features.play_counts(t.plays), t.credits)


ARTIST_REACH_SQL = _WITH + """
SELECT c.artist_id, count(DISTINCT p.user_id) AS listeners, count(*) AS plays,
       count(DISTINCT p.song_id) AS songs_played
FROM plays p JOIN (SELECT DISTINCT song_id, artist_id FROM credits) c USING (song_id)
GROUP BY c.artist_id"""


def top_songs_per_artist_job(spark: SparkSession, root: str) -> DataFrame:
    """Each artist's three songs with most distinct listeners."""
    t = Tables(spark, root)
    return activity.top_songs_per_artist(features.play_counts(t.plays), t.credits, 3)


TOP_SONGS_PER_ARTIST_SQL = _WITH + """,
s AS (SELECT song_id, count(DISTINCT user_id) AS listeners, count(*) AS plays FROM plays GROUP BY song_id),
r AS (SELECT c.artist_id, s.song_id, s.listeners, s.plays,
             row_number() OVER (PARTITION BY c.artist_id ORDER BY s.listeners DESC, s.plays DESC, s.song_id) AS rank
      FROM s JOIN (SELECT DISTINCT song_id, artist_id FROM credits) c USING (song_id))
SELECT artist_id, rank::INTEGER AS rank, song_id, listeners, plays FROM r WHERE rank <= 3"""


def user_artist_affinity_job(spark: SparkSession, root: str) -> DataFrame:
    """Per user and artist: credited songs heard and their plays."""
    t = Tables(spark, root)
    return activity.user_artist_affinity(features.play_counts(t.plays), t.credits)


USER_ARTIST_AFFINITY_SQL = _COUNTS + """
SELECT k.user_id, c.artist_id, count(*) AS songs, sum(k.frequency)::BIGINT AS plays
FROM counts k JOIN credits c USING (song_id)
GROUP BY k.user_id, c.artist_id"""


def user_activity_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per user: plays, songs, first and last play and active days."""
    return activity.user_activity_summary(Tables(spark, root).plays)


USER_ACTIVITY_SUMMARY_SQL = _WITH + """
SELECT user_id, count(*) AS plays, count(DISTINCT song_id) AS songs,
       min(played_at) AS first_played_at, max(played_at) AS last_played_at,
       count(DISTINCT play_date) AS active_days
FROM plays GROUP BY user_id"""


def daily_listening_job(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners and songs per day of play."""
    return activity.daily_listening(Tables(spark, root).plays)


DAILY_LISTENING_SQL = _WITH + """
SELECT play_date, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs
FROM plays GROUP BY play_date"""


def late_listens_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Per day: reports, late reports and the largest delay in seconds."""
    return activity.late_listens_by_day(Tables(spark, root).listens)


LATE_LISTENS_BY_DAY_SQL = """
SELECT play_date, count(*) AS report_rows, count(*) FILTER (WHERE d > 3600) AS late_rows,
       max(d) AS max_delay_seconds
FROM (SELECT play_date,
             floor((epoch_us(received_at) - epoch_us(played_at)) / 1000000.0)::BIGINT AS d
      FROM listens WHERE played_at IS NOT NULL AND play_date IS NOT NULL)
GROUP BY play_date"""


def heavy_listeners_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten users with most plays and their share, to spot shared devices."""
    return activity.heavy_listeners(Tables(spark, root).plays, 10)


HEAVY_LISTENERS_SQL = _WITH + """
SELECT rank::INTEGER AS rank, user_id, plays, share FROM (
  SELECT user_id, n AS plays, n::DOUBLE / (sum(n) OVER ())::DOUBLE AS share,
         row_number() OVER (ORDER BY n DESC, user_id) AS rank
  FROM (SELECT user_id, count(*) AS n FROM plays GROUP BY user_id))
WHERE rank <= 10"""


def users_without_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Users who shaped the cohorts but get no profile because no song they played has credits."""
    t = Tables(spark, root)
    return activity.users_without_profile(features.play_counts(t.plays), t.credits)


USERS_WITHOUT_PROFILE_SQL = _WITH + """
SELECT user_id, count(*) AS plays, count(DISTINCT song_id) AS songs FROM plays
WHERE user_id NOT IN (SELECT p.user_id FROM pairs p JOIN credits c USING (song_id))
GROUP BY user_id"""


def orphan_songs_job(spark: SparkSession, root: str) -> DataFrame:
    """Played songs without credits, with plays and listeners."""
    t = Tables(spark, root)
    return activity.orphan_songs(features.play_counts(t.plays), t.credits)


ORPHAN_SONGS_SQL = _WITH + """
SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM plays
WHERE song_id NOT IN (SELECT song_id FROM credits)
GROUP BY song_id"""


def first_clicks_job(spark: SparkSession, root: str) -> DataFrame:
    """Per user and notification: first click time and number of clicks."""
    return activity.first_clicks(Tables(spark, root).clicks)


FIRST_CLICKS_SQL = _WITH + """
SELECT notification_id, user_id, min(clicked_at) AS first_clicked_at, count(*) AS clicks
FROM clicks GROUP BY notification_id, user_id"""


def clicks_per_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and distinct clickers per notification and UTC day."""
    return activity.clicks_per_day(Tables(spark, root).clicks)


CLICKS_PER_DAY_SQL = _WITH + """
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(clicked_at) / 86400000000.0) AS INTEGER) AS click_date,
       notification_id, count(*) AS click_rows, count(DISTINCT user_id) AS clickers
FROM clicks WHERE clicked_at IS NOT NULL
GROUP BY ALL"""


def listens_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the play log failing each validation check."""
    return quality.listens_quality_report(Tables(spark, root).listens)


LISTENS_QUALITY_REPORT_SQL = """
SELECT * FROM (
  SELECT 'missing_user' AS check_name, count(*) FILTER (WHERE user_id IS NULL OR user_id = '') AS failing_rows FROM listens
  UNION ALL SELECT 'missing_song', count(*) FILTER (WHERE song_id IS NULL OR song_id = '') FROM listens
  UNION ALL SELECT 'missing_time', count(*) FILTER (WHERE played_at IS NULL) FROM listens
  UNION ALL SELECT 'padded_id', count(*) FILTER (WHERE (user_id IS NOT NULL AND (user_id LIKE ' %' OR user_id LIKE '% '))
                                         OR (song_id IS NOT NULL AND (song_id LIKE ' %' OR song_id LIKE '% '))) FROM listens
  UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM listens) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listens))
  UNION ALL SELECT 'late_row', count(*) FILTER (WHERE played_at IS NOT NULL
                                         AND epoch_us(received_at) - epoch_us(played_at) > 3600000000) FROM listens
)"""


def credits_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the credit table failing each validation check, and multi-artist songs."""
    return quality.credits_quality_report(Tables(spark, root).song_artists)


CREDITS_QUALITY_REPORT_SQL = """
SELECT * FROM (
  SELECT 'missing_song' AS check_name, count(*) FILTER (WHERE song_id IS NULL OR song_id = '') AS failing_rows FROM song_artists
  UNION ALL SELECT 'missing_artist', count(*) FILTER (WHERE artist_id IS NULL OR artist_id = '') FROM song_artists
  UNION ALL SELECT 'padded_id', count(*) FILTER (WHERE (song_id IS NOT NULL AND (song_id LIKE ' %' OR song_id LIKE '% '))
                                         OR (artist_id IS NOT NULL AND (artist_id LIKE ' %' OR artist_id LIKE '% '))) FROM song_artists
  UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM song_artists)
                                   - (SELECT count(*) FROM (SELECT DISTINCT * FROM song_artists))
  UNION ALL SELECT 'multi_artist_song', count(*) FROM (
    SELECT song_id FROM song_artists
    WHERE song_id IS NOT NULL AND song_id <> '' AND artist_id IS NOT NULL AND artist_id <> ''
    GROUP BY song_id HAVING count(DISTINCT artist_id) >= 2)
)"""


def clicks_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the click log failing each validation check."""
    t = Tables(spark, root)
    return quality.clicks_quality_report(t.notification_clicks, t.notification_artists)


CLICKS_QUALITY_REPORT_SQL = """
SELECT * FROM (
  SELECT 'missing_notification' AS check_name,
         count(*) FILTER (WHERE notification_id IS NULL OR notification_id = '') AS failing_rows FROM notification_clicks
  UNION ALL SELECT 'missing_user', count(*) FILTER (WHERE user_id IS NULL OR user_id = '') FROM notification_clicks
  UNION ALL SELECT 'missing_time', count(*) FILTER (WHERE clicked_at IS NULL) FROM notification_clicks
  UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM notification_clicks)
                                   - (SELECT count(*) FROM (SELECT DISTINCT * FROM notification_clicks))
  UNION ALL SELECT 'unknown_notification', count(*) FROM notification_clicks
    WHERE notification_id IS NOT NULL AND notification_id <> ''
      AND notification_id NOT IN (SELECT notification_id FROM notification_artists WHERE notification_id IS NOT NULL)
)"""


def similar_artists_by_listeners_job(spark: SparkSession, root: str) -> DataFrame:
    """For each artist, the five artists sharing most listeners (exact)."""
    from listenwise.operators.similarity import similar_artists_by_listeners

    t = Tables(spark, root)
    return similar_artists_by_listeners(features.play_counts(t.plays), t.credits, 5)


SIMILAR_ARTISTS_BY_LISTENERS_SQL = _WITH + """,
ua AS (SELECT DISTINCT p.user_id, c.artist_id FROM pairs p JOIN credits c USING (song_id)),
shared AS (
  SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*) AS shared_listeners
  FROM ua a JOIN ua b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id
  GROUP BY a.artist_id, b.artist_id
)
SELECT artist_id, rank::INTEGER AS rank, similar_artist_id, shared_listeners FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY shared_listeners DESC, similar_artist_id) AS rank
  FROM shared) WHERE rank <= 5"""
