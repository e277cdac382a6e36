"""Shared DuckDB SQL fragments for the reference queries of the campaign jobs.

Views expected: listens, song_artists, notification_clicks, notification_artists.
The hash cohort is CRC-32 of the UTF-8 bytes of the user id, modulo 40, computed with a
table-driven CRC (polynomial 0xEDB88320 = 3988292384) over the id's bytes.
"""

CLEAN_CTES = """
plays AS (
  SELECT * FROM listens
  WHERE user_id IS NOT NULL AND user_id <> '' AND song_id IS NOT NULL AND song_id <> ''
),
credits AS (
  SELECT song_id, artist_id FROM song_artists
  WHERE song_id IS NOT NULL AND song_id <> '' AND artist_id IS NOT NULL AND artist_id <> ''
),
clicks AS (
  SELECT * FROM notification_clicks
  WHERE notification_id IS NOT NULL AND notification_id <> '' AND user_id IS NOT NULL AND user_id <> ''
),
targets AS (
  SELECT notification_id, artist_id FROM notification_artists
  WHERE notification_id IS NOT NULL AND notification_id <> '' AND artist_id IS NOT NULL AND artist_id <> ''
),
pairs AS (SELECT DISTINCT user_id, song_id FROM plays)"""

HASH_COHORT_CTES = """
crc_bits(n, bit, v) AS (
  SELECT range::UBIGINT, 0, range::UBIGINT FROM range(256)
  UNION ALL
  SELECT n, bit + 1, CASE WHEN v & 1 = 1 THEN xor(v >> 1, 3988292384::UBIGINT) ELSE v >> 1 END
  FROM crc_bits WHERE bit < 8
),
crc_table AS (SELECT n, v FROM crc_bits WHERE bit = 8),
crc_ids AS (SELECT DISTINCT user_id, hex(encode(user_id)) AS h FROM plays),
crc_walk(user_id, h, i, c) AS (
  SELECT user_id, h, 0, 4294967295::UBIGINT FROM crc_ids
  UNION ALL
  SELECT w.user_id, w.h, w.i + 1, xor(t.v, w.c >> 8)
  FROM crc_walk w JOIN crc_table t
    ON t.n = (xor(w.c, ('0x' || substr(w.h, 2 * w.i + 1, 2))::UBIGINT) & 255::UBIGINT)
  WHERE w.i < length(w.h) // 2
),
user_cohort AS (
  SELECT user_id, (xor(c, 4294967295::UBIGINT) % 40)::INTEGER AS cohort_id
  FROM crc_walk WHERE i = length(h) // 2
)"""

PROFILE_CTES = """
cohort_pairs AS (SELECT p.user_id, u.cohort_id, p.song_id FROM pairs p JOIN user_cohort u USING (user_id)),
listen_rows AS (
  SELECT cp.user_id, cp.cohort_id, cp.song_id, cr.artist_id
  FROM cohort_pairs cp JOIN credits cr USING (song_id)
),
artist_counts AS (
  SELECT cohort_id, artist_id, count(*) AS listen_count FROM listen_rows GROUP BY cohort_id, artist_id
),
top_artist AS (
  SELECT cohort_id, artist_id AS popular_artist_id FROM (
    SELECT *, row_number() OVER (PARTITION BY cohort_id ORDER BY listen_count DESC, artist_id) AS rn
    FROM artist_counts) WHERE rn = 1
),
merged AS (
  SELECT cohort_id,
         CAST(min(cohort_id) OVER (PARTITION BY popular_artist_id) AS VARCHAR) || '_common' AS merged_cohort_id,
         popular_artist_id
  FROM top_artist
),
profiles AS (
  SELECT DISTINCT l.user_id, m.merged_cohort_id, m.popular_artist_id
  FROM listen_rows l JOIN merged m USING (cohort_id)
),
routes AS (
  SELECT DISTINCT m.merged_cohort_id, m.popular_artist_id, t.notification_id
  FROM merged m JOIN targets t ON t.artist_id = m.popular_artist_id
),
push AS (
  SELECT DISTINCT p.user_id, r.notification_id
  FROM profiles p JOIN routes r USING (merged_cohort_id, popular_artist_id)
),
pushed AS (SELECT notification_id, count(*) AS pushed_count FROM push GROUP BY notification_id),
clicked AS (
  SELECT notification_id, count(*) AS clicked_count FROM (
    SELECT DISTINCT c.notification_id, c.user_id FROM clicks c
    JOIN push p ON p.user_id = c.user_id AND p.notification_id = c.notification_id)
  GROUP BY notification_id
),
ctr AS (
  SELECT a.notification_id, (b.clicked_count::DOUBLE / a.pushed_count::DOUBLE) * 100.0 AS ctr
  FROM pushed a JOIN clicked b USING (notification_id)
)"""

ALL_CTES = "WITH RECURSIVE" + CLEAN_CTES + "," + HASH_COHORT_CTES + "," + PROFILE_CTES

SELECTED_IDS_SQL = "('1000', '1001', '1002', '1003', '1004')"
