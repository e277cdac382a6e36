"""Campaign jobs with hash cohorts: cohort profiles, routes, push lists and click-through.

``HashCohortCampaign`` wires the operators for one folder of tables, with every user in
the model-free hash cohort (CRC-32 of the id modulo 40). Each ``*_job(spark, root)``
returns one of its tables. The reference SQL beside each job states the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenwise.functions.ids import HASH_COHORT_BUCKETS, hash_cohort
from listenwise.operators import metrics, profiles, targeting
from listenwise.operators.features import play_counts
from listenwise.operators.routes import similar_artist_routes
from listenwise.session import materialize
from listenwise.plans.sql_common import ALL_CTES, SELECTED_IDS_SQL
from listenwise.sources.tables import Tables

# Notifications whose audiences and rates are reported in detail.
SELECTED_NOTIFICATIONS = ("1000", "1001", "1002", "1003", "1004")


class Campaign:
    """All campaign tables for one set of inputs, built lazily and shared between steps.

    ``plays``, ``credits``, ``clicks`` and ``targets`` are the complete-row inputs. With
    ``cohorts`` = None every user is in its hash cohort (a column expression, no join);
    otherwise ``cohorts`` is a ``(user_id, cohort_id)`` table of at most ``max_cohorts``
    distinct cohorts. ``materialize_steps`` writes the shared intermediate tables once, so
    every export of one run reads the same rows and nothing upstream is recomputed.
    """

    def __init__(self, plays: DataFrame, credits: DataFrame, clicks: DataFrame, targets: DataFrame,
                 ids: Sequence[str] = SELECTED_NOTIFICATIONS, cohorts: DataFrame | None = None,
                 max_cohorts: int = HASH_COHORT_BUCKETS, materialize_steps: bool = False):
        self.plays = plays
        self.credits = credits
        self.clicks = clicks
        self.targets = targets
        self.ids = tuple(str(i) for i in ids)
        self.cohorts = cohorts
        self.buckets = max_cohorts
        self.materialize_steps = materialize_steps

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name) if self.materialize_steps else df

    @cached_property
    def counts(self) -> DataFrame:
        return play_counts(self.plays)

    @cached_property
    def pairs(self) -> DataFrame:
        pairs = profiles.distinct_pairs(self.counts)
        if self.cohorts is None:
            pairs = profiles.with_hash_cohorts(pairs, self.buckets)
        else:
            pairs = profiles.with_cohorts(pairs, self.cohorts)
        return self._keep(pairs, "cohort-pairs")

    @cached_property
    def listens(self) -> DataFrame:
        return profiles.cohort_listens(self.pairs, self.credits)

    @cached_property
    def artist_counts(self) -> DataFrame:
        return profiles.cohort_artist_counts(self.pairs, self.credits)

    @cached_property
    def top(self) -> DataFrame:
        return profiles.cohort_top_artist(self.artist_counts)

    @cached_property
    def merged(self) -> DataFrame:
        # At most one row per cohort, used by both the profiles and the routes: written once
        # so the aggregation over all user-song pairs behind it is not planned twice.
        return materialize(profiles.merge_cohorts(self.top), "merged-cohorts")

    @cached_property
    def profiles(self) -> DataFrame:
        if not self.materialize_steps and "merged" not in self.__dict__:
            # The merged cohorts read the pairs, too: all plays are then aggregated once.
            self.pairs = materialize(self.pairs, "cohort-pairs")
        return self._keep(profiles.user_profiles(self.pairs, self.credits, self.merged, self.buckets),
                          "user-profiles")

    @cached_property
    def routes(self) -> DataFrame:
        return targeting.cohort_notifications(self.merged, self.targets)

    @cached_property
    def push_rows(self) -> DataFrame:
        return targeting.push_targets(self.profiles, self.routes)

    @cached_property
    def pushes(self) -> DataFrame:
        return self.push_rows.select("user_id", "notification_id")

    @cached_property
    def outcomes(self) -> DataFrame:
        return metrics.campaign_outcomes(self.profiles, self.routes, self.clicks)

    @cached_property
    def ctr(self) -> DataFrame:
        # one row per clicked notification; both rate exports read the same rows
        return self._keep(metrics.click_through_rate(self.outcomes), "click-through")

    @cached_property
    def selected_ctr(self) -> DataFrame:
        return metrics.selected_ctr(self.ctr, self.ids)

    @cached_property
    def listener_audience(self) -> DataFrame:
        return targeting.listener_audience(self.pairs, self.credits, self.targets, self.ids)

    @cached_property
    def cohort_audience(self) -> DataFrame:
        return targeting.cohort_audience(self.profiles, self.routes, self.ids)


class HashCohortCampaign(Campaign):
    """The campaign of one folder of raw tables, every user in its hash cohort."""

    def __init__(self, spark: SparkSession, root: str, ids: Sequence[str] = SELECTED_NOTIFICATIONS,
                 buckets: int = HASH_COHORT_BUCKETS, materialize_steps: bool = False):
        self.tables = Tables(spark, root)
        t = self.tables
        super().__init__(t.plays, t.credits, t.clicks, t.targets, ids, None, buckets, materialize_steps)


def cohort_listens_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct user-song pair with the user's hash cohort and every credit row of the song."""
    return HashCohortCampaign(spark, root).listens


COHORT_LISTENS_SQL = ALL_CTES + "\nSELECT user_id, cohort_id, song_id, artist_id FROM listen_rows"


def cohort_artist_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Listen rows per cohort and artist: the popularity measure behind the top artist."""
    return HashCohortCampaign(spark, root).artist_counts


COHORT_ARTIST_COUNTS_SQL = ALL_CTES + "\nSELECT cohort_id, artist_id, listen_count FROM artist_counts"


def cohort_top_artist_job(spark: SparkSession, root: str) -> DataFrame:
    """The single most popular artist of each cohort (ties to the smallest artist id)."""
    return HashCohortCampaign(spark, root).top


COHORT_TOP_ARTIST_SQL = ALL_CTES + "\nSELECT cohort_id, popular_artist_id FROM top_artist"


def top_artists_per_cohort_job(spark: SparkSession, root: str) -> DataFrame:
    """The five most popular artists of each cohort with their rank."""
    return profiles.top_artists_per_cohort(HashCohortCampaign(spark, root).artist_counts, 5)


TOP_ARTISTS_PER_COHORT_SQL = ALL_CTES + """
SELECT cohort_id, rank::INTEGER AS rank, artist_id, listen_count FROM (
  SELECT *, row_number() OVER (PARTITION BY cohort_id ORDER BY listen_count DESC, artist_id) AS rank
  FROM artist_counts) WHERE rank <= 5"""


def merge_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    """Cohorts sharing a top artist merged under '<smallest cohort id>_common'."""
    return HashCohortCampaign(spark, root).merged


MERGE_COHORTS_SQL = ALL_CTES + "\nSELECT cohort_id, merged_cohort_id, popular_artist_id FROM merged"


def user_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Each profiled user's merged cohort and popular artist."""
    return HashCohortCampaign(spark, root).profiles


USER_PROFILES_SQL = ALL_CTES + "\nSELECT user_id, merged_cohort_id, popular_artist_id FROM profiles"


def merged_cohort_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per merged cohort: its artist, how many cohorts it joins and its profiled users."""
    c = HashCohortCampaign(spark, root)
    return profiles.merged_cohort_summary(c.merged, c.profiles)


MERGED_COHORT_SUMMARY_SQL = ALL_CTES + """
SELECT m.merged_cohort_id, any_value(m.popular_artist_id) AS popular_artist_id,
       count(*) AS member_cohorts,
       coalesce(any_value(u.users), 0) AS users
FROM merged m LEFT JOIN (
  SELECT merged_cohort_id, count(*) AS users FROM profiles GROUP BY merged_cohort_id
) u USING (merged_cohort_id)
GROUP BY m.merged_cohort_id"""


def cohort_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    """Users, profiled users and plays per cohort, to spot empty or dominant cohorts."""
    t = Tables(spark, root)
    return profiles.cohort_sizes(t.plays, t.credits, hash_cohort)


COHORT_SIZES_SQL = ALL_CTES + """
SELECT u.cohort_id, count(*) AS users, count(pr.user_id) AS profiled_users, sum(pl.n) AS plays
FROM (SELECT user_id, count(*) AS n FROM plays GROUP BY user_id) pl
JOIN user_cohort u USING (user_id)
LEFT JOIN (SELECT DISTINCT user_id FROM listen_rows) pr USING (user_id)
GROUP BY u.cohort_id"""


def cohort_notifications_job(spark: SparkSession, root: str) -> DataFrame:
    """Routes: every notification to the merged cohorts whose popular artist it names."""
    return HashCohortCampaign(spark, root).routes


COHORT_NOTIFICATIONS_SQL = ALL_CTES + "\nSELECT merged_cohort_id, popular_artist_id, notification_id FROM routes"


def push_list_job(spark: SparkSession, root: str) -> DataFrame:
    """Recipients of every notification: all members of every merged cohort it is routed to."""
    return HashCohortCampaign(spark, root).pushes


PUSH_LIST_SQL = ALL_CTES + "\nSELECT user_id, notification_id FROM push"


def pushed_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Recipients per notification."""
    c = HashCohortCampaign(spark, root)
    return metrics.pushed_counts(c.profiles, c.routes)


PUSHED_COUNTS_SQL = ALL_CTES + "\nSELECT notification_id, pushed_count FROM pushed"


def clicked_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct recipients per notification who clicked it (logged clicks replayed)."""
    c = HashCohortCampaign(spark, root)
    return metrics.clicked_counts(c.profiles, c.routes, c.clicks)


CLICKED_COUNTS_SQL = ALL_CTES + "\nSELECT notification_id, clicked_count FROM clicked"


def click_through_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Click-through percentage per notification with at least one clicking recipient."""
    return HashCohortCampaign(spark, root).ctr


CLICK_THROUGH_RATE_SQL = ALL_CTES + "\nSELECT notification_id, ctr FROM ctr"


def selected_ctr_job(spark: SparkSession, root: str) -> DataFrame:
    """Click-through rates of the selected notifications only."""
    c = HashCohortCampaign(spark, root)
    return metrics.selected_ctr(c.ctr, c.ids)


SELECTED_CTR_SQL = ALL_CTES + f"\nSELECT notification_id, ctr FROM ctr WHERE notification_id IN {SELECTED_IDS_SQL}"


def ctr_with_zero_clicks_job(spark: SparkSession, root: str) -> DataFrame:
    """Pushed, clicked and rate for every notification with recipients, zeros kept."""
    return metrics.ctr_with_zero_clicks(HashCohortCampaign(spark, root).outcomes)


CTR_WITH_ZERO_CLICKS_SQL = ALL_CTES + """
SELECT a.notification_id, a.pushed_count, coalesce(b.clicked_count, 0) AS clicked_count,
       (coalesce(b.clicked_count, 0)::DOUBLE / a.pushed_count::DOUBLE) * 100.0 AS ctr
FROM pushed a LEFT JOIN clicked b USING (notification_id)"""


def ctr_by_merged_cohort_job(spark: SparkSession, root: str) -> DataFrame:
    """Each notification's click-through broken down by the recipients' merged cohort."""
    c = HashCohortCampaign(spark, root)
    return metrics.ctr_by_merged_cohort(c.profiles, c.routes, c.clicks)


CTR_BY_MERGED_COHORT_SQL = ALL_CTES + """
SELECT notification_id, merged_cohort_id, count(*) AS pushed, count(k.user_id) AS clicked,
       (count(k.user_id)::DOUBLE / count(*)::DOUBLE) * 100.0 AS ctr
FROM (SELECT DISTINCT p.user_id, r.notification_id, p.merged_cohort_id
      FROM profiles p JOIN routes r USING (merged_cohort_id, popular_artist_id)) x
LEFT JOIN (SELECT DISTINCT notification_id, user_id FROM clicks) k USING (notification_id, user_id)
GROUP BY notification_id, merged_cohort_id"""


def listener_audience_job(spark: SparkSession, root: str) -> DataFrame:
    """Users who themselves played an artist a selected notification names."""
    return HashCohortCampaign(spark, root).listener_audience


LISTENER_AUDIENCE_SQL = ALL_CTES + f"""
SELECT DISTINCT l.user_id, l.cohort_id, l.artist_id, t.notification_id
FROM listen_rows l JOIN targets t USING (artist_id)
WHERE t.notification_id IN {SELECTED_IDS_SQL}"""


def cohort_audience_job(spark: SparkSession, root: str) -> DataFrame:
    """Every member of each merged cohort a selected notification is routed to."""
    return HashCohortCampaign(spark, root).cohort_audience


COHORT_AUDIENCE_SQL = ALL_CTES + f"""
SELECT DISTINCT p.user_id, p.merged_cohort_id, p.popular_artist_id, r.notification_id
FROM profiles p JOIN routes r USING (merged_cohort_id, popular_artist_id)
WHERE r.notification_id IN {SELECTED_IDS_SQL}"""


def audience_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    """Per selected notification: listener-only, cohort-only and shared users of the two audiences."""
    c = HashCohortCampaign(spark, root)
    return targeting.audience_overlap(spark, c.listener_audience, c.cohort_audience, c.ids)


AUDIENCE_OVERLAP_SQL = ALL_CTES + f""",
la AS (SELECT DISTINCT t.notification_id, l.user_id FROM listen_rows l JOIN targets t USING (artist_id)
       WHERE t.notification_id IN {SELECTED_IDS_SQL}),
ca AS (SELECT DISTINCT r.notification_id, p.user_id
       FROM profiles p JOIN routes r USING (merged_cohort_id, popular_artist_id)
       WHERE r.notification_id IN {SELECTED_IDS_SQL}),
ids AS (SELECT unnest(['1000', '1001', '1002', '1003', '1004']) AS notification_id),
both_sets AS (SELECT coalesce(la.notification_id, ca.notification_id) AS notification_id,
                     la.user_id AS l_user, ca.user_id AS c_user
              FROM la FULL OUTER JOIN ca ON la.notification_id = ca.notification_id AND la.user_id = ca.user_id)
SELECT ids.notification_id,
       count(b.notification_id) FILTER (WHERE c_user IS NULL) AS listeners_only,
       count(b.notification_id) FILTER (WHERE l_user IS NULL) AS cohort_only,
       count(b.notification_id) FILTER (WHERE l_user IS NOT NULL AND c_user IS NOT NULL) AS in_both
FROM ids LEFT JOIN both_sets b USING (notification_id)
GROUP BY ids.notification_id"""


def unrouted_notifications_job(spark: SparkSession, root: str) -> DataFrame:
    """Notifications that reach nobody, with their artists and potential listeners."""
    c = HashCohortCampaign(spark, root)
    c.pairs = profiles.with_hash_cohorts(profiles.pairs_of_plays(c.plays), c.buckets)
    return targeting.unrouted_notifications(c.plays, c.credits, c.targets, c.merged, c.buckets)


UNROUTED_NOTIFICATIONS_SQL = ALL_CTES + """,
lonely AS (
  SELECT DISTINCT notification_id, artist_id FROM targets
  WHERE notification_id NOT IN (
    SELECT t.notification_id FROM targets t JOIN merged m ON t.artist_id = m.popular_artist_id)
)
SELECT n.notification_id, count(DISTINCT n.artist_id) AS named_artists,
       count(DISTINCT l.user_id) AS listeners
FROM lonely n LEFT JOIN listen_rows l USING (artist_id)
GROUP BY n.notification_id"""


def similar_artist_routes_job(spark: SparkSession, root: str) -> DataFrame:
    """For notifications that would reach nobody: the merged cohort whose popular artist has the most similar listeners."""
    c = HashCohortCampaign(spark, root)
    return similar_artist_routes(c.pairs, c.credits, c.targets, c.merged, c.profiles, c.buckets)


SIMILAR_ARTIST_ROUTES_SQL = ALL_CTES + """,
lonely AS (
  SELECT DISTINCT notification_id, artist_id FROM targets
  WHERE notification_id NOT IN (
    SELECT t.notification_id FROM targets t JOIN merged m ON t.artist_id = m.popular_artist_id)
),
heard AS (SELECT DISTINCT user_id, artist_id FROM listen_rows),
audience AS (SELECT DISTINCT notification_id, user_id FROM lonely JOIN heard USING (artist_id)),
popular AS (SELECT DISTINCT merged_cohort_id, popular_artist_id FROM merged),
shared AS (
  SELECT a.notification_id, h.artist_id, count(*) AS both_sides
  FROM audience a JOIN heard h USING (user_id) WHERE h.artist_id IN (SELECT popular_artist_id FROM popular)
  GROUP BY a.notification_id, h.artist_id
),
scored AS (
  SELECT notification_id, artist_id, both_sides::DOUBLE / (
    (SELECT count(*) FROM audience a WHERE a.notification_id = s.notification_id)
    + (SELECT count(*) FROM heard h WHERE h.artist_id = s.artist_id) - both_sides) AS similarity
  FROM shared s
)
SELECT notification_id, merged_cohort_id, popular_artist_id, similarity,
       (SELECT count(*) FROM profiles f WHERE f.merged_cohort_id = p.merged_cohort_id) AS recipients
FROM (SELECT *, row_number() OVER (PARTITION BY notification_id ORDER BY similarity DESC, artist_id) AS place FROM scored) s
JOIN popular p ON p.popular_artist_id = s.artist_id WHERE place = 1"""


def unattributed_clicks_job(spark: SparkSession, root: str) -> DataFrame:
    """Clicks the targeting cannot explain: clickers who are not computed recipients."""
    c = HashCohortCampaign(spark, root)
    return metrics.unattributed_clicks(c.profiles, c.routes, c.clicks)


UNATTRIBUTED_CLICKS_SQL = ALL_CTES + """
SELECT k.notification_id, sum(k.n) AS click_rows, count(*) AS clickers,
       count(*) FILTER (WHERE p.user_id IS NULL) AS unattributed_clickers
FROM (SELECT notification_id, user_id, count(*) AS n FROM clicks GROUP BY notification_id, user_id) k
LEFT JOIN push p USING (notification_id, user_id)
GROUP BY k.notification_id"""


def campaign_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    """Per notification: named artists, potential listeners, recipients, clicking recipients, clickers."""
    c = HashCohortCampaign(spark, root)
    return metrics.campaign_funnel(c.pairs, c.credits, c.targets, c.profiles, c.routes, c.clicks)


CAMPAIGN_FUNNEL_SQL = ALL_CTES + """
SELECT n.notification_id, n.named_artists,
       coalesce(pl.potential_listeners, 0) AS potential_listeners,
       coalesce(pu.pushed_count, 0) AS pushed,
       coalesce(cl.clicked_count, 0) AS clicked_pushed,
       coalesce(ac.all_clickers, 0) AS all_clickers
FROM (SELECT notification_id, count(DISTINCT artist_id) AS named_artists FROM targets GROUP BY notification_id) n
LEFT JOIN (SELECT t.notification_id, count(DISTINCT l.user_id) AS potential_listeners
           FROM targets t JOIN listen_rows l USING (artist_id) GROUP BY t.notification_id) pl USING (notification_id)
LEFT JOIN pushed pu USING (notification_id)
LEFT JOIN clicked cl USING (notification_id)
LEFT JOIN (SELECT notification_id, count(DISTINCT user_id) AS all_clickers FROM clicks GROUP BY notification_id) ac
  USING (notification_id)"""


def cohort_stability(first: Campaign, second: Campaign) -> DataFrame:
    """``(users_in_both, same_artist, same_label, same_artist_share)``: targeting stability.

    Compares the profiles two runs give the users profiled in both: whether they keep
    their popular artist (and so the notifications they receive) and their merged label.
    """
    a = first.profiles.select("user_id", F.col("merged_cohort_id").alias("_la"), F.col("popular_artist_id").alias("_aa"))
    b = second.profiles.select("user_id", F.col("merged_cohort_id").alias("_lb"), F.col("popular_artist_id").alias("_ab"))
    both = a.join(b, "user_id")
    return both.agg(
        F.count(F.lit(1)).alias("users_in_both"),
        F.count(F.when(F.col("_aa") == F.col("_ab"), 1)).alias("same_artist"),
        F.count(F.when(F.col("_la") == F.col("_lb"), 1)).alias("same_label"),
    ).withColumn("same_artist_share", F.try_divide(F.col("same_artist").cast("double"), F.col("users_in_both")))


def cohort_stability_job(spark: SparkSession, root: str) -> DataFrame:
    """Targeting stability between the first and second half of the play days (hash cohorts).

    The split day is the middle of the distinct play days; plays without a day are left out.
    """
    t = Tables(spark, root)
    dated = t.plays.where(F.col("play_date").isNotNull())
    days = dated.select("play_date").distinct()
    # one row per calendar day, so this window is bounded by the length of the log in days
    ordered = days.select(F.col("play_date"), F.dense_rank().over(Window.orderBy("play_date")).alias("_d"))
    middle = ordered.agg(F.max("_d").alias("n")).scalar()
    halves = dated.join(ordered, "play_date")
    first = Campaign(halves.where(F.col("_d") * 2 <= middle), t.credits, t.clicks, t.targets)
    second = Campaign(halves.where(F.col("_d") * 2 > middle), t.credits, t.clicks, t.targets)
    return cohort_stability(first, second)
