from collections import Counter

import pytest

from listenwise.operators import features, metrics
from listenwise.plans.campaign import Campaign
from tests import golden


@pytest.fixture(scope="module")
def campaign(spark):
    plays, credits, targets, clicks, cohorts = golden.frames(spark)
    return Campaign(plays, credits, clicks, targets, golden.IDS, cohorts, max_cohorts=20)


def rows(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_play_counts(campaign):
    got = rows(campaign.counts, "user_id", "song_id", "frequency")
    assert len(got) == 11
    assert got[("u1", "s3", 5)] == 1
    assert sum(f for (_, _, f) in got) == len(golden.ACTIVITY)


def test_indexes_order_by_distinct_partners(campaign):
    users = {r.user_id: r.user_index for r in features.index_users(campaign.counts).collect()}
    assert sorted(users, key=users.get) == ["u1", "u4", "u6", "u2", "u3", "u5", "u7", "u8"]
    songs = {r.song_id: r.song_index for r in features.index_songs(campaign.counts).collect()}
    assert sorted(songs, key=songs.get) == ["s1", "s2", "s5", "s3", "s4", "s6", "s7", "s9"]


def test_cohort_listens_keep_repeated_credits_and_drop_uncredited(campaign):
    got = rows(campaign.listens, "user_id", "cohort_id", "song_id", "artist_id")
    assert got[("u6", 7, "s6", "D")] == 2
    assert got[("u5", 5, "s4", "B")] == 1 and got[("u5", 5, "s4", "C")] == 1
    assert not any(u == "u7" for (u, *_rest) in got)
    assert sum(got.values()) == 12


def test_artist_counts_top_and_merge(campaign):
    counts = rows(campaign.artist_counts, "cohort_id", "artist_id", "listen_count")
    assert counts == Counter({(2, "A", 2): 1, (2, "B", 1): 1, (5, "B", 1): 1, (5, "C", 1): 1, (7, "C", 1): 1,
                              (7, "D", 2): 1, (10, "A", 2): 1, (10, "C", 1): 1, (10, "E", 1): 1})
    assert rows(campaign.top, "cohort_id", "popular_artist_id") == Counter(
        {(2, "A"): 1, (5, "B"): 1, (7, "D"): 1, (10, "A"): 1})
    assert rows(campaign.merged, "cohort_id", "merged_cohort_id", "popular_artist_id") == Counter(
        {(2, "2_common", "A"): 1, (10, "2_common", "A"): 1, (5, "5_common", "B"): 1, (7, "7_common", "D"): 1})


def test_profiles_and_audiences(campaign):
    profiles = rows(campaign.profiles, "user_id", "merged_cohort_id", "popular_artist_id")
    assert profiles == Counter({(u, "2_common", "A"): 1 for u in ("u1", "u2", "u3", "u4", "u8")}
                               | {("u5", "5_common", "B"): 1, ("u6", "7_common", "D"): 1})
    listeners = rows(campaign.listener_audience, "user_id", "cohort_id", "artist_id", "notification_id")
    assert listeners == Counter({("u1", 2, "A", "101"): 1, ("u2", 2, "A", "101"): 1, ("u3", 10, "A", "101"): 1,
                                 ("u4", 10, "A", "101"): 1, ("u4", 10, "C", "104"): 1, ("u5", 5, "C", "104"): 1,
                                 ("u6", 7, "C", "104"): 1})
    members = rows(campaign.cohort_audience, "user_id", "notification_id")
    assert members == Counter({(u, "101"): 1 for u in ("u1", "u2", "u3", "u4", "u8")})
    routes = rows(campaign.routes, "merged_cohort_id", "popular_artist_id", "notification_id")
    assert routes == Counter({("2_common", "A", "101"): 1, ("2_common", "A", "102"): 1,
                              ("5_common", "B", "102"): 1, ("7_common", "D", "103"): 1})


def test_push_list_and_rates(campaign):
    pushes = rows(campaign.pushes, "user_id", "notification_id")
    assert all(v == 1 for v in pushes.values())
    assert rows(metrics.pushed_counts(campaign.profiles, campaign.routes), "notification_id", "pushed_count") == Counter(
        {("101", 5): 1, ("102", 6): 1, ("103", 1): 1})
    assert rows(metrics.clicked_counts(campaign.profiles, campaign.routes, campaign.clicks), "notification_id", "clicked_count") == \
        Counter({("101", 1): 1, ("102", 2): 1})
    ctr = {r.notification_id: r.ctr for r in campaign.ctr.collect()}
    assert ctr == {"101": 20.0, "102": 33.33333333333333}
    assert {r.notification_id: r.ctr for r in campaign.selected_ctr.collect()} == {"101": 20.0}


def test_zero_click_rates_keep_unclicked_notifications(campaign):
    got = {r.notification_id: (r.pushed_count, r.clicked_count, r.ctr)
           for r in metrics.ctr_with_zero_clicks(campaign.outcomes).collect()}
    assert got == {"101": (5, 1, 20.0), "102": (6, 2, 33.33333333333333), "103": (1, 0, 0.0)}


def test_no_clicks_gives_no_rates_but_zero_rows(spark):
    plays, credits, targets, _, cohorts = golden.frames(spark)
    no_clicks = spark.createDataFrame([], "notification_id string, user_id string")
    c = Campaign(plays, credits, no_clicks, targets, golden.IDS, cohorts, max_cohorts=20)
    assert c.ctr.count() == 0
    zero = {r.notification_id: (r.pushed_count, r.clicked_count, r.ctr)
            for r in metrics.ctr_with_zero_clicks(c.outcomes).collect()}
    assert zero == {"101": (5, 0, 0.0), "102": (6, 0, 0.0), "103": (1, 0, 0.0)}


def test_users_without_any_credited_song_get_no_profile(spark):
    plays, credits, targets, clicks, cohorts = golden.frames(spark)
    no_credits = spark.createDataFrame([], "song_id string, artist_id string")
    c = Campaign(plays, no_credits, clicks, targets, golden.IDS, cohorts, max_cohorts=20)
    assert c.profiles.count() == 0 and c.pushes.count() == 0 and c.listener_audience.count() == 0


def test_cohort_stability_compares_profiles_of_two_runs(spark, campaign):
    from listenwise.plans.campaign import cohort_stability

    same = cohort_stability(campaign, campaign).first()
    assert same.users_in_both == 7 and same.same_artist == 7 and same.same_artist_share == 1.0
    plays, credits, targets, clicks, cohorts = golden.frames(spark)
    # made-up change: song s1 is now credited to artist B, which flips cohort 10's top artist
    recredited = credits.where("song_id <> 's1'").unionByName(
        spark.createDataFrame([("s1", "B")], "song_id string, artist_id string"))
    other = Campaign(plays, recredited, clicks, targets, golden.IDS, cohorts, max_cohorts=20)
    before = {r.user_id: (r.merged_cohort_id, r.popular_artist_id) for r in campaign.profiles.collect()}
    after = {r.user_id: (r.merged_cohort_id, r.popular_artist_id) for r in other.profiles.collect()}
    common = before.keys() & after.keys()
    got = cohort_stability(campaign, other).first()
    assert got.users_in_both == len(common)
    assert got.same_artist == sum(before[u][1] == after[u][1] for u in common)
    assert got.same_label == sum(before[u][0] == after[u][0] for u in common)
