"""The test of the targeting on later sends, recomputed from its cohorts with plain counting."""

import datetime as dt
from collections import Counter

import pytest

from listenwise.operators import sends as ops
from listenwise.operators.models import CohortModel
from listenwise.plans.campaign import Campaign
from listenwise.plans.reactions import campaign_backtest_job
from listenwise.sources.tables import Tables
from tests.conftest import data_dir


def test_backtest_counts_follow_from_its_cohorts(spark):
    root = data_dir("sf0.001")
    t = Tables(spark, root)
    rows = campaign_backtest_job(spark, root, cohorts=CohortModel(k=4)).collect()
    plays = t.plays.select("user_id", "song_id", "received_at").collect()
    cut = max(p["received_at"] for p in plays) - dt.timedelta(hours=168)
    assert sorted(r["user_id"] for r in rows) == sorted({p["user_id"] for p in plays if p["received_at"] <= cut})
    cohorts = spark.createDataFrame([(r["user_id"], r["cohort_id"]) for r in rows], "user_id string, cohort_id int")
    training = spark.createDataFrame([tuple(p)[:2] for p in plays if p["received_at"] <= cut], "user_id string, song_id string")
    profiles = Campaign(training, t.credits, t.clicks, t.targets, cohorts=cohorts, max_cohorts=4).profiles.collect()
    artist = {p["user_id"]: p["popular_artist_id"] for p in profiles}
    assert {r["user_id"]: r["popular_artist_id"] for r in rows} == {r["user_id"]: artist.get(r["user_id"]) for r in rows}
    named = {tuple(x) for x in t.targets.collect()}
    counts = Counter()
    for d in ops.sent_users(ops.complete_sends(t.notification_sends), ops.complete_clicks(t.notification_clicks)).collect():
        if d["first_sent_at"] > cut:
            kind = "targeted" if (d["notification_id"], artist.get(d["user_id"])) in named else "untargeted"
            counts[d["user_id"], f"{kind}_sent"] += 1
            counts[d["user_id"], f"{kind}_clicked"] += d["clicked"]
    names = ["targeted_sent", "targeted_clicked", "untargeted_sent", "untargeted_clicked"]
    assert [[r[n] for n in names] for r in rows] == [[counts[r["user_id"], n] for n in names] for r in rows]
    for kind in ("targeted", "untargeted"):
        sent, clicked = (sum(r[f"{kind}_{what}"] for r in rows) for what in ("sent", "clicked"))
        assert len({r[f"{kind}_ctr"] for r in rows}) == 1
        assert rows[0][f"{kind}_ctr"] == (pytest.approx(clicked / sent * 100) if sent else None)
