from datetime import datetime

from listenwise.operators.activity import user_activity_summary


def test_activity_counts_repeats_songs_and_dated_days_without_copying_plays(spark):
    t = [datetime(2026, 6, d, 12) for d in range(1, 5)]
    plays = spark.createDataFrame(
        [("a", "x", t[0], t[0].date()), ("a", "x", t[0], t[0].date()), ("a", "y", t[2], t[2].date()), ("a", "y", None, None), ("b", "x", None, None)],
        "user_id string, song_id string, played_at timestamp_ntz, play_date date")
    found = user_activity_summary(plays)
    assert {tuple(r) for r in found.collect()} == {("a", 4, 2, t[0], t[2], 2), ("b", 1, 1, None, None, 0)}
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
