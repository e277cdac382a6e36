import tempfile

import pytest
from pyspark.sql import functions as F

from listenwise.operators.features import index_users, play_counts
from listenwise.operators.user_index import extend_user_index, read_user_index
from listenwise.plans import campaign, listening, upsert
from listenwise.plans.upsert import apply_loads, read_play_counts
from listenwise.sources.tables import Tables
from listenwise.sources.versions import VersionedFolder
from tests.conftest import data_dir, rows_of


def _folder(name):
    return tempfile.mkdtemp(prefix=f"{name}-") + "/table"


@pytest.mark.parametrize("most_pieces", [2, 100])
def test_reapplying_a_day_does_not_double_count(spark, monkeypatch, most_pieces):
    monkeypatch.setattr(upsert, "MOST_PIECES", most_pieces)
    plays = Tables(spark, data_dir("odd")).plays
    table = _folder("upsert")
    days = [r.play_date for r in plays.select("play_date").distinct().orderBy("play_date").collect()]
    days = days[:6] + [days[-1]]
    for day in days[:4] + days[:3] + days[4:]:
        apply_loads(plays.where(F.col("play_date").eqNullSafe(F.lit(day))), table, F.col("play_date"))
    known = plays.where(F.col("play_date").isin([d for d in days if d is not None]) | (F.col("play_date").isNull() & F.lit(None in days)))
    assert rows_of(read_play_counts(spark, table).collect()) == rows_of(play_counts(known).collect())


def test_late_part_of_a_day_adds_to_the_table(spark):
    table = _folder("upsert-late")
    plays = spark.createDataFrame(
        [("u", "s", "1"), ("u", "s", "1"), ("u", "s", "1 late"), ("v", "s", "1 late"), ("v", "s", None), ("v", "s", "")],
        "user_id string, song_id string, load string")
    assert read_play_counts(spark, table).count() == 0
    apply_loads(plays.where("load = '1'"), table, F.col("load"))
    assert rows_of(read_play_counts(spark, table).collect()) == [("u", "s", 2)]
    for _ in range(2):
        apply_loads(plays, table, F.col("load"))
        assert rows_of(read_play_counts(spark, table).collect()) == [("u", "s", 3), ("v", "s", 3)]


def test_readers_see_whole_versions_only(spark):
    folder = VersionedFolder(spark, _folder("versions"))
    assert folder.latest() is None
    first, stopped, second = folder.new(), folder.new(), folder.new()
    folder.publish(first, None)
    spark.range(3).write.parquet(f"{stopped}/part")
    assert folder.latest() == first
    with pytest.raises(RuntimeError):
        folder.publish(second, None)
    folder.publish(second, first)
    assert folder.latest() == second


def test_user_index_grows_without_renumbering(spark):
    path = _folder("user-index")
    plays = Tables(spark, data_dir("odd")).plays
    early = play_counts(plays.where(F.crc32("user_id") % 3 > 0).where("play_date < '20260615'"))
    assert read_user_index(spark, path).count() == 0
    extend_user_index(early, path, load=1)
    first = rows_of(read_user_index(spark, path).collect())
    assert [r[:2] for r in first] == rows_of(index_users(early).collect()) and {r[2] for r in first} == {1}
    for _ in range(2):
        extend_user_index(play_counts(plays), path, load=2)
        both = rows_of(read_user_index(spark, path).collect())
        assert [r for r in both if r[2] == 1] == first
        assert sorted(r[1] for r in both) == list(range(plays.select("user_id").distinct().count()))
    songs = {r["user_id"]: r["n"] for r in play_counts(plays).groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    added = [r for r in sorted(both, key=lambda r: r[1]) if r[2] == 2]
    assert added == sorted(added, key=lambda r: (-songs[r[0]], r[0])) and added


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_cartesian_product_or_python_udf(spark):
    root = data_dir("sf0.001")
    for job in (campaign.click_through_rate_job, campaign.listener_audience_job, campaign.cohort_audience_job,
                listening.heavy_listeners_job, listening.artist_reach_job):
        text = plan_text(job(spark, root))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in text, (job.__name__, bad)


def test_scans_read_only_used_columns(spark):
    df = listening.play_counts_job(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<user_id:string,song_id:string>" in text


def test_cohort_artist_counts_aggregate_before_the_credit_join(spark):
    df = campaign.cohort_artist_counts_job(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.index("Join Inner")
    below = text[join_at:]
    assert "Aggregate [cohort_id" in below and "count(1) AS _listeners" in below


def test_selected_ids_reach_the_notification_scan(spark):
    df = campaign.listener_audience_job(spark, data_dir("sf0.001"))
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    filters = [i for i, line in enumerate(lines) if "notification_id" in line and "Filter" in line]
    assert filters
    for i in filters:
        # the selection sits right on top of the notification table, below every join
        assert "IN (1000,1001,1002,1003,1004)" in lines[i]
        assert "Relation" in lines[i + 1] and "notification_id" in lines[i + 1]
