"""Streams stopped and restarted from their checkpoints end with the batch result."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from listenwise.operators.features import play_counts
from listenwise.sources import schemas
from listenwise.sources.tables import Tables
from listenwise.streaming import clicks as click_streams
from listenwise.streaming import listens as listen_streams
from listenwise.streaming.common import stream_files, stream_table
from listenwise.streaming.listens import StreamPaths
from tests.conftest import data_dir, rows_of


@pytest.fixture(scope="module")
def arriving(spark):
    """The odd listens split into six files in receipt order, three present at the first run."""
    listens = Tables(spark, data_dir("odd")).listens
    base = tempfile.mkdtemp(prefix="arriving-")
    staged = os.path.join(base, "staged")
    listens.repartitionByRange(6, "received_at").sortWithinPartitions("received_at").write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    for i, f in enumerate(files):  # files arrive in receipt order: give them increasing times
        os.utime(os.path.join(staged, f), (1_000_000 + i * 60, 1_000_000 + i * 60))
    return listens, staged, files, base


def run_in_two_parts(spark, arriving, job):
    listens, staged, files, base = arriving
    inbox = tempfile.mkdtemp(prefix="inbox-", dir=base)
    paths = StreamPaths(os.path.join(inbox, "_checkpoint"), os.path.join(inbox, "_out"))
    src = os.path.join(inbox, "src")
    os.makedirs(src)
    for f in files[:3]:
        os.link(os.path.join(staged, f), os.path.join(src, f))
    job(stream_files(spark, src, schemas.LISTENS, max_files_per_trigger=1), paths)
    for f in files[3:]:
        os.link(os.path.join(staged, f), os.path.join(src, f))
    job(stream_files(spark, src, schemas.LISTENS, max_files_per_trigger=1), paths)
    job(stream_files(spark, src, schemas.LISTENS, max_files_per_trigger=1), paths)  # nothing new: no change
    return paths


def test_play_counts_survive_restart(spark, arriving):
    paths = run_in_two_parts(spark, arriving, listen_streams.running_play_counts)
    got = rows_of(listen_streams.play_counts_table(spark, paths).collect())
    plays = arriving[0].where(F.col("user_id").isNotNull() & (F.col("user_id") != "")
                              & F.col("song_id").isNotNull() & (F.col("song_id") != ""))
    assert got == rows_of(play_counts(plays).collect())


def test_ingest_writes_each_row_exactly_once(spark, arriving):
    paths = run_in_two_parts(spark, arriving, listen_streams.ingest_listens)
    got = rows_of(listen_streams.clean_listens_table(spark, paths, schemas.LISTENS).collect())
    clean = arriving[0].where(F.col("user_id").isNotNull() & (F.col("user_id") != "")
                              & F.col("song_id").isNotNull() & (F.col("song_id") != ""))
    assert got == rows_of(clean.select(*listen_streams.CLEAN_LISTEN_COLUMNS).collect())


def test_dedup_keeps_one_copy_across_batches(spark, arriving):
    paths = run_in_two_parts(spark, arriving, listen_streams.dedup_listens)
    got = rows_of(listen_streams.unique_listens_table(spark, paths).collect())
    clean = arriving[0].where(F.col("user_id").isNotNull() & (F.col("user_id") != "")
                              & F.col("song_id").isNotNull() & (F.col("song_id") != ""))
    assert got == rows_of(clean.distinct().collect())


def test_dedup_takes_files_in_any_order_and_of_any_age(spark, arriving):
    listens, staged, files, base = arriving
    mixed = sorted(files, reverse=True)
    paths = run_in_two_parts(spark, (listens, staged, mixed, base), listen_streams.dedup_listens)
    assert listen_streams.unique_listens_table(spark, paths).count() == Tables(spark, data_dir("odd")).plays.distinct().count()


def test_a_file_dated_weeks_back_is_still_read(spark, arriving):
    listens, staged, files, base = arriving
    inbox = tempfile.mkdtemp(prefix="aged-", dir=base)
    paths = StreamPaths(os.path.join(inbox, "_checkpoint"), os.path.join(inbox, "_out"))
    source = os.path.join(inbox, "listens.parquet")
    listens.coalesce(1).write.parquet(source)
    late_reports = lambda: listen_streams.divert_late_listens(stream_table(spark, inbox, "listens"), paths)
    late_reports()
    before = spark.read.parquet(paths.part("late")).count()
    added = os.path.join(source, "part-late.parquet")
    shutil.copy(next(e.path for e in os.scandir(source) if e.name.endswith(".parquet")), added)
    os.utime(added, (1_000_000, 1_000_000))
    late_reports()
    assert before > 0 and spark.read.parquet(paths.part("late")).count() == 2 * before


@pytest.mark.parametrize("as_folder", [True, False])
def test_a_table_streams_from_one_file_or_from_a_folder(spark, as_folder):
    folder = tempfile.mkdtemp(prefix="table-")
    clicks = Tables(spark, data_dir("odd")).notification_clicks
    clicks.coalesce(1).write.parquet(os.path.join(folder, "staged"))
    part = next(e.path for e in os.scandir(os.path.join(folder, "staged")) if e.name.endswith(".parquet"))
    target = os.path.join(folder, "notification_clicks.parquet")
    if as_folder:
        os.makedirs(target)
        target = os.path.join(target, "part-0.parquet")
    shutil.copy(part, target)
    paths = StreamPaths(os.path.join(folder, "_cp"), os.path.join(folder, "_out"))
    click_streams.running_clicks(stream_table(spark, folder, "notification_clicks"), paths)
    totals = click_streams.click_totals_table(spark, paths)
    assert totals.agg(F.sum("click_rows")).first()[0] == Tables(spark, data_dir("odd")).clicks.count()


def test_click_totals_and_ctr_streams(spark):
    root = data_dir("odd")
    t = Tables(spark, root)
    base = tempfile.mkdtemp(prefix="clicks-")
    src = os.path.join(base, "src")
    t.notification_clicks.repartition(4).write.parquet(src)
    paths = StreamPaths(os.path.join(base, "_cp"), os.path.join(base, "_out"))
    click_streams.running_clicks(stream_files(spark, src, schemas.NOTIFICATION_CLICKS, max_files_per_trigger=1), paths)
    got = {r.notification_id: (r.click_rows, r.clickers) for r in click_streams.click_totals_table(spark, paths).collect()}
    want = {r.notification_id: (r.a, r.b) for r in t.clicks.groupBy("notification_id").agg(
        F.count(F.lit(1)).alias("a"), F.countDistinct("user_id").alias("b")).collect()}
    assert got == want


def test_hourly_plays_drop_late_plays_exactly_across_batches(spark, arriving):
    from listenwise.streaming.jobs import STREAM_HOURLY_PLAYS_SQL
    from tests.conftest import duck

    paths = run_in_two_parts(spark, arriving, listen_streams.hourly_plays)
    got = rows_of(listen_streams.hourly_plays_table(spark, paths).collect())
    assert got == rows_of(duck(data_dir("odd")).sql(STREAM_HOURLY_PLAYS_SQL).fetchall())
    emitted = spark.read.parquet(paths.part("hourly")).count()
    assert 0 < emitted < len(got) + 1
    assert listen_streams.late_play_counts(spark, paths).agg({"late_rows": "sum"}).first()[0] > 0


@pytest.mark.parametrize("unusable_report", [False, True])
def test_hourly_plays_without_a_usable_play_are_an_empty_table(spark, unusable_report):
    base = tempfile.mkdtemp(prefix="no-plays-")
    frame = spark.createDataFrame([], schemas.LISTENS)
    if unusable_report:
        frame = frame.union(spark.sql("select null, null, 's', null, timestamp'2026-06-01'"))
    frame.write.parquet(f"{base}/src")
    paths = StreamPaths(f"{base}/checkpoint", f"{base}/out")
    listen_streams.hourly_plays(stream_files(spark, f"{base}/src", schemas.LISTENS), paths)
    for include_open in (True, False):
        table = listen_streams.hourly_plays_table(spark, paths, include_open)
        assert table.columns == ["window_start", "plays", "listeners"] and table.count() == 0
