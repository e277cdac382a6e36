import datetime as dt
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listenwise.functions.ids import has_id, hash_cohort, is_padded
from listenwise.functions.time import hour_start, utc_date, whole_seconds_between


def test_time_helpers_ignore_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1_780_271_999_500_000, 1_780_272_000_000_000)], "a long, b long").select(
            F.timestamp_micros("a").alias("a"), F.timestamp_micros("b").alias("b"))
        row = df.select(utc_date("a").alias("d"), F.unix_micros(hour_start("a")).alias("h"),
                        whole_seconds_between("a", "b").alias("s"), whole_seconds_between("b", "a").alias("neg")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    # 1_780_271_999.5 s after the epoch is 2026-05-31 23:59:59.5 UTC
    assert row.d == dt.date(2026, 5, 31)
    assert row.h == 1_780_268_400_000_000
    assert row.s == 0 and row.neg == -1  # half a second rounds down both ways


def test_id_predicates(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("x ",), ("null",), ("a",)], "v string")
    got = [(r.v, r.present, r.padded) for r in df.select("v", has_id("v").alias("present"),
                                                        is_padded("v").alias("padded")).collect()]
    assert got == [(None, False, False), ("", False, False), (" ", True, True), ("x ", True, True),
                   ("null", True, False), ("a", True, False)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(min_size=1, max_size=40), min_size=1, max_size=20))
def test_hash_cohort_matches_crc32_for_any_text(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "user_id string")
    got = [r.c for r in df.select(hash_cohort("user_id").alias("c")).collect()]
    assert got == [zlib.crc32(i.encode("utf-8")) % 40 for i in ids]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="ab Z0", min_size=1, max_size=4), st.integers(1, 3)),
                min_size=1, max_size=60, unique_by=lambda t: t[0]),
       st.integers(1, 7))
def test_rank_densely_numbers_rows_in_order_without_gaps(spark, rows, partitions):
    from listenwise.operators.features import rank_densely

    df = spark.createDataFrame(rows, "k string, w long")
    got = {r.k: r.i for r in rank_densely(df, [F.col("w").desc(), F.col("k").asc()], ["k"], "i",
                                          partitions).collect()}
    expected = sorted(rows, key=lambda t: (-t[1], t[0].encode("utf-8")))
    assert got == {k: i for i, (k, _) in enumerate(expected)}
