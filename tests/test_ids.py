import pytest

from listenwise.functions.ids import hash_cohort
from listenwise.operators.targeting import selected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_selection_matches_exact_text_in_both_modes(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("7",), ("07",), (" 7",), ("abc",)], "notification_id string")
        assert [r.notification_id for r in selected(df, [7]).collect()] == ["7"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_hash_cohort_is_crc32_of_utf8_modulo_40(spark):
    import zlib

    ids = ["23bd0421a50f3122", " padded ", "NULL", "é-ü", "x" * 300]
    df = spark.createDataFrame([(i,) for i in ids], "user_id string")
    got = {r.user_id: r.c for r in df.select("user_id", hash_cohort("user_id").alias("c")).collect()}
    assert got == {i: zlib.crc32(i.encode("utf-8")) % 40 for i in ids}
