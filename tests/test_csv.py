"""Headerless CSV inputs (made-up rows, including malformed ones) and headed CSV exports."""

import glob
import os
import tempfile
from listenwise.sources.ingest import REQUIRED, ingest


def write_lines(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_ingest_quarantines_with_reasons(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "listens")
    # made-up play reports: one complete, one without user, one without either id, one with a space id
    df = spark.createDataFrame([("u1", "s1"), (None, "s1"), ("", None), (" ", "s2")], "user_id string, song_id string")
    done = ingest(df, REQUIRED["listens"], ["user_id", "song_id"], out)
    assert sorted(tuple(r) for r in done.clean(spark).collect()) == [(" ", "s2"), ("u1", "s1")]
    reasons = sorted(r.reason for r in done.quarantine(spark).collect())
    assert reasons == ["missing_user", "missing_user,missing_song"]
