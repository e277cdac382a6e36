"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import pytest

from listenwise.plans import campaign, listening, sends, upsert
from listenwise.streaming import jobs as streams
from tests.conftest import assert_same_rows, data_dir

SAME_AS = [
    (streams, "stream_play_counts", listening.PLAY_COUNTS_SQL),
    (streams, "stream_cohort_artist_counts", campaign.COHORT_ARTIST_COUNTS_SQL),
    (streams, "stream_ctr", campaign.CLICK_THROUGH_RATE_SQL),
    (streams, "stream_sent_ctr", sends.STREAM_SENT_CTR_SQL),
    (upsert, "upsert_play_counts", listening.PLAY_COUNTS_SQL),
]


@pytest.mark.parametrize("module,name,sql", SAME_AS, ids=[n for _, n, _ in SAME_AS])
def test_incremental_job_equals_batch_result(spark, module, name, sql):
    root = data_dir("odd")
    assert_same_rows(getattr(module, f"{name}_job")(spark, root), sql, root)
