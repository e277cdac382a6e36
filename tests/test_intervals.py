"""Intervals of click-through rates against the exact distribution, and on simulated campaigns."""

from math import comb

import numpy as np
import pytest

from listenwise.operators.sends import capped_pushes, click_through_intervals, redrawn_interval


def _share_below(n, c, everyone, rate):
    """Chance that redrawn users give a rate below, and at most, ``rate``; the sum over how many were sent it."""
    below = at_most = sure = 0.0
    for m in range(1, everyone + 1):
        p = comb(everyone, m) * (n / everyone) ** m * (1 - n / everyone) ** (everyone - m)
        sure += p
        for k in range(m + 1):
            q = p * comb(m, k) * (c / n) ** k * (1 - c / n) ** (m - k)
            below += q * (k / m * 100 < rate - 1e-9)
            at_most += q * (k / m * 100 <= rate + 1e-9)
    return below / sure, at_most / sure


@pytest.mark.parametrize("n,c,everyone", [(1, 0, 5), (3, 3, 9), (10, 2, 40), (30, 12, 30), (2, 1, 60)])
def test_ends_lie_in_the_tails_of_the_exact_distribution(n, c, everyone):
    low, high = redrawn_interval(np.array([n - c, c, everyone - n]), np.array([1, 1, 0]), np.array([0, 1, 0]))
    below, at_low = _share_below(n, c, everyone, low)
    under_high, at_most_high = _share_below(n, c, everyone, high)
    assert below <= 0.05 and at_low >= 0.005
    assert 1 - at_most_high <= 0.05 and 1 - under_high >= 0.005


def test_intervals_cover_the_true_rate_in_most_campaigns():
    draw, covered = np.random.default_rng(5), 0
    for _ in range(300):
        clicked = draw.binomial(400, 0.2)
        low, high = redrawn_interval(np.array([400 - clicked, clicked]), np.array([1, 1]), np.array([0, 1]), 2000)
        covered += low <= 20 <= high
    assert 0.9 <= covered / 300 <= 0.99


def test_a_row_for_each_notification_and_one_for_all(spark):
    rows = [(str(n), f"u{u}", (n * u) % 5 == 1) for n in range(4) for u in range(20 * (n + 1))]
    frame = spark.createDataFrame(rows, "notification_id string, user_id string, clicked boolean")
    found = sorted(map(tuple, click_through_intervals(frame).collect()), key=repr)
    assert found == sorted(map(tuple, click_through_intervals(frame.repartition(7).orderBy("user_id")).collect()), key=repr)
    by_id = {r[0]: r[1:] for r in found}
    assert set(by_id) == {None, "0", "1", "2", "3"} and by_id["0"] == (20, 0, 0.0, 0.0, 0.0)
    assert by_id[None][:2] == (200, sum(c for *_, c in rows))
    assert all(low <= ctr <= high for _, _, ctr, low, high in by_id.values())
    assert click_through_intervals(frame.limit(0)).count() == 0


def test_nobody_exceeds_the_limit_and_the_total_is_the_best_possible(spark):
    import datetime as dt
    from itertools import combinations

    at = dt.datetime(2026, 6, 20)
    sends = [(str(n), f"u{u}", at - dt.timedelta(hours=30 * n)) for u in range(7) for n in range(u)] + [("0", "u3", at)]
    candidates = [(str(n), f"u{u}") for u in range(9) for n in range(20, 20 + u)]
    rates = {str(n): float(n % 4) for n in range(20, 26)}
    found = capped_pushes(
        spark.createDataFrame(candidates, "notification_id string, user_id string"),
        spark.createDataFrame(sends, "notification_id string, user_id string, sent_at timestamp"),
        spark.createDataFrame(list(rates.items()), "notification_id string, ctr double"), most=3).collect()
    for u in range(9):
        used = len({s for s in sends if s[1] == f"u{u}" and s[2] > at - dt.timedelta(hours=168)})
        own = [rates.get(n, 0.0) for n, user in candidates if user == f"u{u}"]
        most = min(max(0, 3 - used), len(own))
        got = [r["ctr"] for r in found if r["user_id"] == f"u{u}"]
        assert len(got) == most and sum(got) == max(sum(c) for c in combinations(own, most))
