"""Approximate counts stay near the exact ones on every day and hour."""

from __future__ import annotations

import pytest

from storepulse.plans import activity


@pytest.mark.parametrize("approximate, exact, keys", [
    (activity.approx_dau_daily, activity.dau_daily_series, 1),
    (activity.approx_hourly_active, activity.hourly_active_devices, 2),
])
def test_sketches_stay_within_their_bound(spark, mid_dir, approximate, exact, keys):
    estimates = {tuple(r)[:keys]: r[keys] for r in approximate(spark, mid_dir).collect()}
    counts = {tuple(r)[:keys]: r[keys] for r in exact(spark, mid_dir).collect()}
    assert counts and estimates.keys() == counts.keys()
    # five standard deviations of the sketch, and one device where counts are small
    assert all(abs(estimates[k] - n) <= max(1, 0.05 * n) for k, n in counts.items())
