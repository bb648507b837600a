"""Completed months and the dashboard's precomputed figures, against plain statements of their rules."""

from __future__ import annotations

import itertools
import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from spokewise.plans import jobs
from spokewise.plans.feeds import FILTER_COLUMNS
from spokewise.plans.trends import theft_surge_alerts
from tests.conftest import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def path(request):
    return os.path.join(data_root(), request.param)


def test_complete_recent_months(spark, path):
    last, delays = 2025 * 12 + 5, defaultdict(list)
    for r in jobs.clean_theft_reports(spark, path).select("occ_date", "report_date").where("report_date IS NOT NULL").collect():
        month, reported = (d.year * 12 + d.month - 1 for d in r)
        if month <= last:
            delays[month].append(max(0, reported - month))

    def known(month, delay):
        return sum(d <= delay for d in delays[month])

    growth = {}
    for d in range(1, last - min(delays) + 1):
        old = [m for m in delays if m + d <= last]
        before = sum(known(m, d - 1) for m in old)
        growth[d] = sum(known(m, d) for m in old) / before if before else 1
    rows = jobs.complete_recent_months(spark, path).collect()
    assert len(rows) == len(delays)
    for r in rows:
        month = r.month.year * 12 + r.month.month - 1
        expected = known(month, last - month)
        assert (r.month.day, r.known_thefts, r.reported_later) == (1, expected, len(delays[month]) - expected)
        for d in range(last - month + 1, max(growth) + 1):
            expected *= growth[d]
        assert r.expected_thefts == pytest.approx(expected)


def test_dashboard_cube(spark, path):
    want = defaultdict(lambda: [0, 0, 0, None])
    for r in jobs.vw_master_table(spark, path).collect():
        for k in range(7):
            for names in itertools.combinations(FILTER_COLUMNS, k):
                figures = want[(",".join(names), *(r[c] if c in names else None for c in FILTER_COLUMNS))]
                figures[0] += 1
                figures[1] += r.status == "RECOVERED"
                if r.bike_cost is not None:
                    figures[2] += 1
                    figures[3] = (figures[3] or 0) + r.bike_cost
    got = {tuple(r)[:7]: list(r)[7:] for r in jobs.dashboard_cube(spark, path).collect()}
    assert got == dict(want)


def test_surge_at_the_exact_limit(spark):
    monday = date(2010, 1, 4)
    usual = [1, 3] * 7 + [2]  # mean 2, squares 4 * 15 + 14, so the limit is 2 + 2 * sqrt(14 / 15) = 3.93
    back = sorted(52 * y + k for y in range(1, 6) for k in (-1, 0, 1))
    rows, week = [], 261
    for division, now in (("D1", 4), ("D2", 3)):
        for weeks, n in [*zip(back, usual), (0, now)]:
            day = datetime.combine(monday + timedelta(days=7 * (week - weeks) + 6), datetime.min.time()) + timedelta(hours=23)
            rows += [(f"{division}-{weeks}-{i}", day, division) for i in range(n) for _ in range(2)]
    got = theft_surge_alerts(spark.createDataFrame(rows, "event_unique_id string, occ_date timestamp_ntz, division string")).collect()
    assert [tuple(r) for r in got] == [("D1", monday + timedelta(days=7 * week), 4, 2.0)]
    assert Counter(r[2] for r in rows)["D2"] == 2 * (sum(usual) + 3)
