"""Near repeats, found bikes and the topic archive, each against a plain statement of its rules."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from spokewise import schema
from spokewise.functions.labels import MAKE_ALIASES
from spokewise.plans import jobs
from spokewise.plans.found_bikes import match_found_bikes
from spokewise.plans.near_repeats import near_repeat_thefts
from spokewise.streaming.archive import archive_messages
from tests.conftest import data_root


def _metres(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (a[2], a[3], b[2], b[3]))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def _followed(rows):
    """Per division, thefts and followed thefts among ``(event, time, lat, lon, division)``, comparing all rows close in time."""
    ordered = sorted((r for r in rows if (r[2], r[3]) != (0, 0)), key=lambda r: r[1])
    result = defaultdict(lambda: [0, 0])
    for i, a in enumerate(ordered):
        found = False
        for b in ordered[i + 1 :]:
            if b[1] > a[1] + timedelta(days=14):
                break
            if b[1] > a[1] and b[0] != a[0] and abs(a[2] - b[2]) < 0.01 and _metres(a, b) <= 200:
                found = True
                break
        if a[4] is not None:
            result[a[4]][0] += 1
            result[a[4]][1] += found
    return {d: (n, k, float((Decimal(100 * k) / n).quantize(Decimal("0.01"), ROUND_HALF_UP))) for d, (n, k) in result.items()}


RECORD = "event_unique_id string, occ_date timestamp_ntz, latitude double, longitude double, division string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_repeats_of_records(spark, folder):
    path = os.path.join(data_root(), folder)
    rows = [tuple(r) for r in jobs.records(spark, path).select("event_unique_id", "occ_date", "latitude", "longitude", "division").collect()]
    assert {r[0]: tuple(r[1:]) for r in jobs.near_repeat_thefts(spark, path).collect()} == _followed(rows)


def test_near_repeats_at_their_limits(spark):
    start = datetime(2020, 3, 1, 12)  # Clocks change within the two weeks in many time zones.
    step = 200 / 6_371_000 * 180 / math.pi  # 200 metres north
    rows = []
    for place, (hours, north) in enumerate([(336, 0.5), (336.001, 0.5), (1, 0.9999), (1, 1.0001), (0, 0.1), (-1, 0.1), (300, 0.9)]):
        for lat, lon in ((43.0 + place, -79.0), (-10.0 - place, 179.99999), (89.9 + place * 0.01, 20.0)):
            rows.append((f"a{place}{lat}", start, lat, lon, f"D{place}"))
            rows.append((f"b{place}{lat}", start + timedelta(hours=hours), lat + step * north * (1 if lat < 89 else -1), lon if lat > 0 else -179.99999, None))
    # One incident never follows itself, however often it is listed; the third time is another one's.
    rows += [("same", start + timedelta(days=d), 50.0, 8.0, "D8") for d in (0, 1, 1, 2, 3)] + [("other", start + timedelta(days=15), 50.0, 8.0, "D9")]
    got = {r[0]: tuple(r[1:]) for r in near_repeat_thefts(spark.createDataFrame(rows, RECORD)).collect()}
    assert [got[f"D{k}"][1] for k in range(7)] == [3, 0, 3, 0, 0, 0, 3]
    assert got["D8"] == (5, 4, 80.0) and got["D9"] == (1, 0, 0.0)


def test_near_repeats_in_a_crowded_place(spark):
    start = datetime(2021, 1, 1)
    rows = [(f"e{i % 900}", start + timedelta(hours=i * 7 % 5000), 43.6 + i % 13 * 3e-4, -79.4 + i % 7 * 4e-4, f"D{i % 3}") for i in range(3000)]
    rows.append((None, start, 43.6, -79.4, "D0"))
    want = _followed(rows[:-1])
    got = {r[0]: tuple(r[1:]) for r in near_repeat_thefts(spark.createDataFrame(rows, RECORD)).collect()}
    assert {d: v[1] for d, v in got.items()} == {d: v[1] for d, v in want.items()} and got["D0"][0] == want["D0"][0] + 1


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_found_bikes(spark, folder):
    path = os.path.join(data_root(), folder)
    brands = {s: b for b, spellings in MAKE_ALIASES.items() for s in spellings}
    found, stolen = [], defaultdict(list)
    for r in jobs.clean_theft_reports(spark, path).collect():
        make = "UNKNOWN" if r.bike_make is None else brands.get(r.bike_make.strip(), r.bike_make.strip())
        key = (make, r.bike_model) if make != "UNKNOWN" and r.bike_model else None
        if r.primary_offence == "PROPERTY - FOUND":
            found.append((r, key))
        elif r.status == "STOLEN" and r.event_unique_id is not None and key:
            stolen[key].append((r.occ_date, r.event_unique_id))
    want = Counter()
    for r, key in found:
        matches = [(d, e) for d, e in stolen.get(key, []) if d <= r.occ_date]
        latest = max((d for d, _ in matches), default=None)
        want[r._id, r.event_unique_id, len({e for _, e in matches}), min((e for d, e in matches if d == latest), default=None), latest] += 1
    got = Counter(map(tuple, jobs.match_found_bikes(spark, path).collect()))
    assert got == want and (folder == "odd" or any(k[2] for k in want))


def test_found_bikes_of_a_popular_model(spark):
    columns = "_id long, event_unique_id string, primary_offence string, status string, bike_make string, bike_model string, occ_date timestamp_ntz"
    day = [datetime(2022, 1, 1) + timedelta(days=d) for d in range(10)]
    theft = ("THEFT UNDER", "STOLEN", "GI", "ESCAPE")
    rows = [
        (1, "e2", *theft, day[1]), (2, "e1", *theft, day[1]), (3, "e2", *theft, day[3]), (4, "e3", None, "STOLEN", "GIANT", "ESCAPE", day[5]),
        (5, "e4", "THEFT UNDER", "RECOVERED", "GIANT", "ESCAPE", day[5]), (6, None, *theft, day[5]), (7, "e5", "THEFT UNDER", "STOLEN", "OT", "ESCAPE", day[0]),
    ]
    found = [(day[0], "GIANT", "ESCAPE"), (day[1], "GIANT", "ESCAPE"), (day[4], "GI", "ESCAPE"), (day[4], "GI", "ESCAPE"), (day[9], "GIANT", "ESCAPE"), (day[9], None, "ESCAPE"), (day[9], "GI", "")]
    rows += [(9, f"f{i}", "PROPERTY - FOUND", "STOLEN", make, model, d) for i, (d, make, model) in enumerate(found)]
    got = sorted((tuple(r)[1:] for r in match_found_bikes(spark.createDataFrame(rows, columns)).collect()), key=lambda r: r[0])
    nothing = (0, None, None)
    want = [nothing, (2, "e1", day[1]), (2, "e2", day[3]), (2, "e2", day[3]), (3, "e3", day[5]), nothing, nothing]
    assert got == [(f"f{i}", *w) for i, w in enumerate(want)]


def test_archive_across_runs(spark, tmp_dir):
    # Made-up messages, with a gap in the offsets, repeated values and one that is no JSON.
    offsets = [*range(5, 60), *range(1000, 1040)]
    rows = [(o, o % 3, datetime(2025, 7, 1), '{"a":"1"}' if o % 5 else "junk") for o in offsets]
    source = f"{tmp_dir}/topic"

    def run(upto):
        spark.createDataFrame(rows[:upto], schema.MESSAGE_SCHEMA).write.mode("overwrite").parquet(source)
        return archive_messages(spark.read.parquet(source), 12, f"{tmp_dir}/out").collect()

    assert run(0) == []
    first = run(30)
    assert run(30) == first or sorted(run(30)) == sorted(first)
    ledger = run(len(rows))
    assert set(first) < set(ledger)
    taken = Counter()
    for r in ledger:
        taken[r.batch] += r.messages
        assert r.messages == sum(o % 3 == r.topic_partition and r.first_offset <= o <= r.last_offset for o in offsets)
    assert max(taken.values()) <= 12 and sum(taken.values()) == len(rows)
    for partition in range(3):
        ranges = [(r.first_offset, r.last_offset) for r in sorted(ledger) if r.topic_partition == partition]
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    archived = spark.read.parquet(f"{tmp_dir}/out/archive").select("msg_offset", "topic_partition", "value").collect()
    assert sorted(map(tuple, archived)) == [(o, p, v) for o, p, _, v in rows]
