"""Brands, values and chances of recovery of single cases, on invented cases with a known rule behind them."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from spokewise import schema
from spokewise.plans import cases

SCHEMA = schema.T.StructType([schema.T.StructField("case_id", schema.T.LongType()), *schema.ANALYSIS_SCHEMA.fields])
CHANCE = {"OUTSIDE": 0.5, "HOUSE": 0.05}
PRICE = {"GIANT": 600, "KESTRISKUM": 2000}
SPELLINGS = {"GIANT": ["GIANT", "GIANT", "GI", " gaint"], "KESTRISKUM": ["KESTRISKUM", "KESTRISKUM", "KESTR-ISKUM", "KESTRISKM"]}


def table(spark, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMA.fields) for r in rows], SCHEMA)


def invented(n=3000):
    """Recoveries depend on the premises, and division D2 finds half of what others do; values depend on brand and type."""
    pick, rows = random.Random(3), []
    for i in range(n):
        brand, premises, division = pick.choice([*PRICE]), pick.choice([*CHANCE]), pick.choice(["D1", "D2", "D3", None])
        chance = CHANCE[premises] * (0.5 if division == "D2" else 1)
        status = "UNKNOWN" if i % 20 == 0 else "RECOVERED" if pick.random() < chance else "STOLEN"
        kind = pick.choice(["MT", "EL", None])
        value = PRICE[brand] * (2 if kind == "EL" else 1) * math.exp(pick.gauss(0, 0.2))
        rows.append({
            "case_id": i, "event_unique_id": f"e{i // 2}", "bike_make": pick.choice(SPELLINGS[brand]), "premises": premises, "division": division,
            "bike_type": kind, "status": status, "bike_cost": [None, Decimal(0)][i % 2] if i % 7 == 0 else Decimal(round(value, 2)).quantize(Decimal("0.01")),
            "occ_month": pick.choice(["JULY", "", None]), "occ_hour": pick.choice([3, 15, None]), "bike_model": pick.choice(["", "X", None]),
            "_brand": brand, "_value": value,
        })
    return rows


@pytest.fixture(scope="module")
def rows():
    return invented()


@pytest.fixture(scope="module")
def branded(spark, rows):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return cases.with_brand(table(spark, rows)).checkpoint()


def test_every_spelling_has_its_brand(branded, rows):
    assert {r.case_id: r.brand for r in branded.collect()} == {r["case_id"]: r["_brand"] for r in rows}


def test_makes_that_say_nothing(spark, branded):
    makes = [None, "", "?", "UK", "--", "Öst Bikes"]
    got = cases.with_brand(table(spark, [{"case_id": i, "bike_make": m} for i, m in enumerate(makes)])).collect()
    assert [r.brand for r in sorted(got, key=lambda r: r.case_id)] == ["UNKNOWN"] * 4 + ["--", "ÖST BIKES"]


def test_values_lie_in_their_range(branded, rows):
    got = {r.case_id: r for r in cases.value_estimates(branded).collect()}
    missing = [r for r in rows if not r["bike_cost"]]
    assert sorted(got) == [r["case_id"] for r in missing]
    assert all(got[r["case_id"]].bike_type == r["bike_type"] for r in missing)
    inside = sum(got[r["case_id"]].cost_low <= r["_value"] <= got[r["case_id"]].cost_high for r in missing) / len(missing)
    assert 0.72 < inside < 0.88
    off = sorted(abs(math.log(got[r["case_id"]].estimated_cost / r["_value"])) for r in missing)
    assert off[len(off) // 2] < 0.2


def test_chances_follow_the_circumstances(branded, rows):
    got = {r.case_id: r for r in cases.recovery_scores(branded).collect()}
    assert sorted(got) == [r["case_id"] for r in rows]
    assert all(got[r["case_id"]].recovered == {"RECOVERED": 1, "STOLEN": 0, "UNKNOWN": None}[r["status"]] for r in rows)
    groups = defaultdict(list)
    for r in rows:
        groups[r["premises"], r["division"] == "D2"].append(got[r["case_id"]].recovery_probability)
    for (premises, slow), chances in groups.items():
        assert abs(sum(chances) / len(chances) - CHANCE[premises] * (0.5 if slow else 1)) < 0.06


def test_a_division_that_finds_fewer(branded, rows):
    got = {r.division: r for r in cases.recovery_against_expected(branded).collect()}
    known = [r for r in rows if r["division"] and r["status"] != "UNKNOWN"]
    assert {d: (r.thefts, r.recovered) for d, r in got.items()} == {
        d: (sum(r["division"] == d for r in known), sum(r["division"] == d and r["status"] == "RECOVERED" for r in known)) for d in ("D1", "D2", "D3")
    }
    assert got["D2"].ratio < 0.8 and got["D2"].z_score < -3
    assert got["D1"].ratio > 1 and got["D3"].ratio > 1


def test_nothing_to_learn_from(spark, branded):
    assert cases.recovery_scores(branded.limit(0)).count() == cases.value_estimates(branded.limit(0)).count() == cases.recovery_against_expected(branded.limit(0)).count() == 0
    alone = cases.with_brand(table(spark, [{"case_id": 1, "event_unique_id": "a", "status": "STOLEN"}]))
    assert cases.recovery_scores(alone).first().recovery_probability is None
    assert cases.value_estimates(alone).first().estimated_cost is None
    stolen = cases.with_brand(table(spark, [{"case_id": i, "event_unique_id": f"e{i}", "status": "STOLEN"} for i in range(30)]))
    assert {r.recovery_probability for r in cases.recovery_scores(stolen).collect()} == {0.0}
