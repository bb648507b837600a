"""Hotspot regions against a brute-force flood fill; clusters, models and aliases on planted data."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from spokewise import schema
from spokewise.plans import aliases, graph, models, spatial


def table(spark, rows):
    names = schema.ANALYSIS_COLUMNS
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schema.ANALYSIS_SCHEMA)


def flood_fill_regions(cells: dict) -> dict:
    """Brute force: regions of hot cells by breadth-first search over the eight neighbours."""
    total = sum(cells.values())
    hot = {c for c, n in cells.items() if n * len(cells) >= 5 * total}
    region = {}
    for start in sorted(hot):
        if start in region:
            continue
        seen, todo = {start}, [start]
        while todo:
            y, x = todo.pop()
            for dy in (-1, 0, 1):
                for dx in (-1, 0, 1):
                    nb = (y + dy, x + dx)
                    if nb in hot and nb not in seen:
                        seen.add(nb)
                        todo.append(nb)
        label = min(seen)
        for c in seen:
            region[c] = (label, len(seen), sum(cells[m] for m in seen))
    return region


def test_hotspot_regions_match_flood_fill(spark):
    rng = random.Random(5)
    rows, cells = [], {}
    # Invented coordinates: a few dense blobs (one diagonal chain) over a sparse background.
    dense = [(4365, -7940), (4366, -7941), (4367, -7942), (4370, -7930), (4370, -7931), (4380, -7950)]
    for i in range(400):
        y, x = rng.randrange(4350, 4390), rng.randrange(-7960, -7920)
        rows.append((y, x))
    for c in dense:
        rows.extend([c] * 60)
    data = []
    for y, x in rows:
        cells[(y, x)] = cells.get((y, x), 0) + 1
        data.append({"latitude": (y + 0.5) / 100, "longitude": (x + 0.5) / 100, "event_unique_id": "e"})
    got = {(r.cell_y, r.cell_x): ((r.region_y, r.region_x), r.region_cells, r.region_thefts)
           for r in spatial.hotspot_regions(table(spark, data)).collect()}
    assert got == flood_fill_regions(cells)
    assert len({v[0] for v in got.values()}) >= 3


def test_connected_components_long_chain(spark):
    ids = list(range(30))
    vertices = spark.createDataFrame([(i,) for i in ids], "id long")
    edges = spark.createDataFrame([(i, i + 1) for i in range(29) if i != 14], "src long, dst long")
    got = {r.id: r.component for r in graph.connected_components(vertices, edges).collect()}
    assert got == {i: (0 if i <= 14 else 15) for i in ids}


def test_kmeans_finds_planted_centres(spark):
    rng = random.Random(3)
    centres = [(43.65, -79.38), (43.75, -79.25), (43.70, -79.50)]
    rows = [{"latitude": cy + rng.gauss(0, 0.003), "longitude": cx + rng.gauss(0, 0.003), "status": "STOLEN"}
            for cy, cx in centres for _ in range(300)]
    rows += [{"latitude": 0.0, "longitude": 0.0, "status": "STOLEN"}] * 50
    got = spatial.hotspot_clusters_kmeans(table(spark, rows), k=3).collect()
    assert sum(r.theft_count for r in got) == 900
    for cy, cx in centres:
        assert min(abs(r.center_latitude - cy) + abs(r.center_longitude - cx) for r in got) < 0.005


def planted(spark, n=4000, seed=1):
    """Invented records where recovery depends on premises and cost depends on make and type."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        premises = rng.choice(["HOUSE", "OUTSIDE", "TRANSIT", "APARTMENT"])
        make = rng.choice(["GI", "TREK", "ACME", "ZED"])
        btype = rng.choice(["MT", "RG", "EL"])
        p = 0.5 if premises == "HOUSE" else 0.03
        base = {"GI": 600, "TREK": 1500, "ACME": 200, "ZED": 900}[make] * {"MT": 1.0, "RG": 0.7, "EL": 3.0}[btype]
        cost = None if i % 10 == 0 else Decimal(str(round(base * rng.uniform(0.8, 1.25), 2)))
        rows.append({
            "event_unique_id": f"e{i}", "premises": premises, "bike_make": make, "bike_type": btype,
            "bike_model": f"m{rng.randrange(20)}", "bike_speed": rng.choice([1, 7, 21]), "occ_year": 2015 + i % 9,
            "occ_month": "JULY", "occ_hour": rng.randrange(24), "division": rng.choice(["D1", "D2"]),
            "status": "RECOVERED" if rng.random() < p else "STOLEN", "bike_cost": cost,
        })
    return table(spark, rows)


def test_recovery_model_learns_planted_signal(spark):
    scored = models.recovery_likelihood_model(planted(spark))
    assert scored.count() == 4000
    assert scored.first().held_out_auc > 0.75
    by_place = {r.premises: r.p for r in scored.groupBy("premises").agg(F.avg("recovery_probability").alias("p")).collect()}
    assert by_place["HOUSE"] > 2 * max(v for k, v in by_place.items() if k != "HOUSE")


def test_cost_model_beats_the_median_on_held_out_rows(spark):
    t = planted(spark)
    priced = t.where(F.col("bike_cost") > 0)
    train, test = priced.randomSplit([0.8, 0.2], seed=4)
    hidden = test.withColumn("truth", F.col("bike_cost")).withColumn("bike_cost", F.lit(None).cast("decimal(12,2)"))
    fitted = models.cost_pipeline().fit(
        models.cost_features(train).withColumn("log_cost", F.log1p(F.col("bike_cost").cast("double")))
    )
    pred = fitted.transform(models.cost_features(hidden).join(hidden.select("event_unique_id", "truth"), "event_unique_id"))
    median = train.approxQuantile("bike_cost", [0.5], 0.0)[0]
    err = pred.select(
        F.avg(F.abs(F.expm1("prediction") - F.col("truth"))).alias("model"),
        F.avg(F.abs(F.lit(float(median)) - F.col("truth"))).alias("median"),
    ).first()
    assert err.model < 0.5 * err.median
    imputed = models.cost_imputation_model(t)
    assert imputed.count() == t.where(F.col("bike_cost").isNull() | (F.col("bike_cost") == 0)).count()


def edit_distance(a: str, b: str) -> int:
    """Brute force: insertions, deletions, replacements and swaps of neighbours each cost one."""
    d = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) + 1):
        for j in range(len(b) + 1):
            if min(i, j) == 0:
                d[i][j] = max(i, j)
                continue
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[-1][-1]


def test_alias_groups(spark):
    makes = {"GIANT": 50, "GIANT BICYCLE": 10, "GI": 40, "GAINT": 3, "TREK": 30, "TREK BIKES": 5, "TR": 20,
             "KESTRAN": 20, "KESTRAM": 2, "KE": 9, "OT": 30, "UK": 12, "ZEPHYRINE": 4, "ZEPHYRINA": 1}
    rows = [{"bike_make": m} for m, n in makes.items() for _ in range(n)]
    got = {r.raw_make: r.proposed_brand for r in aliases.make_alias_discovery(table(spark, rows)).collect()}
    assert "OT" not in got and "UK" not in got
    assert got["GAINT"] == got["GI"] == got["GIANT BICYCLE"] == "GIANT"
    assert got["TREK BIKES"] == got["TR"] == "TREK"
    assert got["KESTRAM"] == got["KE"] == got["KESTRAN"] == "KESTRAN"
    assert got["ZEPHYRINA"] == "ZEPHYRINE"
    # Every one-edit pair of long keys is linked, as a pairwise check states.
    keys = {m: m.replace(" BICYCLE", "").replace(" BIKES", "") for m in got}
    for a in got:
        for b in got:
            if len(keys[a]) >= 5 and len(keys[b]) >= 5 and edit_distance(keys[a], keys[b]) <= 1:
                assert got[a] == got[b], (a, b)


def test_connected_components_rounds_grow_slowly(spark, monkeypatch):
    calls = {"n": 0}
    real = graph.F.least

    def counting_least(*cols):
        calls["n"] += 1
        return real(*cols)

    monkeypatch.setattr(graph.F, "least", counting_least)
    n = 256
    vertices = spark.createDataFrame([(i,) for i in range(n)], "id long")
    edges = spark.createDataFrame([(i, i + 1) for i in range(n - 1)], "src long, dst long")
    got = {r.id: r.component for r in graph.connected_components(vertices, edges).collect()}
    assert set(got.values()) == {0}
    rounds = calls["n"] // 3
    assert rounds <= 20, rounds
