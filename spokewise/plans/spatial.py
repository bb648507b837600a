"""Spatial hotspots: connected regions of hot grid cells, and k-means theft clusters."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.plans.graph import connected_components
from spokewise.plans.insights import HOTSPOT_GRID_SQL, hotspot_grid
from spokewise.schema import RECOVERED

HOT_FACTOR = 5
EARTH_RADIUS_KM = 6371.0

# The eight neighbours of a grid cell (and the cell itself).
_OFFSETS = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]


def hot_cells(t: DataFrame, factor: int = HOT_FACTOR) -> DataFrame:
    """Grid cells whose theft count is at least ``factor`` times the mean over cells.

    Compared exactly in integers: ``theft_count * cells >= factor * rows``. The
    totals are scalar subqueries over the (partially aggregated) cell counts.
    """
    cells = hotspot_grid(t).select("cell_y", "cell_x", "theft_count")
    totals = cells.agg(F.struct(F.sum("theft_count").alias("rows"), F.count(F.lit(1)).alias("cells"))).scalar()
    return cells.where(F.col("theft_count") * totals["cells"] >= F.lit(factor) * totals["rows"])


def hotspot_regions(t: DataFrame, factor: int = HOT_FACTOR) -> DataFrame:
    """Hot cells grouped into regions of cells touching by side or corner.

    Neighbour pairs come from an equi-join of each hot cell's nine candidate
    positions with the hot cells (at most eight partners per cell, never all
    pairs); regions are connected components labelled by their smallest cell.
    """
    hot = hot_cells(t, factor).checkpoint()
    cell_id = F.struct(F.col("cell_y").alias("y"), F.col("cell_x").alias("x"))
    vertices = hot.select(cell_id.alias("id"))
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in _OFFSETS])
    around = hot.select(cell_id.alias("src"), F.explode(offsets).alias("o")).select(
        "src", F.struct((F.col("src.y") + F.col("o.dy")).alias("y"), (F.col("src.x") + F.col("o.dx")).alias("x")).alias("dst")
    )
    edges = around.join(vertices.withColumnRenamed("id", "dst"), "dst").select("src", "dst")
    labels = connected_components(vertices, edges)
    labelled = hot.join(labels, hot["cell_y"].eqNullSafe(labels["id.y"]) & hot["cell_x"].eqNullSafe(labels["id.x"])).select(
        "cell_y", "cell_x", "theft_count", F.col("component.y").alias("region_y"), F.col("component.x").alias("region_x")
    )
    sizes = labelled.groupBy("region_y", "region_x").agg(
        F.count(F.lit(1)).alias("region_cells"), F.sum("theft_count").alias("region_thefts")
    )
    return labelled.join(sizes, ["region_y", "region_x"]).select(
        "cell_y", "cell_x", "theft_count", "region_y", "region_x", "region_cells", "region_thefts"
    ).orderBy("cell_y", "cell_x")


def plausible_location(lat: str = "latitude", lon: str = "longitude"):
    """Coordinates inside the valid range and not the (0, 0) placeholder."""
    la, lo = F.col(lat), F.col(lon)
    return la.between(-90, 90) & lo.between(-180, 180) & ~((la == 0) & (lo == 0))


def hotspot_clusters_kmeans(t: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Partition theft locations into ``k`` clusters; one row per cluster with its centre.

    Identical coordinates are first collapsed into weighted points (a partial
    aggregate), so the distributed k-means (k-means|| start) iterates over
    distinct places rather than every report. Placeholder (0, 0) and
    out-of-range coordinates are left out of the fit and the counts. Places are
    compared as points on a sphere, since a degree of longitude is shorter than
    one of latitude.
    """
    points = (
        t.where(plausible_location())
        .groupBy("latitude", "longitude")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"), F.count_if(F.col("status") == RECOVERED).alias("recovered"))
    )
    lat, lon = F.radians("latitude"), F.radians("longitude")
    on_sphere = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    features = VectorAssembler(inputCols=[*on_sphere], outputCol="features").transform(
        points.withColumns({axis: value * EARTH_RADIUS_KM for axis, value in on_sphere.items()})
    )
    model = KMeans(k=k, seed=seed, maxIter=max_iter, weightCol="weight", featuresCol="features").fit(features)
    assigned = model.transform(features)
    summary = assigned.groupBy(F.col("prediction").alias("cluster_id")).agg(
        F.sum("weight").cast("bigint").alias("theft_count"),
        F.sum("recovered").cast("bigint").alias("recovered"),
        (F.sum(F.col("latitude") * F.col("weight")) / F.sum("weight")).alias("center_latitude"),
        (F.sum(F.col("longitude") * F.col("weight")) / F.sum("weight")).alias("center_longitude"),
    )
    return summary.select(
        F.col("cluster_id").cast("int"), "center_latitude", "center_longitude", "theft_count", "recovered"
    ).orderBy(F.desc("theft_count"), "cluster_id")


HOTSPOT_REGIONS_SQL = f"""
WITH RECURSIVE cells AS ({HOTSPOT_GRID_SQL}),
hot AS (
  SELECT cell_y, cell_x, theft_count FROM cells
  WHERE theft_count * (SELECT count(*) FROM cells) >= {HOT_FACTOR} * (SELECT sum(theft_count) FROM cells)
),
links AS (
  SELECT a.cell_y AS y, a.cell_x AS x, b.cell_y AS ny, b.cell_x AS nx
  FROM hot a JOIN hot b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
),
reach(y, x, ry, rx) AS (
  SELECT cell_y, cell_x, cell_y, cell_x FROM hot
  UNION
  SELECT r.y, r.x, l.ny, l.nx FROM reach r JOIN links l ON r.ry = l.y AND r.rx = l.x
),
labelled AS (
  SELECT y, x, min({{'y': ry, 'x': rx}}) AS region FROM reach GROUP BY y, x
),
regions AS (
  SELECT l.region, count(*) AS region_cells, sum(h.theft_count) AS region_thefts
  FROM labelled l JOIN hot h ON h.cell_y = l.y AND h.cell_x = l.x GROUP BY l.region
)
SELECT h.cell_y, h.cell_x, h.theft_count, l.region.y AS region_y, l.region.x AS region_x,
       r.region_cells, CAST(r.region_thefts AS BIGINT) AS region_thefts
FROM hot h JOIN labelled l ON h.cell_y = l.y AND h.cell_x = l.x JOIN regions r ON r.region = l.region
ORDER BY h.cell_y, h.cell_x
"""
