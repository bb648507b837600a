"""Divide documents into shards of nearly equal bytes by Karmarkar-Karp differencing.

Equal texts form one group that stays in one shard. Differencing keeps partial
partitions (the byte sums of k shards); it repeatedly takes the two with the
largest spread and adds them up in opposite order, so that large sums meet
small ones. What has been combined is again a partial partition, which makes
the method distributable: groups are dealt into cells of some ``CELL_GROUPS``,
each cell is differenced in its own task, and the cells' partitions, k numbers
for thousands of groups, are combined the same way, a thousand in a task, round
by round.

A group that alone outweighs an even shard could not be balanced by anything
else. It is cut into as few parts as fit.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.session import checkpoint_root

CELL_GROUPS = 20_000
CELLS_AT_ONCE = 1_000


def combine(partitions: list[list[int]]) -> list[list[int]]:
    """Difference partial partitions into one; returns for each its shards' final places.

    Every partition lists k sums from large to small. Equal spreads are taken
    in the order given, so the result depends on nothing but the input.
    """
    sums = [list(p) for p in partitions]
    k = len(sums[0])
    heap = [(p[-1] - p[0], i) for i, p in enumerate(sums)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        added = [x + y for x, y in zip(sums[a], reversed(sums[b]))]
        order = sorted(range(k), key=added.__getitem__, reverse=True)
        merges.append((a, b, order))
        sums.append([added[j] for j in order])
        sums[a] = sums[b] = []
        heapq.heappush(heap, (sums[-1][-1] - sums[-1][0], len(sums) - 1))
    places = [[0] * k for _ in sums]
    places[-1] = list(range(k))
    for node in range(len(sums) - 1, len(partitions) - 1, -1):
        a, b, order = merges[node - len(partitions)]
        for place, j in zip(places[node], order):
            places[a][j] = places[b][k - 1 - j] = place
        places[node] = []
    return places[: len(partitions)]


def _join_cells(sums: DataFrame, cells: int, shards: int) -> DataFrame:
    """The shard of every ``place`` of every cell, given the ``bytes`` in each.

    At most :data:`CELLS_AT_ONCE` cells meet in one task. What comes out is again
    a cell, to be combined with others in the next round, until one is left.
    """
    left = -(-cells // CELLS_AT_ONCE)

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        table = frame.pivot(index="cell", columns="place", values="bytes").reindex(columns=range(shards)).fillna(0).astype("int64").sort_index()
        ordered = [sorted(range(shards), key=row.__getitem__, reverse=True) for row in table.values.tolist()]
        final = combine([[row[j] for j in order] for row, order in zip(table.values.tolist(), ordered)])
        found = [
            (c, j, frame["into"].iloc[0], s, row[j])
            for c, row, order, places in zip(table.index, table.values.tolist(), ordered, final) for j, s in zip(order, places)
        ]
        return pd.DataFrame(found, columns=["cell", "place", "into", "shard", "bytes"])

    joined = sums.withColumn("into", F.pmod("cell", F.lit(left))).groupBy("into").applyInPandas(join, "cell long, place int, into long, shard int, bytes long")
    if left == 1:
        return joined.select("cell", "place", "shard")
    joined = joined.checkpoint()
    merged = joined.groupBy(F.col("into").alias("cell"), F.col("shard").alias("place")).agg(F.sum("bytes").alias("bytes"))
    final = _join_cells(merged, left, shards).withColumnsRenamed({"cell": "into", "place": "_place", "shard": "_shard"})
    return joined.withColumnRenamed("shard", "_place").join(final, ["into", "_place"]).select("cell", "place", F.col("_shard").alias("shard"))


def with_shards(rows: DataFrame, size: str, group: str, spread: str, shards: int = 8) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) to ``rows``, balancing the sum of ``size``.

    Rows with equal values of ``group`` share a shard, unless together they
    exceed an even shard; such a group is cut by a hash of column ``spread``.
    Sizes must be positive and groups not null. ``rows`` is read several times.
    An empty table stays empty.
    """
    checkpoint_root(rows.sparkSession)
    weights = rows.groupBy(group).agg(F.sum(size).alias("_bytes")).checkpoint()
    total, groups = weights.agg(F.coalesce(F.sum("_bytes"), F.lit(0)), F.count("*")).first()
    even = max(1, -(-total // shards))
    # At most ``shards`` groups can outweigh an even shard, so this table is tiny.
    cuts = weights.where(F.col("_bytes") > even).select(group, F.ceil(F.col("_bytes") / even).alias("_cuts"))
    parted = rows.join(F.broadcast(cuts), group, "left").withColumn(
        "_part", F.coalesce(F.pmod(F.xxhash64(spread), F.col("_cuts")), F.lit(0)).cast("int")
    ).drop("_cuts")
    cells = -(-groups // CELL_GROUPS) or 1

    def cell_places(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["bytes", "key", "part"], ascending=[False, True, True], ignore_index=True)
        places = combine([[b] + [0] * (shards - 1) for b in frame["bytes"].tolist()])
        return frame.assign(place=[p[0] for p in places])[["key", "part", "cell", "bytes", "place"]]

    key_type = dict(rows.dtypes)[group]
    placed = (
        parted.groupBy(F.col(group).alias("key"), F.col("_part").alias("part")).agg(F.sum(size).cast("long").alias("bytes"))
        .withColumn("cell", F.pmod(F.xxhash64("key", "part"), F.lit(cells)))
        .groupBy("cell").applyInPandas(cell_places, f"key {key_type}, part int, cell long, bytes long, place int").checkpoint()
    )

    sums = placed.groupBy("cell", "place").agg(F.sum("bytes").alias("bytes"))
    final = _join_cells(sums, cells, shards)
    homes = placed.join(final, ["cell", "place"]).select(F.col("key").alias(group), F.col("part").alias("_part"), "shard")
    return parted.join(homes, [group, "_part"]).select(*rows.columns, "shard")


def sharded(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 8) -> DataFrame:
    """``docs`` with column ``shard``, balanced by UTF-8 bytes of text; equal texts stay together. A null text is empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    packed = docs.select(
        F.struct(*(c for c in docs.columns if c != "shard")).alias("row"), F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.md5(text).alias("digest"),
    )
    return with_shards(packed, "size", "digest", "id", shards).select("row.*", "shard")
