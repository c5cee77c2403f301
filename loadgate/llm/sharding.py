"""Assigning rows to shards of equal size by best-fit-decreasing bin packing.

Rows of one group stay together. Groups are the items to pack; as there can be
any number of them, small groups are first bundled by hash, so that the driver
packs a fixed number of items whatever the size of the data.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.common import numbered, stored, whole_text
from loadgate.plans.tables import table

#: Items per shard that the driver packs: bundles of small groups, and as many large groups at most.
ITEMS_PER_SHARD = 512


class FreeRoom:
    """Bins ordered by remaining capacity in a balanced tree (a treap)."""

    def __init__(self):
        self.root = None
        self.random = random.Random(0)

    def add(self, room: int, shard: int) -> None:
        below, above = self._split(self.root, (room, shard))
        self.root = self._join(self._join(below, [(room, shard), self.random.random(), None, None]), above)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room that still holds ``size``."""
        below, above = self._split(self.root, (size, -1))
        if above is None:
            self.root = below
            return None
        parent, node = None, above
        while node[2] is not None:
            parent, node = node, node[2]
        if parent is None:
            above = node[3]
        else:
            parent[2] = node[3]
        self.root = self._join(below, above)
        return node[0]

    def _split(self, node, key):
        """Trees of the keys below ``key`` and of the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], above = self._split(node[3], key)
            return node, above
        below, node[2] = self._split(node[2], key)
        return below, node

    def _join(self, below, above):
        if below is None or above is None:
            return below or above
        if below[1] > above[1]:
            below[3] = self._join(below[3], above)
            return below
        above[2] = self._join(below, above[2])
        return above


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item; a bin is opened when no open one has room."""
    bins, room, opened = [0] * len(sizes), FreeRoom(), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        if sizes[i] > capacity:
            raise ValueError(f"an item of size {sizes[i]} exceeds the capacity {capacity}")
        free, bins[i] = room.take_tightest(sizes[i]) or (capacity, opened)
        opened = max(opened, bins[i] + 1)
        room.add(free - sizes[i], bins[i])
    return bins


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """Best-fit-decreasing at the least capacity found that needs no more than ``shards`` bins."""
    if not sizes:
        return []
    low = max(max(sizes), -(-sum(sizes) // shards))
    high = low + max(sizes)
    best = best_fit_decreasing(sizes, high)
    while high - low > max(1, low // 10_000):
        middle = (low + high) // 2
        bins = best_fit_decreasing(sizes, middle)
        if max(bins) < shards:
            best, high = bins, middle
        else:
            low = middle
    return best


def assign_shards(rows: DataFrame, shards: int | None = None, capacity: int | None = None, size: str = "size",
                  group: str = "group", order: tuple[str, ...] = ("group",)) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 within the shard) to each row.

    Give the number of ``shards`` to fill evenly, or the ``capacity`` in units of
    ``size`` that fixes how many are needed. ``group`` is never null, and rows
    that share it share a shard, so one group can make its shard larger than the
    others. A shard may be empty when there are few groups. ``order`` names the
    columns that decide the slots. ``rows`` is stored first, with all its columns.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    spark, bundle, shard_of = rows.sparkSession, "__bundle", "__shard"
    kept = stored(rows.drop("shard", "slot"), "shard-rows")
    total = kept.agg(F.sum(size)).first()[0] or 0
    items = ITEMS_PER_SHARD * (shards or max(1, -(-total // capacity)))

    groups = kept.groupBy(group).agg(F.sum(size).alias("total"))
    groups = stored(groups.withColumn(bundle, F.pmod(F.xxhash64(group), F.lit(items)).cast("int")), "shard-groups")
    large = F.col("total") * items > total  # fewer than ``items`` groups can be
    own = groups.filter(large).select(group, "total").collect()
    bundles = groups.filter(~large).groupBy(bundle).agg(F.sum("total").alias("total")).collect()
    sizes = [r["total"] for r in (*own, *bundles)]
    bins = pack_evenly(sizes, shards) if shards else best_fit_decreasing(sizes, capacity)

    group_type = kept.schema[group].dataType.simpleString()
    of_group = spark.createDataFrame([(r[group], b) for r, b in zip(own, bins)], f"`{group}` {group_type}, {shard_of} int")
    of_bundle = spark.createDataFrame([(r[bundle], b) for r, b in zip(bundles, bins[len(own):])], f"{bundle} int, __of_bundle int")
    placed = (kept.withColumn(bundle, F.pmod(F.xxhash64(group), F.lit(items)).cast("int"))
              .join(F.broadcast(of_group), group, "left").join(F.broadcast(of_bundle), bundle, "left")
              .withColumn("shard", F.coalesce(shard_of, "__of_bundle")).select(*kept.columns, "shard"))
    return numbered(placed, "shard", list(order), "slot")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes; equal texts share a shard."""
    text = whole_text().cast("binary")
    rows = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.sha2(text, 256).alias("group"))
    placed = assign_shards(rows, shards=16, order=("group", "doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
