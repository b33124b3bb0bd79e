"""Shards of near-equal size, held together by a table of virtual slots.

A document's slot is a hash of its id, fixed for good. Slots are many (thousands) and shards few,
so shards are balanced by handing slots around: only the slot table changes, and a document moves
only when its slot does. Every edit writes a new version of the table.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
MAP_SCHEMA = "slot int, shard int, bytes long"


def sized_documents(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Id, size (UTF-8 bytes and one end mark), text checksum and slot of every document.

    A NULL text counts as empty. Rows without an id are dealt by their text.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    spread = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.col("text")))
    return docs.select(F.col("doc_id").cast("long"),
                       (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"),
                       F.pmod(spread, F.lit(slots)).cast("int").alias("slot"))


def slot_bytes(sized: DataFrame) -> list[tuple[int, int]]:
    """Bytes of every used slot: at most one small row for each slot, whatever the corpus."""
    return [(r.slot, r.bytes) for r in
            sized.groupBy("slot").agg(F.sum("size").alias("bytes")).collect()]


def balance(used: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Give each slot, the largest first, to the shard that holds the fewest bytes."""
    loads = [(0, shard) for shard in range(shards)]
    owner = {}
    for slot, size in sorted(used, key=lambda s: (-s[1], s[0])):
        load, shard = heapq.heappop(loads)
        owner[slot] = shard
        heapq.heappush(loads, (load + size, shard))
    return owner


def rebalance(used: list[tuple[int, int]], owner: dict[int, int], shards: int) -> dict[int, int]:
    """Edit an existing map for ``shards`` shards, moving few slots.

    Slots new to the map, and those of shards that are no more, go to the lightest shard. Then
    the fullest shard hands slots to the emptiest while it stays the fuller of the two.
    """
    sizes = dict(used)
    held: dict[int, list[int]] = {shard: [] for shard in range(shards)}
    loads = dict.fromkeys(held, 0)
    homeless = []
    for slot in sizes:
        shard = owner.get(slot)
        if shard in held:
            held[shard].append(slot)
            loads[shard] += sizes[slot]
        else:
            homeless.append(slot)

    def give(slot, shard):
        held[shard].append(slot)
        loads[shard] += sizes[slot]

    for slot in sorted(homeless, key=lambda s: (-sizes[s], s)):
        give(slot, min(loads, key=lambda s: (loads[s], s)))
    while True:
        full, empty = max(loads, key=loads.get), min(loads, key=loads.get)
        gap = loads[full] - loads[empty]
        fitting = [s for s in held[full] if 0 < 2 * sizes[s] <= gap]
        if not fitting:
            return {slot: shard for shard, slots in held.items() for slot in slots}
        slot = max(fitting, key=lambda s: (sizes[s], -s))
        held[full].remove(slot)
        loads[full] -= sizes[slot]
        give(slot, empty)


def write_slot_map(spark: SparkSession, folder: str, version: int, owner: dict[int, int],
                   used: list[tuple[int, int]]) -> str:
    """Store one version of the slot-to-shard map; earlier versions stay as they are."""
    path = f"{folder}/version={version}"
    sizes = dict(used)
    rows = [(slot, shard, sizes.get(slot, 0)) for slot, shard in sorted(owner.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(path)
    return path


def read_slot_map(spark: SparkSession, path: str) -> dict[int, int]:
    return {r.slot: r.shard for r in spark.read.schema(MAP_SCHEMA).parquet(path).collect()}


def place_documents(sized: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Shard of every document and its row number there, from 0 without gaps.

    Rows are numbered inside their slot; a slot starts where the one before it in its shard
    ends. So no task ever holds a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = sized.groupBy("slot").agg(F.count("*").alias("rows"))
    starts = (counts.join(slot_map.select("slot", "shard"), "slot")
              .select("slot", "shard",
                      F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("slot").orderBy("doc_id", "text_crc32"))
    # The map has one row for each slot, a fixed number.
    return (sized.withColumn("nth", within).join(F.broadcast(starts), "slot")
            .select("doc_id", "size", "text_crc32", "shard", F.col("slot").alias("virtual_slot"),
                    (F.col("start") + F.col("nth") - 1).alias("position")))
