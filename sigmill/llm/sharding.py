"""Sharding by fixed virtual slots.

Records are hashed into thousands of virtual slots that never change. A map
assigns each slot to a shard; rebalancing edits the map and moves only the
slots it names, so the other records stay where they are. Maps carry a version.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VIRTUAL_SLOTS = 16384
ROW_BYTES = 16


@dataclass(frozen=True)
class SlotMap:
    """Shard of every virtual slot, in slot order, and the version of this assignment."""

    version: int
    shards: int
    shard_of: tuple[int, ...]


def new_map(slot_bytes: dict[int, int], shards: int, slots: int = VIRTUAL_SLOTS) -> SlotMap:
    """Assign slots to shards, largest first, each to the shard with the fewest bytes."""
    heap = [(0, shard) for shard in range(shards)]
    shard_of = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-slot_bytes.get(s, 0), s)):
        load, shard = heap[0]
        shard_of[slot] = shard
        heapq.heapreplace(heap, (load + slot_bytes.get(slot, 0) + 1, shard))
    return SlotMap(1, shards, tuple(shard_of))


def rebalanced(current: SlotMap, slot_bytes: dict[int, int], shards: int, tolerance: float = 0.02) -> SlotMap:
    """The next version of ``current`` for new sizes or a new number of shards.

    Slots of removed shards move; after that slots move from the fullest shard
    to the emptiest until none holds ``tolerance`` more than the mean, or no
    single move helps.
    """
    held: list[set[int]] = [set() for _ in range(shards)]
    loads = [0] * shards
    homeless = []
    for slot, shard in enumerate(current.shard_of):
        if shard < shards:
            held[shard].add(slot)
            loads[shard] += slot_bytes.get(slot, 0)
        else:
            homeless.append(slot)
    for slot in sorted(homeless, key=lambda s: (-slot_bytes.get(s, 0), s)):
        shard = loads.index(min(loads))
        held[shard].add(slot)
        loads[shard] += slot_bytes.get(slot, 0)
    mean = sum(loads) / shards
    while max(loads) > mean * (1 + tolerance):
        full, empty = loads.index(max(loads)), loads.index(min(loads))
        room = loads[full] - loads[empty]
        fitting = [s for s in held[full] if 0 < slot_bytes.get(s, 0) < room]
        if not fitting:
            break
        slot = min(fitting, key=lambda s: (abs(slot_bytes[s] - room / 2), s))
        held[full].remove(slot)
        held[empty].add(slot)
        loads[full] -= slot_bytes[slot]
        loads[empty] += slot_bytes[slot]
    shard_of = {slot: shard for shard, own in enumerate(held) for slot in own}
    return SlotMap(current.version + 1, shards, tuple(shard_of[s] for s in range(len(current.shard_of))))


def in_virtual_slots(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     slots: int = VIRTUAL_SLOTS, whole_rows: bool = False) -> DataFrame:
    """(id, size, text_crc32, virtual_slot) of every document; with ``whole_rows`` also the row as ``record``.

    size is the text's UTF-8 bytes plus a fixed amount per row; a null text
    counts as empty. The slot comes from id and text, so rows without an id or
    with a repeated one spread too.
    """
    body = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    return docs.select(
        F.col(id_column).alias("id"), (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(id_column), body), F.lit(slots)).cast("int").alias("virtual_slot"),
        *([F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record")] if whole_rows else []))


def slot_sizes(placed: DataFrame) -> tuple[dict[int, int], dict[int, int]]:
    """Bytes and rows of each virtual slot in use (at most as many as there are slots)."""
    rows = placed.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    return {r["virtual_slot"]: r["size"] for r in rows}, {r["virtual_slot"]: r["n"] for r in rows}


def sharded(placed: DataFrame, slot_map: SlotMap, slot_rows: dict[int, int]) -> DataFrame:
    """Add shard and slot, the row's place in its shard, counted from 0 without gaps."""
    table, filled = [], [0] * slot_map.shards
    for virtual, shard in enumerate(slot_map.shard_of):
        if virtual in slot_rows:
            table.append((virtual, shard, filled[shard]))
            filled[shard] += slot_rows[virtual]
    where = placed.sparkSession.createDataFrame(table, "virtual_slot int, shard int, before long")
    inside = Window.partitionBy("virtual_slot").orderBy("id", "text_crc32", "size")
    return (placed.withColumn("inside", F.row_number().over(inside))
            .join(F.broadcast(where), "virtual_slot")
            .withColumn("slot", F.col("before") + F.col("inside") - 1).drop("before", "inside"))
