"""Sharding by fixed virtual slots.

Records hash into a fixed number of virtual slots. The bytes of every slot are
summed, and a small map says which shard holds each slot. The map is a stored
table with versions: rebalancing writes a new version that moves only some
slots, so only their records move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.inputs import stored, table
from revlens.session import fresh_dir

SLOTS = 8192
MAP_SCHEMA = "slot int, part int, parts int, rows long, bytes long, shard int"


def slot_of(text: Column, slots: int = SLOTS) -> Column:
    """Virtual slot of a record: a hash of its text, so equal texts share a slot."""
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(slots)).cast("int")


def part_of(key: Column, parts: Column) -> Column:
    """Part of a divided slot that a record belongs to, from a hash of its key."""
    return F.pmod(F.xxhash64(key, F.lit("part")), parts).cast("int")


def measure_slots(records: DataFrame, shards: int) -> DataFrame:
    """Rows and bytes of every slot part.

    A slot that outweighs half of a shard's fair share (one text copied very
    often) is divided into parts by record key, so that it can be spread. At
    most ``2 * shards`` parts are added to the slots, whatever the input.
    """
    sizes = records.groupBy("slot").agg(F.sum("size").alias("bytes")).collect()
    fair = sum(r["bytes"] for r in sizes) / shards
    heavy = {r["slot"]: int(-(-2 * r["bytes"] // fair)) for r in sizes if 2 * r["bytes"] > fair}
    parts = F.lit(1)
    for slot, n in heavy.items():
        parts = F.when(F.col("slot") == slot, F.lit(n)).otherwise(parts)
    return (records.withColumn("parts", parts).withColumn("part", part_of(F.col("key"), F.col("parts")))
            .groupBy("slot", "part", "parts").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")))


def every_part(sizes: list[dict], slots: int) -> list[dict]:
    """``sizes`` with a row for each part of each slot, empty ones too, so that later records find theirs."""
    parts = dict.fromkeys(range(slots), 1) | {r["slot"]: r["parts"] for r in sizes}
    known = {(r["slot"], r["part"]): r for r in sizes}
    return [known.get((slot, part), {"slot": slot, "part": part, "parts": n, "rows": 0, "bytes": 0})
            for slot, n in parts.items() for part in range(n)]


def assign_slots(sizes: list[dict], shards: int) -> list[dict]:
    """First map: slots by falling size, each to the shard with the fewest bytes so far."""
    load = [(0, s) for s in range(shards)]
    out = []
    for r in sorted(sizes, key=lambda r: (-r["bytes"], r["slot"], r["part"])):
        total, shard = heapq.heappop(load)
        heapq.heappush(load, (total + r["bytes"], shard))
        out.append({**r, "shard": shard})
    return out


def rebalance(slot_map: list[dict], shards: int, tolerance: float = 0.01) -> list[dict]:
    """Edit a map for new sizes or another shard count, moving few slots.

    Slots of shards that no longer exist go to the lightest shard. Then slots
    move from the heaviest to the lightest shard, each the largest one that
    narrows their gap, until all shards are within ``tolerance`` of the fair
    share or no move helps.
    """
    held: dict[int, list[dict]] = {s: [] for s in range(shards)}
    load = dict.fromkeys(held, 0)

    def put(r: dict, shard: int) -> None:
        held[shard].append({**r, "shard": shard})
        load[shard] += r["bytes"]

    for r in slot_map:
        if r["shard"] in held:
            put(r, r["shard"])
    for r in slot_map:
        if r["shard"] not in held:
            put(r, min(load, key=load.get))
    fair = sum(load.values()) / shards
    while load:
        high, low = max(load, key=load.get), min(load, key=load.get)
        gap = load[high] - load[low]
        fits = [r for r in held[high] if 0 < r["bytes"] < gap]
        if gap <= tolerance * fair or not fits:
            break
        move = min(fits, key=lambda r: abs(gap / 2 - r["bytes"]))
        held[high].remove(move)
        load[high] -= move["bytes"]
        put(move, low)
    return [r for rows in held.values() for r in rows]


def save_map(spark: SparkSession, slot_map: list[dict], folder: str, version: int) -> None:
    """Store a map as version ``version``; an existing version is never changed."""
    names = [c.split()[0] for c in MAP_SCHEMA.split(", ")]
    rows = [tuple(r[n] for n in names) for r in slot_map]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{folder}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(f"{folder}/version={version}")


def in_parts(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Records with the part of their slot, as the map divides it."""
    parts = slot_map.groupBy("slot").agg(F.first("parts").alias("parts"))
    return (records.join(F.broadcast(parts), "slot")
            .withColumn("part", part_of(F.col("key"), F.col("parts"))).drop("parts"))


def place(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Give each record its shard and its place there, counted from 0 without gaps.

    Places run slot by slot: the start of a slot part comes from the number of
    records in those before it, the place within it from a window over that
    part only. The map has a row for each slot part, a number fixed by
    ``SLOTS`` and the shard count, so records that came after it have a shard too.
    """
    before = Window.partitionBy("shard").orderBy("slot", "part").rowsBetween(Window.unboundedPreceding, -1)
    parted = in_parts(records, slot_map)
    now = parted.groupBy("slot", "part").agg(F.count(F.lit(1)).alias("now"))
    starts = slot_map.select("slot", "part", "shard").join(now, ["slot", "part"]).select(
        "slot", "part", "shard", F.coalesce(F.sum("now").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("slot", "part").orderBy("key", "size", "text_crc32")
    return (parted
            .withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), ["slot", "part"])
            .withColumn("place", F.col("start") + F.col("place")))


def shard_records(docs: DataFrame, shards: int, folder: str, key: str = "doc_id", text: str = "text",
                  slots: int = SLOTS) -> DataFrame:
    """Spread documents over ``shards`` shards of nearly equal bytes.

    Returns a row for each input row: key, size (UTF-8 bytes of the text plus
    one), text_crc32, slot, part, shard and place. The slot map is stored as
    version 0 in ``folder``. Equal texts share a shard unless they outweigh
    half of one. A null text has size 1 and the checksum of an empty text; a
    null key is hashed like any other; repeated rows each get a place; an empty
    table gives an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    records = shard_columns(docs, key, text, slots)
    sizes = [r.asDict() for r in measure_slots(records, shards).collect()]
    save_map(spark, assign_slots(every_part(sizes, slots), shards), folder, 0)
    return place(records, read_map(spark, folder, 0))


def shard_columns(docs: DataFrame, key: str, text: str, slots: int) -> DataFrame:
    """What sharding needs to know of each document: key, size, text_crc32 and slot."""
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return stored(docs.select(F.col(key).alias("key"), (F.octet_length(raw) + F.lit(1)).cast("long").alias("size"),
                              F.crc32(raw).alias("text_crc32"), slot_of(F.col(text), slots).alias("slot")), "shard-records")


def reshard_records(docs: DataFrame, shards: int, folder: str, version: int, key: str = "doc_id", text: str = "text",
                    slots: int = SLOTS) -> DataFrame:
    """Place documents that have grown or changed since map ``version`` was made, or on another number of shards.

    Measures the slots anew, moves only as many as the balance needs, and
    stores the edited map as the next version. Returns what ``shard_records`` does.
    """
    spark = docs.sparkSession
    records, old = shard_columns(docs, key, text, slots), read_map(spark, folder, version)
    now = in_parts(records, old).groupBy("slot", "part").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"))
    nothing = F.lit(0).cast("long")
    edited = old.drop("rows", "bytes").join(now, ["slot", "part"], "left").withColumns(
        {"rows": F.coalesce("rows", nothing), "bytes": F.coalesce("bytes", nothing)})
    save_map(spark, rebalance([r.asDict() for r in edited.orderBy("slot", "part").collect()], shards), folder, version + 1)
    return place(records, read_map(spark, folder, version + 1))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents over eight shards of nearly equal bytes."""
    placed = shard_records(table(spark, root, "documents"), 8, fresh_dir(spark, "slot-map"))
    return placed.select(F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("place").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                         F.col("slot").alias("virtual_slot"))
