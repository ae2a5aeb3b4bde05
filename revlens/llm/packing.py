"""Packing documents into training sequences by minimum bin slack.

Each sequence is filled by the best combination of the lengths still to be
placed: a subset-sum table, kept as one bit set for each length, finds the
fullest feasible sum. Only the number of pieces of each length matters, so the
plan is made over counts: a combination is repeated as often as the counts
allow, and the plan has at most a few combinations for each length, however
many documents there are. Spark then deals the pieces out by their rank within
their length.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.inputs import stored, table
from revlens.llm.tokens import tokenizer_file, with_token_ids

# Parts into which the pieces of one length are split to be ranked.
RANK_PARTS = 64

PLAN_SCHEMA = "length int, first long, last long, sequence long, copies int, at int"


def fullest(counts: dict[int, int], room: int) -> Counter:
    """A combination of the counted lengths with the greatest sum of at most ``room``.

    It holds the longest length left, which is the hardest to place; the rest
    of the room is filled by subset sums over the other lengths, longest first.
    ``reach[i]`` has bit s set if the first i items can sum to s.
    """
    longest = max(counts)
    picked, room = Counter({longest: 1}), room - longest
    left = dict(counts)
    left[longest] -= 1
    items, reach, mask = [], [1], (1 << (room + 1)) - 1
    for length in sorted(left, reverse=True):
        take = 1  # copies in powers of two, so that any number up to the count can be made
        rest = min(left[length], room // length)
        while rest > 0 and not reach[-1] >> room & 1:
            size = min(take, rest)
            items.append((length, size))
            reach.append((reach[-1] | reach[-1] << (length * size)) & mask)
            rest -= size
            take *= 2
    total = reach[-1].bit_length() - 1
    for i in range(len(items), 0, -1):
        length, size = items[i - 1]
        if not reach[i - 1] >> total & 1:
            picked[length] += size
            total -= length * size
    return picked


def plan_sequences(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows of ``PLAN_SCHEMA``: which ranks of a length go to which sequences, and where they start there.

    A combination is used for as many sequences as its scarcest length allows.
    Ranks ``first`` to ``last`` of a length then fill ``copies`` places in each
    of the sequences from ``sequence`` on, the first place starting at ``at``.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    used: Counter = Counter()
    plan, sequence = [], 0
    while left:
        combination = fullest(left, room)
        times = min(left[n] // k for n, k in combination.items())
        at = 0
        for n, k in sorted(combination.items(), reverse=True):
            plan.append((n, used[n], used[n] + k * times - 1, sequence, k, at))
            at += n * k
            used[n] += k * times
            left[n] -= k * times
            if not left[n]:
                del left[n]
        sequence += times
    return plan


def pack(pieces: DataFrame, room: int, order: list[str], parts: int = RANK_PARTS) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, whose ``length`` is from 1 to ``room``.

    ``order`` identifies a piece. A length's pieces are split into ``parts`` by
    hash and ranked within each, so a length that very many documents share is
    not ranked in one task. The counts have at most ``room * parts`` rows.
    """
    spark = pieces.sparkSession
    split = pieces.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    sizes = stored(split.groupBy("length", "part").agg(F.count("*").alias("n")), "length-counts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(counts, room), PLAN_SCHEMA)
    within = Window.partitionBy("length", "part").orderBy(*order)
    ranked = (split.withColumn("rank", F.row_number().over(within) - 1)
              .join(starts, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("base")))
    steps = plan.groupBy("length").agg(F.sort_array(F.collect_list(F.struct(
        "first", "last", "sequence", "copies", "at"))).alias("steps"))
    step = F.expr("filter(steps, s -> rank between s.first and s.last)[0]")
    return (ranked.join(F.broadcast(steps), "length").withColumn("step", step).withColumn("turn", F.expr("rank - step.first"))
            .withColumn("sequence_id", F.expr("step.sequence + turn div step.copies"))
            .withColumn("offset", F.expr("cast(step.at + (turn % step.copies) * length as long)"))
            .drop("part", "rank", "base", "steps", "step", "turn"))


def cut_pieces(ids: DataFrame, room: int) -> DataFrame:
    """Cut each document's ids into pieces of ``room`` ids; the last one may be shorter."""
    cuts = F.expr(f"transform(sequence(0, (octet_length(ids) - 4) div {4 * room}), "
                  f"i -> substring(ids, i * {4 * room} + 1, {4 * room}))")
    return ids.select("key", F.posexplode(cuts).alias("piece", "ids")).select(
        "key", "piece", (F.col("piece").cast("long") * room).alias("start"), "ids",
        F.expr("cast(octet_length(ids) div 4 as int)").alias("length"))


def pack_documents(docs: DataFrame, tokenizer_path: str, room: int = 2048, end_id: int = 0,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``room`` ids.

    Returns a row for each piece: key, piece, start, length, ids_crc32 (of its
    ids as little-endian 32-bit integers), sequence_id and offset. Only
    documents longer than ``room`` are cut. A null or empty text is the end id
    alone. Null and repeated keys are packed like others, an empty table gives
    an empty result, and other columns are not read.
    """
    pieces = cut_pieces(with_token_ids(docs, tokenizer_path, end_id, key, text), room)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack(pieces, room, ["key", "piece", "ids_crc32"])


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 ids."""
    return packed_columns(pack_documents(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json")))


def packed_columns(packed: DataFrame) -> DataFrame:
    return packed.select(F.col("key").alias("doc_id"), "piece", "start", F.col("length").cast("long").alias("length"),
                         "ids_crc32", "sequence_id", "offset")
