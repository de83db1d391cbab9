"""Balanced shards of documents that keep groups together.

Rows with the same group key (by default: equal texts) go to one shard, and
the shards' bytes come out nearly equal. Groups are first summed where they
lie. Those above one part in ``shards * ATOMS_PER_SHARD`` of all bytes stand
alone; there can't be more of them than that number. The others are hashed
into as many atoms. So at most twice that many items, whatever the size of the
corpus, are left for Karmarkar-Karp differencing, which needs to see them all:
every item starts as a partition with one filled shard, and the two partitions
with the largest spread are combined again and again, the fullest shard of one
with the emptiest of the other.

Null texts form one group of size ``ROW_BYTES`` a row; repeated rows each get a
slot; an empty table gives an empty result.
"""

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuekit.llm.columns import crc32_of
from venuekit.sources.scratch import fresh_folder

ATOMS_PER_SHARD = 128
ROW_BYTES = 8
#: Rows of one shard that are numbered together.
SLOT_BLOCK = 20_000


def difference(items: Iterable[tuple[int, int]], shards: int) -> dict[int, int]:
    """item -> shard for (item, size) pairs, by largest differencing."""
    heap = []
    for order, (item, size) in enumerate(sorted(items, key=lambda x: (-x[1], x[0]))):
        sums = [0] * (shards - 1) + [size]
        heap.append((-size, order, sums, [[] for _ in range(shards - 1)] + [[item]]))
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        _, _, sums, members = heapq.heappop(heap)
        _, _, other_sums, other_members = heapq.heappop(heap)
        joined = sorted(
            ((a + b, x + y) for a, b, x, y in zip(sums, reversed(other_sums), members, reversed(other_members))),
            key=lambda part: part[0])
        least = joined[0][0]  # only differences between shards matter
        heapq.heappush(heap, (least - joined[-1][0], order, [s - least for s, _ in joined], [m for _, m in joined]))
        order += 1
    return {item: shard for _, _, _, members in heap for shard, part in enumerate(members) for item in part}


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text plus ``ROW_BYTES``), text_crc32,
    shard (0 to ``shards`` - 1) and slot (from 0 without gaps in each shard, in
    hashed order, so that a shard reads shuffled)."""
    spark = docs.sparkSession
    path = fresh_folder(spark, "shard-sizes")
    docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        crc32_of(F.col(text)).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    ).write.parquet(path)
    rows = spark.read.parquet(path)

    atoms = shards * ATOMS_PER_SHARD
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    items = (
        rows.groupBy("key").agg(F.sum("size").alias("size"))
        .withColumn("alone", F.col("size") * atoms > total)
        .groupBy("alone", F.when(F.col("alone"), F.col("key")).otherwise(F.pmod("key", F.lit(atoms))).alias("item"))
        .agg(F.sum("size").alias("size"))
        .collect()
    )
    shard_of = difference((((r["alone"], r["item"]), r["size"]) for r in items), shards)
    placed = [(alone, item, shard) for (alone, item), shard in shard_of.items()]
    table = spark.createDataFrame(placed, "alone boolean, item long, shard int")
    alone = table.where("alone").select(F.col("item").alias("key"), F.col("shard").alias("own_shard"))
    shared = table.where("not alone").select(F.col("item").alias("atom"), F.col("shard").alias("atom_shard"))

    # both tables have at most ``atoms`` rows
    blocks = max(1, -(-count // (shards * SLOT_BLOCK)))
    placed_rows = (
        rows.join(F.broadcast(alone), "key", "left")
        .withColumn("atom", F.pmod("key", F.lit(atoms)))
        .join(F.broadcast(shared), "atom", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "atom_shard").alias("shard"),
                F.xxhash64("doc_id", "text_crc32").alias("order"))
        .withColumn("block", F.pmod("order", F.lit(blocks)))
    )
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed_rows.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard", "block").orderBy("order", "doc_id")
    return (
        placed_rows.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))
    )
