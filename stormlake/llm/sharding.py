"""Place documents on shards through a permutation-filled lookup table.

Every shard ranks the slots of a prime-sized table by a permutation of its own,
and the shards take turns claiming their best free slot.  A document's key
hashes to a slot, so placement is one lookup; shards get equal shares, and
adding or removing one moves little more than its own share.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: A prime; with a hundred slots or more per shard, shares differ by about a percent.
TABLE_SIZE = 65_537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard index of each slot; ``size`` must be a prime above the number of shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and no more than slots")
    if size < 2 or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError(f"the table size must be a prime, not {size}")
    place = [zlib.crc32(f"offset {s}".encode()) % size for s in shards]
    step = [zlib.crc32(f"step {s}".encode()) % (size - 1) + 1 for s in shards]
    table = [-1] * size
    for claimed in range(size):
        shard = claimed % len(shards)
        while table[place[shard]] >= 0:
            place[shard] = (place[shard] + step[shard]) % size
        table[place[shard]] = shard
    return table


def assign_shards(spark: SparkSession, docs: DataFrame, key: Column, shards: list[str],
                  size: int = TABLE_SIZE, shard_col: str = "shard") -> DataFrame:
    """``docs`` with the name of each row's shard in ``shard_col``, replacing such a column.

    Equal keys share a shard; null keys are one key.  The table has ``size`` rows whatever the
    input, which bounds the broadcast.  No rows give no rows.
    """
    slots = spark.createDataFrame(
        [(slot, shards[i]) for slot, i in enumerate(lookup_table(shards, size))], "slot long, name string")
    slot = F.pmod(F.xxhash64(key), F.lit(size))
    # The row travels as one value, so that none of its columns can clash with the table's.
    return docs.drop(shard_col).select(F.struct("*").alias("row"), slot.alias("slot")).join(F.broadcast(slots), "slot", "left") \
        .select("row.*", F.col("name").alias(shard_col))
