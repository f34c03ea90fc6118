"""Place rows on shards through a permutation-filled lookup table.

Every shard ranks the slots of a prime-sized table in an order of its own. The
shards take turns, each claiming the first free slot of its order, until the
table is full. A row's shard is the one that holds the slot of its key's hash.
Shares are even to about one slot in a hundred per shard, and adding or
removing a shard moves few keys beyond those that have to move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65537
MAX_TABLE_SIZE = 1_000_003


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n**0.5) + 1))


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the position in shards of the shard that claimed it.

    size is a prime, at most MAX_TABLE_SIZE and at least the number of shards;
    100 slots or more per shard keep the shares even. Names must be distinct.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct and at least one")
    if not _is_prime(size) or not len(shards) <= size <= MAX_TABLE_SIZE:
        raise ValueError(f"size must be a prime from the number of shards to {MAX_TABLE_SIZE}")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    position = [int.from_bytes(d[:8], "big") % size for d in digests]
    skip = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    table = [-1] * size
    free = size
    while free:
        for shard in range(len(shards)):
            while table[position[shard]] >= 0:
                position[shard] = (position[shard] + skip[shard]) % size
            table[position[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def slot(keys: Sequence[Column], size: int = TABLE_SIZE) -> Column:
    """The slot of a row's key; a null key part counts as a value of its own."""
    parts = [c for key in keys for c in (key.isNull(), key)]
    return F.pmod(F.xxhash64(*parts), F.lit(size)).cast("int")


def assign_shards(df: DataFrame, keys: Sequence[str], shards: Sequence[str], size: int = TABLE_SIZE,
                  slot_column: str = "slot", shard_column: str = "shard") -> DataFrame:
    """df with the slot and the shard name of each row; rows with equal keys share a shard.

    The lookup table has size rows whatever the input, so it is broadcast and
    each row costs one hash lookup; df itself is not shuffled. Give keys that
    identify a row where one value of a coarser key may fill a shard. An
    existing column named like one of the two new ones raises an error.
    """
    taken = {slot_column.lower(), shard_column.lower()} & {c.lower() for c in df.columns}
    if taken:
        raise ValueError(f"df already has {sorted(taken)}; choose other names")
    names = [name.replace("\\", "\\\\").replace("'", "\\'") for name in shards]
    claimed = ",".join(map(str, lookup_table(shards, size)))
    table = df.sparkSession.range(1).select(F.posexplode(F.split(F.lit(claimed), ",")).alias(slot_column, "_claimed"))
    named = F.expr("array(" + ",".join(f"'{name}'" for name in names) + ")")
    table = table.select(slot_column, F.get(named, F.col("_claimed").cast("int")).alias(shard_column))
    placed = df.withColumn(slot_column, slot([df[k] for k in keys], size))
    return placed.join(F.broadcast(table), slot_column).select(*df.columns, slot_column, shard_column)
