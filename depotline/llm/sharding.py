"""Placement of rows on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns claiming their next free slot until the table is
full, so each owns nearly the same number of slots, and adding or removing a
shard moves few of them. A row's key hashes to a slot, which names its shard.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def fill_slots(shards: list[str], size: int = TABLE_SIZE) -> np.ndarray:
    """The number of the shard that owns each slot; ``size`` must be a prime above the number of shards."""
    if size <= len(shards) or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("size must be a prime above the number of shards")
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must have distinct names and be at least one")
    offset = [xxhash.xxh64_intdigest(name, seed=1) % size for name in shards]
    skip = [xxhash.xxh64_intdigest(name, seed=2) % (size - 1) + 1 for name in shards]
    wanted, slots, free = offset[:], [-1] * size, size
    while free:
        for shard in range(len(shards)):
            while slots[wanted[shard]] >= 0:
                wanted[shard] = (wanted[shard] + skip[shard]) % size
            slots[wanted[shard]] = shard
            free -= 1
            if not free:
                break
    return np.array(slots, dtype=np.int32)


def with_shard(rows: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` (a name from ``shards``) to every row, in place of columns of those names.

    Rows with equal keys share a shard; all rows with a NULL key do too. The
    lookup table has ``size`` rows whatever the input, so it is broadcast.
    """
    owners = fill_slots(shards, size)
    table = rows.sparkSession.createDataFrame([(slot, shards[owner]) for slot, owner in enumerate(owners.tolist())], "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int")
    names = [name for name in rows.columns if name not in ("slot", "shard")]
    return rows.select(*names).withColumn("slot", slot).join(F.broadcast(table), "slot").select(*names, "slot", "shard")
