"""Balanced sharding using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard's name is hashed to a preference order over the slots of a prime-sized lookup table. The table is filled
round-robin, with each shard taking its most preferred free slot. Slot counts therefore differ by at most one, and
adding or removing a shard reassigns little more than that shard's share of the rows.
"""

from collections.abc import Iterator, Sequence
from itertools import cycle, islice
from math import isqrt

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SLOTS = 65_537

# Cap the size of the lookup table because it is broadcast.
MAX_SLOTS = 2_000_000


def build_lookup_table(
    shards: Sequence[str], n_slots: int = DEFAULT_SLOTS
) -> list[str]:
    """Return the shard assigned to each slot, regardless of the order of ``shards``. 100 slots per shard is enough."""
    if not shards or not all(shards) or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct, non-empty names")
    if not max(2, len(shards)) <= n_slots <= MAX_SLOTS:
        raise ValueError(
            f"n_slots must lie between the number of shards and {MAX_SLOTS}"
        )
    if any(n_slots % factor == 0 for factor in range(2, isqrt(n_slots) + 1)):
        raise ValueError(
            "n_slots must be prime, so that every stride visits every slot"
        )

    lookup_table: list[str | None] = [None] * n_slots
    round_robin = cycle(
        [(shard, _iter_preferred_slots(shard, n_slots)) for shard in sorted(shards)]
    )
    for shard, preferences in islice(round_robin, n_slots):
        lookup_table[
            next(slot for slot in preferences if lookup_table[slot] is None)
        ] = shard
    return lookup_table


def assign_shards(
    df: DataFrame, key_col: str, shards: Sequence[str], n_slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Add ``slot``, a hash of ``key_col``, and the slot's ``shard``. Uses a broadcast join to avoid a shuffle.

    Rows with equal keys go to the same shard, as do all rows with a null key. Existing ``slot`` and ``shard`` columns
    are replaced, and all other columns are preserved regardless of their contents.
    """
    lookup_table = pa.table(
        {
            "slot": pa.array(range(n_slots), pa.int32()),
            "shard": build_lookup_table(shards, n_slots),
        }
    )
    hashed_df = df.withColumn(
        "slot", F.pmod(F.xxhash64(key_col), F.lit(n_slots)).cast("int")
    ).drop("shard")
    return hashed_df.join(
        F.broadcast(df.sparkSession.createDataFrame(lookup_table)), "slot"
    )


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write rows to a new Parquet folder partitioned by ``shard``, and return a DataFrame that reads them back.

    A large shard, or one with a hot key, is split across several tasks and files. Empty shards get no partition
    directory.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def _iter_preferred_slots(shard: str, n_slots: int) -> Iterator[int]:
    offset = xxhash.xxh64_intdigest(shard.encode(), seed=1) % n_slots
    stride = xxhash.xxh64_intdigest(shard.encode(), seed=2) % (n_slots - 1) + 1
    return ((offset + step * stride) % n_slots for step in range(n_slots))
