"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards fill their next free
slot in round-robin order. Slot counts therefore differ by at most one, and adding or removing a shard
reassigns few slots other than its own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count, cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, pmod, xxhash64

from farehouse.llm.rows import named

TABLE_SIZE = 65_537
# Caps the broadcast size while still allowing 100 slots per shard for 40,000 shards.
MAX_TABLE_SIZE = 1 << 22


def build_lookup_table(shards: Sequence[int], size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard lookup table. The result does not depend on the order of ``shards``."""
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"The table size must be a prime up to {MAX_TABLE_SIZE}")
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError(
            "There must be at least one shard, each named once, and a slot for each"
        )

    # The table size is prime, so any step size visits every slot.
    probe_sequences = {
        shard: count(
            xxhash.xxh64_intdigest(str(shard), 0),
            xxhash.xxh64_intdigest(str(shard), 1) % (size - 1) + 1,
        )
        for shard in sorted(shards)
    }
    table = [None] * size
    for shard in islice(cycle(probe_sequences), size):
        table[
            next(
                probe % size
                for probe in probe_sequences[shard]
                if table[probe % size] is None
            )
        ] = shard
    return table


def assign_shards(
    docs: DataFrame,
    shards: int | Sequence[int],
    *,
    key_cols: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle, replacing any existing columns of the same name.

    ``shards`` is a shard count or a sequence of active shard ids. Keep ``table_size`` fixed when the shards change.
    Assignment depends only on the key, so duplicate rows share a shard, as do rows with a null key.
    Text is not read unless it is part of the key, and empty input returns no rows.
    """
    table = build_lookup_table(
        range(shards) if isinstance(shards, int) else shards, table_size
    )
    slots = pa.table(
        {
            "slot": pa.array(range(table_size), pa.int32()),
            "shard": pa.array(table, pa.int32()),
        }
    )
    slot = pmod(xxhash64(*map(named, key_cols)), table_size).cast("int")
    cols = [named(name) for name in docs.drop("slot", "shard").columns]
    joined = docs.select(*cols, slot.alias("slot")).join(
        broadcast(docs.sparkSession.createDataFrame(slots)), "slot"
    )
    return joined.select(*cols, "slot", "shard")


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write rows to a new directory with one ``shard=N`` partition per shard, then read them back.

    The rebalance hint evens out file sizes and splits large shards across multiple tasks.
    """
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        folder, compression="zstd"
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(folder)
