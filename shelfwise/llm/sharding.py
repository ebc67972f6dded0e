"""Stable assignment of rows to shards through a permutation-filled lookup table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n ** 0.5) + 1))


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> np.ndarray:
    """The shard index of each slot.

    Every shard prefers the slots in an order of its own, given by an offset and a step hashed
    from its name; as ``size`` is prime, each order visits all slots. Shards take turns claiming
    their next free slot, so their shares differ by one slot at most, and a shard that joins or
    leaves moves few slots beyond its own.
    """
    if not shards or len(set(shards)) != len(shards) or not _is_prime(size) or len(shards) > size:
        raise ValueError("shards must be distinct and at most as many as the slots, whose number must be prime")
    at = [xxhash.xxh64_intdigest(s, 1) % size for s in shards]
    step = [xxhash.xxh64_intdigest(s, 2) % (size - 1) + 1 for s in shards]
    table = np.full(size, -1, np.int64)
    for turn in range(size):
        k = turn % len(shards)
        while table[at[k]] >= 0:
            at[k] = (at[k] + step[k]) % size
        table[at[k]] = k
    return table


def assign_shards(spark: SparkSession, df: DataFrame, keys: Sequence[str], shards: Sequence[str],
                  size: int = TABLE_SIZE) -> DataFrame:
    """``df`` with its ``slot`` and ``shard``; columns of those names are replaced.

    The table has ``size`` rows whatever the data, so it is broadcast and rows do not move. Rows
    with equal keys, nulls included, share a shard.
    """
    slots = spark.createDataFrame([(slot, shards[k]) for slot, k in enumerate(lookup_table(shards, size).tolist())],
                                  "slot int, shard string")
    kept = df.select(*(c for c in df.columns if c not in ("slot", "shard")),
                     F.pmod(F.xxhash64(*(df[k] for k in keys)), F.lit(size)).cast("int").alias("slot"))
    return kept.join(F.broadcast(slots), "slot").select(*kept.columns, "shard")


def write_shards(df: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write rows that have a shard to one folder per shard, each in about ``files_per_shard`` files."""
    (df.withColumn("_part", F.col("slot") % files_per_shard).repartition("shard", "_part").drop("_part")
     .write.partitionBy("shard").parquet(path))
