"""Consistent-hash sharding with a Maglev lookup table (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized table. The table is filled
round-robin, with each shard taking the first free slot in its permutation. Slot counts therefore
differ by at most one, and adding or removing a shard reassigns few slots among the other shards.
Rows are assigned by hashing their key to a slot.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshop.primitives.frames import column
from tallyshop.sources.tables import store_table

# Cap the lookup table size because it is broadcast.
MAX_SLOTS = 1 << 22


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )


@dataclass(frozen=True)
class ShardTable:
    """Lookup table mapping a prime number of slots, ideally 100 or more per shard, to shard names.

    Keep ``slots`` fixed when changing the shards, or nearly all rows will be reassigned.
    """

    shards: Sequence[str]
    slots: int = 65_537

    def __post_init__(self):
        if (
            not self.shards
            or not all(self.shards)
            or len(set(self.shards)) < len(self.shards)
        ):
            raise ValueError(
                "There must be at least one shard, and each needs a name of its own."
            )
        if not len(self.shards) <= self.slots <= MAX_SLOTS or not _is_prime(self.slots):
            raise ValueError(
                f"Slots must be a prime from the number of shards to {MAX_SLOTS}."
            )

    @classmethod
    def numbered(cls, num_shards: int, slots: int = 65_537) -> ShardTable:
        """Create a table of ``num_shards`` shards, named sequentially from ``shard-00000``."""
        return cls([f"shard-{index:05}" for index in range(num_shards)], slots)

    def _preferences(self, shard: str) -> Iterator[int]:
        """Iterate over slots in preference order. With a prime size, any stride visits them all."""
        shard_hash = int.from_bytes(
            hashlib.blake2b(shard.encode(), digest_size=16).digest()
        )
        quotient, offset = divmod(shard_hash, self.slots)
        stride = quotient % (self.slots - 1) + 1
        return (position % self.slots for position in itertools.count(offset, stride))

    @cached_property
    def owners(self) -> list[str]:
        """The shard assigned to each slot, independent of the order of ``shards``."""
        owners = [""] * self.slots
        round_robin = itertools.cycle(
            (shard, self._preferences(shard)) for shard in sorted(self.shards)
        )
        for shard, preferences in itertools.islice(round_robin, self.slots):
            owners[next(slot for slot in preferences if not owners[slot])] = shard
        return owners


def assign_shards(
    df: DataFrame, shard_table: ShardTable, key: str = "doc_id"
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns based on the hash of ``key``, without a shuffle.

    The key is cast to string before hashing, so its type does not matter. Rows with equal keys go
    to the same shard, as do all rows with a null key. Existing columns with the output names are
    replaced.
    """
    slot_lookup = pa.table(
        {"slot": range(shard_table.slots), "shard": shard_table.owners}
    )
    slot = F.pmod(F.xxhash64(column(key).cast("string")), F.lit(shard_table.slots))
    slotted_df = df.withColumn("slot", slot).drop("shard")
    sharded_df = slotted_df.join(
        F.broadcast(df.sparkSession.createDataFrame(slot_lookup)), "slot"
    )
    return sharded_df.select(slotted_df["*"], "shard")


def write_shards(
    df: DataFrame,
    shard_table: ShardTable,
    folder: str,
    table_name: str,
    key: str = "doc_id",
) -> DataFrame:
    """Assign shards, write the result as a table partitioned by ``shard``, and return it.

    Large shards are split across multiple tasks and files.
    """
    sharded_df = assign_shards(df, shard_table, key).hint("rebalance", "shard")
    return store_table(sharded_df, folder, table_name, partition_by=["shard"])
