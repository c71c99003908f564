"""A table of sharded cuckoo filters (Fan et al., 2014), updated in tasks and probed with SQL expressions.

A filter stores a 15-bit fingerprint of each key in one of two buckets. It has no false negatives,
has a false positive rate of about 1 in 10,000 and, unlike a Bloom filter, supports deletion.
"""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    size,
    xxhash64,
)

from schoolrun.scratch import BROADCAST_BYTES

FILTER_SCHEMA = "shard int, slots array<smallint>"

_SLOTS_PER_BUCKET = 4
_EMPTY_SLOT = 0
_MAX_EVICTIONS = 500
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """One filter shard. Keys are (``home``, fingerprint) pairs; ``home`` is the primary bucket hash."""

    def __init__(self, slots: list[int]):
        self.slots = slots
        self._mask = len(slots) // _SLOTS_PER_BUCKET - 1
        self._random = Random(0)

    @classmethod
    def of(cls, keys: list[tuple[int, int]]) -> "CuckooFilter":
        """Build a filter from ``keys`` with a load factor of at most 50%."""
        capacity = (
            _SLOTS_PER_BUCKET << (2 * len(keys) // _SLOTS_PER_BUCKET).bit_length()
        )
        while not (cuckoo_filter := cls([_EMPTY_SLOT] * capacity)).add_all(keys):
            capacity *= 2
        return cuckoo_filter

    def add_all(self, keys: Iterable[tuple[int, int]]) -> bool:
        """Insert keys. Return False on overflow, in which case the filter must be rebuilt."""
        return all(self._add(*key) for key in keys)

    def remove(self, home: int, fingerprint: int) -> None:
        """Remove a previously inserted key."""
        if not self._swap(home & self._mask, fingerprint, fingerprint, _EMPTY_SLOT):
            raise KeyError((home, fingerprint))

    def _add(self, home: int, fingerprint: int) -> bool:
        bucket = home & self._mask
        for _ in range(_MAX_EVICTIONS):
            if self._swap(bucket, fingerprint, _EMPTY_SLOT, fingerprint):
                return True
            victim_slot = bucket * _SLOTS_PER_BUCKET + self._random.randrange(
                _SLOTS_PER_BUCKET
            )
            fingerprint, self.slots[victim_slot] = self.slots[victim_slot], fingerprint
            bucket = self._other(bucket, fingerprint)
        return False

    def _swap(self, bucket: int, fingerprint: int, old: int, new: int) -> bool:
        for start in (
            bucket * _SLOTS_PER_BUCKET,
            self._other(bucket, fingerprint) * _SLOTS_PER_BUCKET,
        ):
            if old in self.slots[start : start + _SLOTS_PER_BUCKET]:
                self.slots[self.slots.index(old, start)] = new
                return True
        return False

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * _HASH_MULTIPLIER) & self._mask


def with_filter_address(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add the key's ``shard``, ``home`` and ``fingerprint``, required to update or probe filters."""
    return df.withColumns(
        {
            "shard": pmod(F.hash(key), lit(shards)),
            "home": xxhash64(key).bitwiseAND(2**32 - 1),
            "fingerprint": shiftrightunsigned(xxhash64(key), 32) % (2**15 - 1) + 1,
        }
    )


def update_filters(filters: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert the keys marked ``added`` and remove the rest. A shard that overflows gets null ``slots``."""
    changes_by_shard = changes.select("shard", "home", "fingerprint", "added").groupBy(
        "shard"
    )
    return changes_by_shard.cogroup(filters.groupBy("shard")).applyInArrow(
        _update_shard, FILTER_SCHEMA
    )


def count_keys(filters: DataFrame) -> int:
    """Return the total number of keys across all shards."""
    return filters.agg(F.sum(size(array_remove("slots", _EMPTY_SLOT)))).first()[0] or 0


def probe_filters(df: DataFrame, filters: DataFrame) -> DataFrame:
    """Return rows whose key may be in the materialized filters, which are broadcast if small enough."""
    size_bytes = filters.agg(F.sum(2 * size("slots") + 32)).first()[0] or 0
    joined_df = df.join(
        filters.hint("broadcast") if size_bytes <= BROADCAST_BYTES else filters, "shard"
    )
    home = col("home")
    fingerprint = col("fingerprint")
    slots = [
        *_get_bucket_slots(home),
        *_get_bucket_slots(home.bitwiseXOR(fingerprint * _HASH_MULTIPLIER)),
    ]
    return joined_df.filter(fingerprint.isin(slots)).drop(
        "shard", "slots", "home", "fingerprint"
    )


def _get_bucket_slots(address: Column) -> list[Column]:
    start = (address * _SLOTS_PER_BUCKET % size("slots")).cast("int")
    return [get("slots", start + slot) for slot in range(_SLOTS_PER_BUCKET)]


def _update_shard(key: tuple, changes: pa.Table, stored: pa.Table) -> pa.Table:
    keys = {True: [], False: []}
    for change in changes.sort_by("home").to_pylist():
        keys[change["added"]].append((change["home"], change["fingerprint"]))
    if stored.num_rows:
        shard = CuckooFilter(stored["slots"][0].as_py())
        for removed_key in keys[False]:
            shard.remove(*removed_key)
        slots = shard.slots if shard.add_all(keys[True]) else None
    else:
        slots = CuckooFilter.of(keys[True]).slots
    return pa.table(
        {"shard": list(key), "slots": pa.array([slots], pa.list_(pa.int16()))}
    )
