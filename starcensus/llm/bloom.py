"""A log-frequency Bloom filter: approximate counts in a few bits each, without storing the keys.

Each count is quantised to its bit length, and the key is inserted once per level up to that length.
A lookup probes successive levels until the first miss, so it never underestimates the level. See
Talbot and Osborne, "Smoothed Bloom filter language models", EMNLP 2007.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.llm.batches import mix64
from starcensus.sources.scratch import materialize

SHARD_KEYS = 2**18
REQUEST_SCHEMA = "block long, shard int, keys binary"

# Within a shard, keys are truncated to their low 32 bits, which halves the shuffled probe data. About
# one key in 16,000 then collides with a stored key, far below the filter's false positive rate.
_SHORT_KEY_DTYPE = np.uint32

# An entry sets six bits of one 64-bit word. About one probe in 200 is a false positive.
_ENTRIES_PER_WORD = 4
_BITS_PER_ENTRY = 6
_MAX_LEVEL = 63


@dataclass(frozen=True)
class CountFilter:
    """A Bloom filter stored as ``(shard, bits)`` rows, range-partitioned by 64-bit key."""

    shards: DataFrame
    n_shards: int
    n_bytes: int

    def broadcast(self) -> Broadcast:
        """Broadcast all shards, keyed by ID, for ``probe_shards``. Check ``n_bytes`` before calling."""
        rows = self.shards.toLocalIterator()
        shards = {row.shard: np.frombuffer(row.bits, np.uint64) for row in rows}
        return self.shards.sparkSession.sparkContext.broadcast(shards)

    def answer(self, requests: DataFrame, n_tasks: int) -> DataFrame:
        """Probe without a broadcast, mapping ``(block, shard, keys)`` to ``(block, shard, levels)``.

        Keys and levels are packed arrays. Requests are co-partitioned with their shard and processed
        one at a time. If ``n_tasks`` exceeds ``n_shards``, they are salted across shard replicas.
        """
        n_replicas = math.ceil(n_tasks / self.n_shards)
        salted_requests = requests.withColumn(
            "copy", F.pmod(F.xxhash64("block"), F.lit(n_replicas))
        )
        return (
            self.shards.withColumn(
                "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            .unionByName(salted_requests, allowMissingColumns=True)
            .repartition("shard", "copy")
            .sortWithinPartitions("shard", F.isnull("bits"))
            .mapInArrow(_answer, "block long, shard int, levels binary")
        )


def build_filter(counts: DataFrame, n_keys: int) -> CountFilter:
    """Build a filter from about ``n_keys`` rows of ``(key, count)``. Keys must be uniform hashes."""
    n_shards = max(1, math.ceil(n_keys / SHARD_KEYS))
    shard = F.shiftright(F.shiftrightunsigned("key", 32) * n_shards, 32).cast("int")
    shards = materialize(
        counts.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(_build_shard, "shard int, bits binary")
    )
    return CountFilter(
        shards, n_shards, shards.agg(F.sum(F.length("bits"))).first()[0] or 0
    )


def split_by_range(keys: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """Partition sorted keys into equal ranges of the 64-bit key space, skipping empty ranges."""
    partition_ids = ((keys >> 32) * np.uint64(parts)) >> 32
    bounds = [
        0,
        *(np.flatnonzero(partition_ids[1:] != partition_ids[:-1]) + 1),
        len(keys),
    ]
    for start, stop in zip(bounds, bounds[1:]):
        if start < stop:
            yield int(partition_ids[start]), slice(start, stop)


def build_shard_requests(
    block: pa.Scalar, keys: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Pack a block's sorted keys into one ``REQUEST_SCHEMA`` row per shard for ``CountFilter.answer``."""
    shards, spans = zip(*split_by_range(keys, n_shards))
    return pa.record_batch(
        {
            "block": pa.repeat(block, len(shards)),
            "shard": pa.array(shards, pa.int32()),
            "keys": [keys[span].astype(_SHORT_KEY_DTYPE).tobytes() for span in spans],
        }
    )


def probe_shards(
    shards: dict[int, np.ndarray], n_shards: int, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's level in its shard. The keys must be sorted."""
    levels = np.zeros(len(keys), np.uint8)
    for shard, span in split_by_range(keys, n_shards):
        levels[span] = probe(shards.get(shard), keys[span])
    return levels


def probe(words: np.ndarray | None, keys: np.ndarray) -> np.ndarray:
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(0 if words is None else len(keys))
    for level in range(1, _MAX_LEVEL + 1):
        if not len(active_indices):
            break
        word_indices, mask = _hash_to_bit_masks(keys[active_indices], level, len(words))
        active_indices = active_indices[words[word_indices] & mask == mask]
        levels[active_indices] = level
    return levels


def build_filter_bits(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter bit array sized for the given counts, which must be positive."""
    levels = np.frexp(counts)[1]
    words = np.zeros(int(levels.sum()) // _ENTRIES_PER_WORD + 1, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_hash_to_bit_masks(keys, level, len(words)))
    return words


def estimate_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the geometric mean of each level's bounds: 0, 1, 2 to 3, 4 to 7, ..."""
    upper_bounds = np.exp2(np.arange(_MAX_LEVEL + 1))
    return np.sqrt(upper_bounds / 2 * (upper_bounds - 1))[levels]


def _hash_to_bit_masks(
    keys: np.ndarray, level: int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(
        keys.astype(_SHORT_KEY_DTYPE).astype(np.uint64) | np.uint64(level << 32)
    )
    mask = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_PER_ENTRY):
        mask |= np.uint64(1) << (hashes >> 6 * bit & 63)
    index_bits = 64 - 6 * _BITS_PER_ENTRY
    return ((hashes >> 64 - index_bits) * np.uint64(n_words) >> index_bits).view(
        np.int64
    ), mask


def _build_shard(rows: pa.Table) -> pa.Table:
    words = build_filter_bits(
        rows["key"].to_numpy().view(np.uint64), rows["count"].to_numpy()
    )
    return pa.table({"shard": rows["shard"][:1], "bits": [words.tobytes()]})


def _answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard_cache: dict[int, np.ndarray] = {}
    for batch in batches:
        packed_levels = []
        for shard, bits, keys in zip(
            batch["shard"].to_pylist(), batch["bits"], batch["keys"]
        ):
            if bits.is_valid:
                shard_cache = {shard: np.frombuffer(bits.as_py(), np.uint64)}
            else:
                probe_keys = np.frombuffer(keys.as_py(), _SHORT_KEY_DTYPE)
                packed_levels.append(
                    probe(shard_cache.get(shard), probe_keys).tobytes()
                )
        requests = batch.select(["block", "shard"]).filter(batch["bits"].is_null())
        yield requests.append_column("levels", pa.array(packed_levels, pa.binary()))
