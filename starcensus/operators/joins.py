"""Helpers for skewed joins and broadcast joins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.sizing import is_auto_broadcast, source_bytes
from starcensus.sources.scratch import materialize

BROADCAST_BYTES = 64 * 2**20

# A key is hot if its row count exceeds both this and a quarter of an average shuffle partition.
MIN_HOT_ROWS = 50_000
PROBE_FRACTION = 0.01
MAX_HOT_KEYS = 1000

SALT = "_salt"
_PIECES_PER_TASK = 16

# Conservative size per field, including hash table overhead, plus extra for variable-length types.
_FIELD_BYTES = 24
_VARIABLE_BYTES = {
    "string": "octet_length({0})",
    "array<string>": "octet_length(concat_ws('', {0})) + 16 * array_size({0})",
    "array<date>": "4 * array_size({0})",
}


class HotKeys:
    """Detect a table's hot keys and salt joins to distribute them across tasks.

    Hot keys are detected lazily by sampling the key columns once, when a join first needs them.
    The sample affects only partitioning, not the result. Adaptive query execution handles any
    remaining skew.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        types = dict(rows.dtypes)
        self._rows = rows
        self._keys = list(keys)
        self._hash = (
            f"xxhash64({', '.join(f'CAST({key} AS {types[key]})' for key in keys)})"
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        spread_by: str = "repo_id",
    ) -> DataFrame:
        """Perform a salted join, skipping the salt if Spark will auto-broadcast the lookup."""
        lookup, keys = with_known_size(lookup), self._keys
        if not is_auto_broadcast(lookup):
            rows, lookup, keys = self.salt(rows, lookup, spread_by)
        return rows.join(lookup, keys, how).drop(SALT)

    def salt(
        self, rows: DataFrame, lookup: DataFrame, spread_by: str
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return both sides and their join keys, with ``SALT`` added if there are hot keys.

        The salt is a hash of the ``spread_by`` columns, so it is deterministic across task retries.
        """
        if not self.salts:
            return rows, lookup, self._keys
        is_hot = f"{self._hash} IN ({', '.join(f'{key}L' for key in self.salts)})"
        map_entries = ", ".join(f"{key}L, {count}" for key, count in self.salts.items())
        num_buckets = f"IF({is_hot}, map({map_entries})[{self._hash}], 1)"
        return (
            rows.withColumn(SALT, F.expr(f"pmod(hash({spread_by}), {num_buckets})")),
            lookup.withColumn(SALT, F.expr(f"explode(sequence(0, {num_buckets} - 1))")),
            [*self._keys, SALT],
        )

    @cached_property
    def salts(self) -> dict[int, int]:
        """Map each hot key's hash to its number of salt buckets.

        Buckets are hash-partitioned, so they must be small for collisions to even out. Bucket
        counts are proportional to key frequency, giving a few buckets per partition in total.
        """
        hashes = self._rows.selectExpr(f"{self._hash} AS key")
        sample_counts = (
            hashes.sample(fraction=PROBE_FRACTION, seed=0).rollup("key").count()
        )
        frequent_keys = sample_counts.where(
            F.col("count") > MIN_HOT_ROWS * PROBE_FRACTION
        )
        counts = dict(frequent_keys.orderBy(F.desc("count")).take(MAX_HOT_KEYS + 1))
        num_partitions = int(
            hashes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        rows_per_partition = counts.pop(None, 1) / num_partitions
        return {
            key: math.ceil(_PIECES_PER_TASK * count / rows_per_partition)
            for key, count in counts.items()
            if count > rows_per_partition / 4
        }


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "repo_id",
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has few rows per key."""
    return HotKeys(rows, keys).join(rows, lookup, how, spread_by)


def filter_by_keys(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``stored`` to ``keys``, which may contain duplicates.

    Keys are broadcast if their measured size allows, so a small batch never shuffles a large table.
    They are applied as a filter, which Spark pushes down below the joins that build a stored table.
    """
    keys = keys.distinct()
    if is_auto_broadcast(stored):
        return stored.join(keys, keys.columns, "left_semi")
    if fits_broadcast(keys):
        key = (
            F.struct(*keys.columns) if len(keys.columns) > 1 else F.col(keys.columns[0])
        )
        return stored.where(key.isin(F.broadcast(keys)))
    return join_lookup(
        stored, keys, keys.columns, "left_semi", ", ".join(stored.columns)
    )


def filter_new_rows(rows: DataFrame, stored: DataFrame, seq_col: str) -> DataFrame:
    """Return the distinct rows whose sequence number is not already stored.

    Only stored files that overlap the incoming sequence range are read, usually the newest ones.
    """
    min_seq, max_seq = rows.agg(F.min(seq_col), F.max(seq_col)).first()
    stored_seqs = stored.select(seq_col).where(F.col(seq_col).between(min_seq, max_seq))
    return rows.distinct().join(
        filter_by_keys(stored_seqs, rows.select(seq_col)), seq_col, "left_anti"
    )


def with_known_size(rows: DataFrame) -> DataFrame:
    """Materialize the rows if Spark would broadcast them based on an unreliable size estimate.

    Spark estimates a large table's projection from column types alone, which can be far too low.
    """
    is_estimate_unreliable = source_bytes(rows) > BROADCAST_BYTES and is_auto_broadcast(
        rows
    )
    return materialize(rows) if is_estimate_unreliable else rows


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure a DataFrame of scalar and array columns and return whether it is safe to broadcast.

    Intended for exploded or aggregated data, where Spark's own size estimate is unreliable.
    """
    variable_sizes = [
        f"coalesce({_VARIABLE_BYTES[dtype].format(name)}, 0)"
        for name, dtype in rows.dtypes
        if dtype == "string" or "<" in dtype
    ]
    row_bytes = " + ".join([f"{_FIELD_BYTES * len(rows.columns)}L", *variable_sizes])
    return (
        rows.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= BROADCAST_BYTES
    )
