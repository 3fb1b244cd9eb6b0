"""Keyed tables stored as hash-partitioned Parquet, so changes rewrite only affected partitions.

Each write goes to a new directory with one numbered subdirectory per partition. The partitions of
a *bucketed* table are also Spark buckets sorted by key, so joins on the key can read them without
a shuffle.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcensus.schemas import Table
from starcensus.sources.scratch import scratch_path

PARTITION_COLUMN = "key_partition"

# A table has about sqrt(size / UNIT_BYTES) partitions: 8 at 2 MB and 256 at 2 GB. This limits
# both the partition list written by every commit and the amount of data rewritten by a
# single-row change.
UNIT_BYTES = 32 * 2**10
MAX_PARTITION_BYTES = 512 * 2**20
MAX_PARTITIONS = 2**16

_COMPRESSION = "zstd"


def choose_partition_count(table: Table, size: int) -> int:
    """Return a power-of-two partition count for a table of ``size`` bytes."""
    target_count = max(math.isqrt(size // UNIT_BYTES), size // MAX_PARTITION_BYTES, 1)
    return min(1 << target_count.bit_length() - 1, MAX_PARTITIONS) if table.key else 1


def is_partition_count_acceptable(table: Table, count: int, size: int) -> bool:
    """Return whether the partition count is within tolerance for the table size.

    A table must double in size or shrink substantially between full rewrites.
    """
    return (
        choose_partition_count(table, size // 2)
        <= count
        <= choose_partition_count(table, size * 16)
    )


def collect_partition_ids(table: Table, count: int, keys: DataFrame) -> set[int]:
    """Return the partition IDs that ``keys`` hash to. At most ``count`` rows are collected."""
    key_columns = [name for name in keys.columns if name in table.key]
    typed_keys_df = keys.select(
        [F.col(name).cast(table.columns[name]) for name in key_columns]
    )
    return {
        partition_id
        for (partition_id,) in typed_keys_df.select(_partition_expr(table, count))
        .distinct()
        .collect()
    }


def repartition_for_write(table: Table, count: int, rows: DataFrame) -> DataFrame:
    """Colocate rows by partition. Skewed partitions of unbucketed tables are split across tasks."""
    rows = table.project(rows)
    if table.bucketed:
        return rows.repartition(count, *table.key)
    if not table.key:
        return rows
    return (
        rows.withColumn(PARTITION_COLUMN, _partition_expr(table, count))
        .hint("rebalance", PARTITION_COLUMN)
        .drop(PARTITION_COLUMN)
    )


def write_partitions(table: Table, count: int, rows: DataFrame, path: str) -> None:
    """Write rows that come from ``repartition_for_write`` or retain their original bucketing."""
    partitioned_df = table.project(rows).withColumn(
        PARTITION_COLUMN, _partition_expr(table, count)
    )
    if not table.bucketed:
        partitioned_df.write.parquet(
            path, partitionBy=PARTITION_COLUMN, compression=_COMPRESSION
        )
        return
    with _temporary_external_table(rows.sparkSession, table, count, path) as table_name:
        partitioned_df.write.insertInto(table_name)


@contextmanager
def read_buckets(
    spark: SparkSession, table: Table, count: int, paths: Mapping[int, str]
) -> Iterator[DataFrame]:
    """Yield the given partitions as a bucketed table, so joins on the key do not shuffle them."""
    with _temporary_external_table(
        spark, table, count, scratch_path(spark, "buckets")
    ) as table_name:
        partition_specs = [
            f"PARTITION ({PARTITION_COLUMN} = {partition_id}) LOCATION {_quote_sql_string(path)}"
            for partition_id, path in paths.items()
        ]
        if partition_specs:
            spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
        yield spark.table(table_name).drop(PARTITION_COLUMN)


@contextmanager
def _temporary_external_table(
    spark: SparkSession, table: Table, count: int, path: str
) -> Iterator[str]:
    """Register a bucketed table for the duration of the block and yield its name.

    Spark only supports bucketing for catalog tables. The table is external, so dropping it
    preserves the files.
    """
    table_name = f"starcensus_{table.name}_{uuid.uuid4().hex}"
    key_columns = ", ".join(table.key)
    spark.sql(
        f"""CREATE TABLE {table_name} ({table.ddl}, {PARTITION_COLUMN} int) USING parquet
        OPTIONS (compression '{_COMPRESSION}') PARTITIONED BY ({PARTITION_COLUMN})
        CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {count} BUCKETS LOCATION {_quote_sql_string(path)}"""
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _partition_expr(table: Table, count: int) -> Column:
    if not table.key:
        return F.lit(0)
    return F.expr(f"pmod(hash({', '.join(table.partition_by or table.key)}), {count})")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
