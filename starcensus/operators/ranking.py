"""Top-k selections that stay efficient on skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcensus.functions.numbers import or_zero
from starcensus.operators.joins import filter_by_keys
from starcensus.sizing import scan_tasks

Order = Sequence[Column | str]

# Each task emits its local top rows. This limits how many of them a single task has to merge.
MAX_MERGED_ROWS = 10_000_000

_MERGE_GROUPS = 1024


def star_order() -> list[Column | str]:
    """Return the sort order for star rankings. Name and id break ties deterministically."""
    return [or_zero("stars").desc(), "full_name", "repo_id"]


def contenders(repos: DataFrame, n: int) -> DataFrame:
    """Return the rows with enough stars to rank in the top ``n``, including ties.

    The cutoff is computed from the ``stars`` column alone. As a literal predicate it is pushed down
    to the Parquet scan, which then skips nearly all pages of the wide columns.
    """
    top_stars = top_n(repos.select("stars").where("stars > 0"), [F.desc("stars")], n)
    cutoff_row = top_stars.where(f"rank = {n}").first()
    return repos if cutoff_row is None else repos.where(f"stars >= {cutoff_row.stars}")


def top_n(rows: DataFrame, order: Order, n: int, rank: str = "rank") -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Only each task's local top ``n`` are sorted."""
    if n * scan_tasks(rows) > MAX_MERGED_ROWS:
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        rows = rows.coalesce(max(MAX_MERGED_ROWS // n, parallelism))
    row_number = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).select(row_number.alias(rank), "*")


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, n: int, rank: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    For a small ``n``, Spark applies the limit in each task before the shuffle, which shrinks skewed
    groups before they reach a reducer. If that still leaves too many rows, or ``n`` is too large
    for this optimization, the limit is first applied to salted subgroups.
    """

    def limit_per_group(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn(rank, row_number).where(f"{rank} <= {n}")

    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > threshold or n * scan_tasks(rows) > MAX_MERGED_ROWS:
        salted = rows.withColumn("_part", F.spark_partition_id() % _MERGE_GROUPS)
        rows = limit_per_group(salted, *keys, "_part").drop("_part")
    return limit_per_group(rows, *keys)


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping one row per key with the greatest ``order_by`` values."""
    return top_per_group(
        rows, keys, [F.desc(name) for name in order_by], 1, "_place"
    ).drop("_place")


def get_newer_records(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, unless ``stored`` has one that is at least as recent.

    Filtering each batch this way makes upserts idempotent and independent of batch order.
    """
    stored_versions = filter_by_keys(
        stored.select(*keys, F.struct(*order_by).alias("_known")), rows.select(*keys)
    )
    return (
        get_latest_records(rows, keys, order_by)
        .join(stored_versions, list(keys), "left")
        .where(F.isnull("_known") | (F.struct(*order_by) > F.col("_known")))
        .drop("_known")
    )
