"""DataFrame size estimates from query plan statistics. Nothing here triggers a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Minimum input size that justifies a separate task, regardless of per-row cost.
_MIN_TASK_BYTES = 64 * 2**10


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes."""
    return _plan_size_bytes(df._jdf.queryExecution().optimizedPlan())


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's source files."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size()))


def has_known_size(df: DataFrame) -> bool:
    """Return whether every source has size statistics. Data created in Python has none."""
    return source_bytes(df) < _get_sql_conf(df).defaultSizeInBytes()


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the plan only projects and filters a file scan, making it cheap to rerun."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def scan_tasks(df: DataFrame) -> int:
    """Estimate the number of tasks needed to scan the source files."""
    return source_bytes(df) // _get_sql_conf(df).filesMaxPartitionBytes() + 1


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would automatically broadcast the DataFrame in a join."""
    return estimated_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def is_tiny(df: DataFrame) -> bool:
    """Return whether the total source file size is within the auto-broadcast threshold."""
    return source_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def useful_tasks(df: DataFrame) -> int:
    """Return the target task count: one per core, fewer for tiny inputs and more for large ones."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(min(cores, source_bytes(df) // _MIN_TASK_BYTES), scan_tasks(df))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input with too few splits to use the cores, before expensive per-row work."""
    conf = _get_sql_conf(df)
    split_bytes = min(conf.filesOpenCostInBytes(), conf.filesMaxPartitionBytes())
    num_splits = source_bytes(df) // max(split_bytes, 1) + 1
    target_tasks = useful_tasks(df)
    return df.repartition(target_tasks) if target_tasks > 2 * num_splits else df


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
