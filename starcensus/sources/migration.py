"""Schema migration for tables written by older builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcensus.functions.lists import fill_null_entries, parse_list
from starcensus.schemas import STRING_LIST, Table


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with schema merging, since its files may have different columns."""
    return spark.read.option("mergeSchema", True).parquet(path)


def migrate(df: DataFrame, table: Table) -> DataFrame:
    """Add missing columns to ``df`` and parse string-encoded lists into arrays.

    The migration is idempotent: no rows are dropped and no other values change.
    """
    source_types = dict(df.dtypes)
    if missing_keys := [name for name in table.key if name not in source_types]:
        raise ValueError(
            f"not a {table.name} table: it lacks {', '.join(missing_keys)}"
        )
    column_exprs = {}
    for name, data_type in table.columns.items():
        if name not in source_types:
            column_exprs[name] = F.expr(table.defaults.get(name, "NULL"))
        elif data_type == STRING_LIST:
            is_string = source_types[name] == "string"
            column_exprs[name] = (
                parse_list(name) if is_string else fill_null_entries(name)
            )
    return table.project(df.withColumns(column_exprs))
