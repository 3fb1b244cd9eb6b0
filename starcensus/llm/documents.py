"""Shared operator helpers: the word pattern, document keys and ordering, and staged results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcensus.sizing import repartition_small_input
from starcensus.sources.scratch import materialize_result

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Documents are identified and ordered by their id, then by a hash of their text.
DOC_KEY_COLUMNS = ["doc", "variant"]

_MAX_DOC_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_key_exprs() -> list[Column]:
    """Return non-null expressions for ``DOC_KEY_COLUMNS``. Documents without an id sort last."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("doc"),
        F.xxhash64(text_or_empty()).alias("variant"),
    ]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, repartitioning small inputs to use all cores."""
    return repartition_small_input(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY_COLUMNS`` and nest all columns in a ``row`` struct to avoid name clashes."""
    return docs.select(*doc_key_exprs(), F.struct("*").alias("row"))


def unpack_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand the fields of a struct into top-level columns."""
    return df.select(struct_col.alias("row")).select("row.*")


def content_hash(col_name: str) -> Column:
    """Hash a row's contents as a final tiebreaker. Casting to string supports any column type."""
    return F.xxhash64(F.col(col_name).cast("string"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Spark would otherwise recompute it per lambda element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array 0 .. count - 1, or an empty array if the count is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def join_by_document(docs: DataFrame, attributes: DataFrame, how: str) -> DataFrame:
    """Join a narrow table on ``DOC_KEY_COLUMNS``, using a hash join to avoid sorting the texts."""
    return docs.join(attributes.hint("shuffle_hash"), DOC_KEY_COLUMNS, how)


def run_stages(spark: SparkSession, pipeline: Callable[[], DataFrame]) -> DataFrame:
    """Run a pipeline that materializes tables, keeping only its final result on shared storage.

    A stage's shuffle files are never read after its table is written. They are cleaned up
    immediately, so the disks hold shuffle data for one stage at a time rather than the whole job.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_result(spark, pipeline)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
