"""Decode a landing folder into typed tables without reading or writing a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcensus.operators import responses
from starcensus.schemas import QUARANTINE
from starcensus.sources.landing import read_landed
from starcensus.sources.scratch import materialize
from starcensus.sources.tables import TableFolder


def decode_search_pages(
    spark: SparkSession,
    landing_dir: str,
    quarantine_dir: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Return the items of all valid search pages, including probes. Quarantine invalid pages."""
    log = read_landed(spark, landing_dir, file_format=file_format).where(
        responses.IS_SEARCH
    )
    return responses.explode_page_items(
        responses.get_search_pages(_decode(log, quarantine_dir))
    )


def decode_documents(
    spark: SparkSession,
    landing_dir: str,
    quarantine_dir: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Return the parsed fields of every metadata document. Flag and quarantine invalid ones."""
    log = read_landed(spark, landing_dir, file_format=file_format).where(
        responses.IS_ENRICH
    )
    return responses.documents(_decode(log, quarantine_dir))


def _decode(log: DataFrame, quarantine_dir: str) -> DataFrame:
    decoded = materialize(
        responses.decode(log.where("status = 200").dropDuplicates(["seq"]))
    )
    quarantine = TableFolder(log.sparkSession, quarantine_dir)
    quarantine.commit(upsert={QUARANTINE: responses.rejected(decoded)})
    return decoded
