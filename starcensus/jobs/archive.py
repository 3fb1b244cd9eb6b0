"""Compaction jobs that bound storage by omitting old catalog versions and redundant log rows.

Both jobs write to a new folder and leave their inputs unchanged. Once the new folder is in use, the
old one can be deleted entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcensus.functions.numbers import total
from starcensus.operators import responses
from starcensus.operators.changes import contributions
from starcensus.schemas import CRAWL_WINDOWS, FETCH_LOG, REPOS, Table
from starcensus.sizing import source_bytes
from starcensus.sources.catalog import Catalog
from starcensus.sources.files import Folder
from starcensus.sources.landing import read_landed
from starcensus.sources.scratch import materialize, temporary_scratch
from starcensus.streaming.runner import CHECKPOINTS

ARCHIVE = Table(
    "archive", FETCH_LOG.columns | {"current_rows": "bigint", "named_rows": "bigint"}
)


def compact_catalog(spark: SparkSession, catalog_dir: str, out_dir: str) -> Catalog:
    """Copy the live rows of all tables to a new folder and return the compacted catalog.

    The new catalog is self-contained, and jobs and streams resume in it from where they stopped.
    """
    catalog = Catalog.existing(spark, catalog_dir)
    tables = {table.name: table for table in (*catalog.tables(), REPOS, CRAWL_WINDOWS)}
    catalog.copy(out_dir, list(tables.values()))
    compacted = Catalog(spark, out_dir)
    if catalog.folder.exists(CHECKPOINTS):
        with compacted.folder.temporary_subfolder() as staging_dir:
            catalog.folder.copy(CHECKPOINTS, f"{staging_dir}/{CHECKPOINTS}")
            compacted.folder.put_in_place(f"{staging_dir}/{CHECKPOINTS}", CHECKPOINTS)
    return compacted


def storage_report(catalog: Catalog, table: Table, control_col: str) -> DataFrame:
    """Return one row: the live row count and ``control_col`` sum, plus total stored rows and bytes."""
    all_versions_df = catalog.read_all_versions(table)
    live_stats_df = catalog.read(table).agg(
        F.count("*").alias("live_rows"), total(control_col).alias("control_total")
    )
    return live_stats_df.select(
        F.lit(table.name).alias("table_name"),
        "*",
        all_versions_df.select(F.count("*")).scalar().alias("stored_rows"),
        F.lit(source_bytes(all_versions_df)).cast("long").alias("stored_bytes"),
    )


def compact_fetch_log(
    spark: SparkSession,
    landing_dir: str,
    catalog_dir: str,
    archive_dir: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the log rows that affect the final state to a new ``archive_dir``, and return them.

    ``catalog_dir`` holds the catalog as it was before the log was applied. Replaying the archive on
    it yields the same repositories as replaying the full log. Failures, probes, metadata responses
    that had no effect and superseded pages are omitted, so the archive cannot be used to
    reconstruct checkpoints or retries.
    """
    archive = Folder(spark, archive_dir)
    if archive.exists():
        raise FileExistsError(f"{archive_dir} exists already")
    repos = Catalog.existing(spark, catalog_dir).repos()
    log_df = read_landed(spark, landing_dir, file_format=file_format).where(
        "status IN (200, 404)"
    )
    with temporary_scratch(
        spark
    ), archive.parent().temporary_subfolder() as staging_dir:
        decoded_df = materialize(responses.decode(log_df))
        contributions_df = contributions(
            repos, responses.sightings(decoded_df), responses.answers(decoded_df)
        )
        retained_df = log_df.dropDuplicates(["seq"]).join(
            materialize(contributions_df), "seq"
        )
        ARCHIVE.project(retained_df).write.parquet(
            f"{staging_dir}/archive", compression="zstd"
        )
        archive.put_in_place(f"{staging_dir}/archive", ".")
    return archive.read_table(ARCHIVE, ".")
