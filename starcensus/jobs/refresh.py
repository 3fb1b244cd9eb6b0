"""Scheduled refresh: restore and migrate the catalog, then list, enrich and publish."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcensus.jobs.deploy import deploy_site
from starcensus.jobs.enrichment import READER, store_answers
from starcensus.jobs.listing import checkpoint_changes, newer_listings
from starcensus.jobs.maintenance import migrate_outdated_tables
from starcensus.jobs.publish import publish_site
from starcensus.operators import responses
from starcensus.schemas import QUARANTINE
from starcensus.sources.catalog import Catalog
from starcensus.sources.files import Folder
from starcensus.sources.landing import read_new_files
from starcensus.sources.scratch import materialize, temporary_scratch
from starcensus.sources.tables import Upserts

_FINISHED_KEY = "refresh_finished"


def scheduled_refresh(
    spark: SparkSession,
    landing_dir: str,
    catalog_dir: str,
    site_dir: str,
    as_of: datetime,
    *,
    restore_repos: str | None = None,
    restore_windows: str | None = None,
    skip_listing: bool = False,
    skip_enrichment: bool = False,
    deploy: bool = False,
    keep_stages: bool = False,
    file_format: str = "parquet",
) -> Folder:
    """Run all stages and return the release. With ``deploy``, serve it under fixed file names.

    Each stage parses only the landed files it has not processed yet. It commits the processed files
    and its completion status atomically with its output, so an interrupted run resumes at the first
    incomplete stage. Outdated tables are migrated on read, so migration needs a separate pass only
    if no other stage writes them.

    Intermediate versions superseded by the run's later stages are removed at the end, so each run
    adds one version to the folder. ``keep_stages`` retains them for readers that open the catalog
    during the run.
    """
    catalog = Catalog(spark, catalog_dir)
    catalog.restore(restore_repos, restore_windows)
    stages = (
        ("listing", responses.IS_SEARCH, store_pages, skip_listing),
        (READER, responses.IS_ENRICH, store_answers, skip_enrichment),
    )
    for name, source_filter, build_upserts, skip in stages:
        finished_stages = catalog.progress.get(_FINISHED_KEY, [])
        if skip or name in finished_stages:
            continue
        with temporary_scratch(spark):
            log, file_upserts = read_new_files(catalog, name, landing_dir, file_format)
            decoded = materialize(
                responses.decode(log.where(f"{source_filter} AND status IN (200, 404)"))
            )
            catalog.commit(
                upsert={QUARANTINE: responses.rejected(decoded), **file_upserts},
                progress={_FINISHED_KEY: [*finished_stages, name]},
                steps=[partial(build_upserts, catalog, decoded)],
            )

    migrate_outdated_tables(catalog)
    release = (deploy_site if deploy else publish_site)(
        spark, catalog_dir, site_dir, as_of
    )
    catalog.commit(progress={_FINISHED_KEY: []})
    if not keep_stages:
        catalog.reclaim()
    return release


def store_pages(catalog: Catalog, decoded: DataFrame) -> Upserts:
    """Build the listing and checkpoint upserts for new search pages."""
    return {**newer_listings(catalog, decoded), **checkpoint_changes(catalog, decoded)}
