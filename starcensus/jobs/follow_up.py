"""Work lists for the fetcher: coverage gaps to backfill and repositories to recheck.

Neither job modifies the catalog. Each list atomically replaces the previous one in its folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starcensus.operators import checkpoints, responses
from starcensus.operators.gaps import plan_backfill
from starcensus.operators.presence import get_latest_listings, classify_presence
from starcensus.schemas import BOUND_COLUMNS, SEARCH_HITS, WINDOW_MARKS, Table
from starcensus.scope import Scope
from starcensus.sources.catalog import Catalog
from starcensus.sources.landing import read_landed
from starcensus.sources.scratch import (
    materialize,
    materialize_result,
    temporary_scratch,
)
from starcensus.sources.versions import new_release

WORK_LIST = Table(
    "work_list",
    {**BOUND_COLUMNS, "priority": "bigint", "area": "bigint", "known_repos": "bigint"},
)
MISSING = Table(
    "missing", {"repo_id": "bigint", "full_name": "string", "relistings": "bigint"}
)


def plan_top_up(
    spark: SparkSession,
    catalog_dir: str,
    out_dir: str,
    scope: Scope,
    checkpoint_writes_dir: str | None = None,
) -> DataFrame:
    """Write and return ``work_list.parquet``: the parts of a scope no completed leaf window covers.

    Checkpoint writes in ``checkpoint_writes_dir`` are treated as already merged.
    """
    catalog = Catalog.existing(spark, catalog_dir)
    windows = catalog.windows()
    if checkpoint_writes_dir:
        windows = checkpoints.merge_marks(
            windows, read_landed(spark, checkpoint_writes_dir, WINDOW_MARKS)
        )
    with temporary_scratch(spark):
        plan = materialize(plan_backfill(windows, catalog.repos(), scope))
        return _publish_table(plan.orderBy("priority"), WORK_LIST, out_dir)


def check_presence(
    spark: SparkSession,
    landing_dir: str,
    hits_dir: str,
    catalog_dirs: Sequence[str],
    out_dir: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Return the status of every repository of the catalogs, and write ``missing.parquet``.

    Nothing is taken out of a catalog: a missing repository may only have moved to another window.
    """
    repo_dfs = [
        Catalog.existing(spark, catalog_dir).repos() for catalog_dir in catalog_dirs
    ]
    log = read_landed(spark, landing_dir, file_format=file_format)
    hits = read_landed(spark, hits_dir, SEARCH_HITS, file_format)

    def compute_statuses() -> DataFrame:
        decoded = responses.decode(log.where(f"{responses.IS_SEARCH} AND status = 200"))
        pages = materialize(
            responses.get_search_pages(decoded).selectExpr(
                "* EXCEPT (items)",
                "transform(items, item -> struct(item.id AS id)) AS items",
            )
        )
        page_items = pages.selectExpr("inline(items)", "fetched_at")
        observations = page_items.union(hits.select("id", "fetched_at"))
        return classify_presence(
            get_latest_listings(*repo_dfs),
            observations.selectExpr("coalesce(id, 0) AS repo_id", "fetched_at"),
            checkpoints.window_states(checkpoints.page_outlines(pages)),
        )

    result = materialize_result(spark, compute_statuses)
    _publish_table(result.where("status = 'missing'"), MISSING, out_dir)
    return result


def _publish_table(df: DataFrame, table: Table, out_dir: str) -> DataFrame:
    name = f"{table.name}.parquet"
    with new_release(df.sparkSession, out_dir) as release:
        table.project(df).write.parquet(release.path(name))
    return release.read_table(table, name)
