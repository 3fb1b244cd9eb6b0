"""Export and query the search index: every repository's ranking columns, by descending stars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcensus.operators.ranking import star_order
from starcensus.operators.search import (
    RESULT_PAGE_SIZE,
    to_ranked_df,
    collect_top_rows,
    matches,
    search,
)
from starcensus.operators.summaries import select_ranking_columns
from starcensus.schemas import SEARCH_INDEX
from starcensus.sources.catalog import Catalog
from starcensus.sources.files import Folder
from starcensus.sources.versions import current_release, new_release

INDEX_NAME = "repos.parquet"

# Clients fetch whole row groups, so keep them much smaller than Parquet's default.
ROW_GROUP_BYTES = 8 * 2**20

_SCALE_UP_FACTOR = 4


def export_index(spark: SparkSession, catalog_dir: str, out_dir: str) -> Folder:
    """Replace the index in ``out_dir``, and return the new release."""
    with new_release(spark, out_dir) as release:
        write_index(Catalog.existing(spark, catalog_dir).repos(), release)
    return release


def search_index(
    spark: SparkSession,
    index_dir: str,
    text: str = "",
    language: str = "",
    topics: Sequence[str] = (),
    limit: int = RESULT_PAGE_SIZE,
) -> DataFrame:
    """Search an exported index or the index of a published site."""
    return search(
        read_index(current_release(spark, index_dir)), text, language, topics, limit
    )


def first_page(
    spark: SparkSession,
    index_dir: str,
    text: str = "",
    language: str = "",
    topics: Sequence[str] = (),
    limit: int = RESULT_PAGE_SIZE,
) -> DataFrame:
    """Return the ``search_index`` rows without the total count, scanning as few files as possible.

    Files are ordered by descending stars and read in growing batches until the page is full and the
    next file sorts strictly after its last row. Even a selective filter searches each file only once.
    """
    release = current_release(spark, index_dir)
    predicate = matches(text, language, topics)
    pending_files = index_parts(release)
    page = []
    batch_size = 1
    while pending_files and limit:
        batch = release.read_table(SEARCH_INDEX, *pending_files[:batch_size])
        pending_files = pending_files[batch_size:]
        top_rows = to_ranked_df(spark, page).drop("rank")
        page = collect_top_rows(batch.where(predicate).unionByName(top_rows), limit)
        batch_size *= _SCALE_UP_FACTOR
        if pending_files and len(page) == limit:
            last_row = page[-1]
            next_part = release.read_table(SEARCH_INDEX, pending_files[0])
            is_tied = (F.col("stars") == last_row.stars) & (
                F.col("full_name") == last_row.full_name
            )
            if next_part.where(is_tied).isEmpty():
                break
    return to_ranked_df(spark, page)


def index_parts(release: Folder) -> list[str]:
    """List a release's index files in descending star order."""
    names = (name for name in release.names(INDEX_NAME) if name.endswith(".parquet"))
    return [
        f"{INDEX_NAME}/{name}"
        for name in sorted(names, key=lambda n: int(n.split("-")[1]))
    ]


def write_index(repos: DataFrame, release: Folder) -> None:
    """Write the index sorted by descending stars, so that top-N queries can stop early.

    The sort key includes tie-breakers, which lets the most common star count span many files.
    """
    ordered = (
        select_ranking_columns(repos)
        .orderBy(*star_order())
        .select(*SEARCH_INDEX.columns)
    )
    writer = ordered.write.option("parquet.block.size", ROW_GROUP_BYTES)
    writer.parquet(release.path(INDEX_NAME), compression="zstd")


def read_index(release: Folder) -> DataFrame:
    return release.read_table(SEARCH_INDEX, INDEX_NAME)
