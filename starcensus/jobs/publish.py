"""Aggregation job: publish seven JSON summaries and the search index for a static site."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from functools import partial, reduce
from itertools import groupby, islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starcensus.functions.times import as_utc
from starcensus.jobs.search_index import INDEX_NAME, read_index, write_index
from starcensus.operators.coverage import coverage_grid
from starcensus.operators.health import dds_histogram, file_adoption, health_summary
from starcensus.operators.summaries import (
    catalog_counts,
    language_distribution,
    top_repos,
    topic_counts,
    yearly_trends,
)
from starcensus.schemas import SEARCH_INDEX
from starcensus.scope import BAND_LABELS, star_bands
from starcensus.session import run_concurrently
from starcensus.sources.catalog import Catalog
from starcensus.sources.files import Folder
from starcensus.sources.scratch import temporary_scratch
from starcensus.sources.versions import new_release

# The DDL schema of each document. For a JSON array, this is the schema of its elements.
DOCUMENTS = {
    "meta.json": """generated_at string, total_repos bigint, enriched bigint, min_stars int,
        max_stars int""",
    "top_repos.json": SEARCH_INDEX.ddl,
    "trends.json": "year int, repos bigint, stars bigint",
    "topics.json": "topic string, repos bigint, stars bigint",
    "languages.json": "language string, repos bigint, stars bigint",
    "coverage.json": """bands array<struct<lo: int, hi: int, label: string>>, months array<string>,
        cells array<array<struct<repos: bigint, cov: double>>>""",
    "health.json": """enriched_stats bigint,
        dds_buckets array<struct<lo: double, hi: double, repos: bigint>>,
        files array<struct<kind: string, present: bigint, rate: double>>,
        scorecard_count bigint, scorecard_avg double""",
}
LIST_DOCUMENTS = ("top_repos.json", "trends.json", "topics.json", "languages.json")


def publish_site(
    spark: SparkSession, catalog_dir: str, out_dir: str, as_of: datetime
) -> Folder:
    """Replace the site data in ``out_dir``, and return the new release.

    All outputs are built from the same catalog version and published atomically. They are written
    concurrently, and each reads only the columns it needs.
    """
    catalog, as_of = Catalog.existing(spark, catalog_dir), as_utc(as_of)
    repos = catalog.repos()
    windows = catalog.windows()
    serializers = {
        "meta.json": lambda: _serialize_meta(repos, as_of),
        "top_repos.json": lambda: _serialize_list(
            top_repos(repos), "rank", *SEARCH_INDEX.columns
        ),
        "trends.json": lambda: _serialize_chart(yearly_trends(repos), "year", "year"),
        "topics.json": lambda: _serialize_chart(topic_counts(repos), "rank", "topic"),
        "languages.json": lambda: _serialize_chart(
            language_distribution(repos), "rank", "language"
        ),
        "coverage.json": lambda: _serialize_coverage(
            coverage_grid(repos, windows, as_of.date())
        ),
        "health.json": lambda: _serialize_health(repos),
    }
    with temporary_scratch(spark), new_release(spark, out_dir) as release:

        def write_document(name: str) -> None:
            release.write_text(name, serializers[name]())

        writers = {name: partial(write_document, name) for name in serializers}
        run_concurrently(
            spark, {INDEX_NAME: partial(write_index, repos, release), **writers}
        )
    return release


def read_document(release: Folder, name: str) -> DataFrame:
    """Read a published document as one row per element for an array, or a single row otherwise."""
    return release.spark.read.json(
        release.pattern(name), schema=DOCUMENTS[name], multiLine=True, mode="FAILFAST"
    )


def build_inventory(release: Folder) -> DataFrame:
    """Return each published file's entry count and the number of repositories it represents."""
    chart_metrics = ("count(*)", "sum(repos)")
    metrics = {
        "meta.json": ("count(*)", "sum(total_repos)"),
        "top_repos.json": ("count(*)", "count(*)"),
        INDEX_NAME: ("count(*)", "count(*)"),
        "trends.json": chart_metrics,
        "topics.json": chart_metrics,
        "languages.json": chart_metrics,
        "coverage.json": (
            "size(flatten(cells))",
            "aggregate(flatten(cells), 0L, (total, cell) -> total + cell.repos)",
        ),
        "health.json": ("size(files)", "enriched_stats"),
    }
    metric_dfs = [
        (
            read_index(release) if name == INDEX_NAME else read_document(release, name)
        ).selectExpr(
            f"'{name}' AS file",
            f"bigint({entries_expr}) AS entries",
            f"coalesce({repos_expr}, 0) AS repos",
        )
        for name, (entries_expr, repos_expr) in metrics.items()
    ]
    return reduce(DataFrame.unionByName, metric_dfs)


def read_summary_metrics(release: Folder) -> DataFrame:
    """Return one row of summary metrics, read back from a release's files."""
    health_counts = read_document(release, "health.json").selectExpr(
        "struct(enriched_stats, scorecard_count)"
    )
    index_stars = read_index(release).selectExpr("coalesce(sum(stars), 0)")
    return (
        read_document(release, "meta.json")
        .withColumns(
            {"health": health_counts.scalar(), "index_stars": index_stars.scalar()}
        )
        .select(
            "total_repos",
            "enriched",
            "min_stars",
            "max_stars",
            "health.*",
            "index_stars",
        )
    )


def _iter_sorted_entries(
    summary: DataFrame, order: Sequence[str], fields: Sequence[str]
) -> Iterator[Row]:
    """Sort in Spark and fetch one partition at a time, with ``fields`` as a JSON ``entry``."""
    entry = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("entry")
    return summary.select(*order, entry).orderBy(*order).toLocalIterator()


def _stream_json_array(elements: Iterable[Iterable[str]]) -> Iterator[str]:
    """Yield a JSON array in chunks, given the chunks of each element."""
    yield "["
    for i, chunks in enumerate(elements):
        yield "," if i else ""
        yield from chunks
    yield "]"


def _stream_json_object(values: dict, **streamed: Iterable[str]) -> Iterator[str]:
    """Yield a JSON object in chunks: the small in-memory ``values``, then ``streamed`` fields."""
    yield json.dumps(values, ensure_ascii=False).removesuffix("}")
    for name, chunks in streamed.items():
        yield f', "{name}": '
        yield from chunks
    yield "}"


def _serialize_list(summary: DataFrame, order: str, *fields: str) -> Iterator[str]:
    return _stream_json_array(
        [row.entry] for row in _iter_sorted_entries(summary, [order], fields)
    )


def _serialize_chart(summary: DataFrame, order: str, key: str) -> Iterator[str]:
    return _serialize_list(summary, order, key, "repos", "stars")


def _serialize_meta(repos: DataFrame, as_of: datetime) -> Iterator[str]:
    counts = catalog_counts(repos).drop("pending", "forks").first().asDict()
    return _stream_json_object(
        {"generated_at": f"{as_of:%Y-%m-%dT%H:%M:%SZ}", **counts}
    )


def _serialize_coverage(grid: DataFrame) -> Iterator[str]:
    bands = [
        {"lo": lo, "hi": hi, "label": label}
        for (lo, hi), label in zip(star_bands(), BAND_LABELS)
    ]
    # Duplicate the first band's cells as band 0, which sorts first and supplies the month axis.
    with_axis = grid.withColumn(
        "lo", F.expr(f"explode(IF(lo = {bands[0]['lo']}, array(0, lo), array(lo)))")
    )
    rows_by_band = groupby(
        _iter_sorted_entries(with_axis, ["lo", "month"], ["repos", "cov"]),
        lambda row: row.lo,
    )
    return _stream_json_object(
        {"bands": bands},
        months=_stream_json_array(
            [json.dumps(row.month)]
            for _, axis in islice(rows_by_band, 1)
            for row in axis
        ),
        cells=_stream_json_array(
            _stream_json_array([row.entry] for row in band) for _, band in rows_by_band
        ),
    )


def _serialize_health(repos: DataFrame) -> Iterator[str]:
    sections = run_concurrently(
        repos.sparkSession,
        {
            "summary": lambda: health_summary(repos).first().asDict(),
            "dds_buckets": lambda: list(
                _serialize_list(dds_histogram(repos), "lo", "lo", "hi", "repos")
            ),
            "files": lambda: _serialize_list(
                file_adoption(repos), "rank", "kind", "present", "rate"
            ),
        },
    )
    return _stream_json_object(sections.pop("summary"), **sections)
