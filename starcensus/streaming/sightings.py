"""Streams over decoded search hits: facet totals, the top-N ranking and star band crossings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcensus.operators import facets, history
from starcensus.operators.joins import join_lookup, filter_by_keys, filter_new_rows
from starcensus.operators.ranking import get_latest_records, star_order, top_n
from starcensus.operators.responses import normalize_hits
from starcensus.operators.summaries import RANKING_SIZE
from starcensus.schemas import (
    CORE_COLUMNS,
    REPOS,
    SEARCH_HITS,
    Table,
    partition_by_serial,
)
from starcensus.sources.catalog import Catalog
from starcensus.sources.ledger import Ledger
from starcensus.sources.scratch import materialize
from starcensus.sources.tables import TableFolder
from starcensus.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_foreach_batch,
    open_stream_state,
)

_TRACKED_COLUMNS = ("repo_id", "full_name", "stars", "language", "topics")
_RANKING_COLUMNS = {
    "rank": "int",
    "repo_id": "bigint",
    "full_name": "string",
    "stars": "int",
}

LAST_HITS = Table(
    "last_hits",
    {"hit_id": "bigint", **{name: CORE_COLUMNS[name] for name in _TRACKED_COLUMNS}},
    key=("repo_id",),
)
FACET_TOTALS = Table(
    "facet_totals",
    {"facet": "string", "value": "string", "repos": "bigint", "stars": "bigint"},
    key=("facet", "value"),
)
INITIAL_CANDIDATES = Table("first_contenders", _RANKING_COLUMNS)
CANDIDATES = Table("contenders", _RANKING_COLUMNS)
RANKING = Table("ranking", {**_RANKING_COLUMNS, "previous_rank": "int"})
LAST_READINGS = Table(
    "last_readings",
    {
        "hit_id": "bigint",
        "repo_id": "bigint",
        "stars": "int",
        "fetched_at": "timestamp_ntz",
    },
    key=("repo_id",),
)
READINGS = Table("readings", LAST_READINGS.columns)
CROSSINGS = Table(
    "crossings",
    {
        "hit_id": "bigint",
        "repo_id": "bigint",
        "from_band": "int",
        "to_band": "int",
        "stars": "int",
        "fetched_at": "timestamp_ntz",
        "withdrawn": "boolean",
    },
    key=("hit_id",),
    partition_by=partition_by_serial("hit_id"),
)


def stream_facet_totals(
    spark: SparkSession,
    hits_dir: str,
    catalog_dir: str,
    state_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain ``facet_totals``: each batch subtracts the rows it overwrites and adds its own.

    Only the totals that change are written. A value that loses its last repository stays in the
    table with zeros, and is filtered out of the result.
    """
    state = open_stream_state(spark, catalog_dir, state_dir)
    initial_totals = facets.facet_totals(state.repos())

    def process_batch(hits: DataFrame) -> None:
        if not state.is_current(FACET_TOTALS):
            state.commit(replace={FACET_TOTALS: initial_totals})
        newer_hits = _filter_newer_hits(state, hits)
        overwritten = materialize(
            _get_current_repos(state, newer_hits.select("repo_id"))
        )
        affected_facets = facets.facet_totals(
            overwritten.unionByName(newer_hits.select(*_TRACKED_COLUMNS))
        )
        old_totals = materialize(
            state.lookup(FACET_TOTALS, affected_facets.select(*FACET_TOTALS.key))
        )
        new_totals = facets.adjust_totals(old_totals, overwritten, newer_hits)
        updates = old_totals.select(*FACET_TOTALS.key).join(
            new_totals, list(FACET_TOTALS.key), "full"
        )
        state.commit(upsert={FACET_TOTALS: updates.fillna(0), LAST_HITS: newer_hits})

    run_foreach_batch(
        "facet_totals",
        _read_hit_stream(spark, hits_dir, options),
        state,
        process_batch,
        options,
    )
    return state.read(FACET_TOTALS, initial_totals).where("repos > 0")


def stream_top_repos(
    spark: SparkSession,
    hits_dir: str,
    catalog_dir: str,
    state_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    n: int = RANKING_SIZE,
) -> DataFrame:
    """Maintain the ``ranking`` of the top ``n`` repositories, along with their initial ranks.

    The state holds up to ``2 * n`` top candidates, and each batch is merged into only those.
    The catalog is rescanned only when so many candidates have dropped out that fewer than ``n``
    remain.
    """
    state = open_stream_state(spark, catalog_dir, state_dir)

    def get_top_candidates(repos: DataFrame) -> DataFrame:
        return top_n(repos.select("repo_id", "full_name", "stars"), star_order(), 2 * n)

    def build_ranking(candidates: DataFrame) -> DataFrame:
        initial_top = state.read(INITIAL_CANDIDATES).where(f"rank <= {n}")
        initial_ranks = initial_top.selectExpr("repo_id", "rank AS previous_rank")
        return RANKING.project(
            candidates.where(f"rank <= {n}").join(initial_ranks, "repo_id", "left")
        )

    def process_batch(hits: DataFrame) -> None:
        newer_hits = _filter_newer_hits(state, hits)
        old_candidates = state.read(CANDIDATES, state.read(INITIAL_CANDIDATES))
        # Ranks beyond the last stored candidate are unknown, so drop rows that sort after it.
        sort_key = F.expr("struct(-bigint(stars), full_name, repo_id)")
        merged = _upsert_hits(old_candidates, newer_hits).where(
            sort_key <= old_candidates.select(F.max(sort_key)).scalar()
        )
        candidates = materialize(get_top_candidates(merged))
        if candidates.count() < n:
            candidates = materialize(
                get_top_candidates(_upsert_hits(_get_current_repos(state), newer_hits))
            )
        state.commit(
            {CANDIDATES: candidates, RANKING: build_ranking(candidates)},
            {LAST_HITS: newer_hits},
        )

    if not state.is_current(INITIAL_CANDIDATES):
        state.commit(
            replace={INITIAL_CANDIDATES: get_top_candidates(_get_current_repos(state))}
        )
    run_foreach_batch(
        "top_repos",
        _read_hit_stream(spark, hits_dir, options),
        state,
        process_batch,
        options,
    )
    return state.read(RANKING, build_ranking(state.read(INITIAL_CANDIDATES)))


def stream_band_crossings(
    spark: SparkSession,
    hits_dir: str,
    state_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Append to ``crossings`` each search hit that moves a repository to another star band.

    The state holds each repository's latest processed reading, which is prepended to its new ones.
    If a reading arrives out of order, the repository's history is loaded and its crossings are
    recomputed from that point. Crossings that are no longer valid are marked ``withdrawn``.
    """
    state = TableFolder(spark, state_dir)
    ledger = Ledger(state.folder, READINGS, sorted_by="repo_id")

    def process_batch(readings: DataFrame) -> None:
        last_readings = materialize(
            state.lookup(LAST_READINGS, readings.select("repo_id"))
        )
        last_ids = last_readings.selectExpr("repo_id", "hit_id AS last_id")
        with_last_id = join_lookup(
            readings.distinct(), last_ids, ["repo_id"], "left", "hit_id"
        )
        series = last_readings.unionByName(
            with_last_id.where("(hit_id <= last_id) IS NOT TRUE").drop("last_id")
        )
        out_of_order = with_last_id.where("hit_id < last_id")
        same_day_readings = ledger.read(
            out_of_order.selectExpr("CAST(fetched_at AS date)")
        )
        late_readings = materialize(
            filter_new_rows(out_of_order, same_day_readings, "hit_id")
        )
        stored_crossings = CROSSINGS.empty(spark)
        in_recompute_range = F.lit(True)
        if not late_readings.isEmpty():
            # A crossing depends only on earlier readings, so those before the batch remain valid.
            in_recompute_range = (
                F.col("hit_id") >= readings.agg(F.min("hit_id")).first()[0]
            )
            repo_ids = late_readings.select("repo_id")
            series = series.unionByName(ledger.lookup(repo_ids)).unionByName(
                filter_by_keys(readings, repo_ids)
            )
            stored_crossings = filter_by_keys(
                state.read(CROSSINGS).where(in_recompute_range), repo_ids
            )
        crossings = (
            history.band_crossings(series)
            .where(in_recompute_range)
            .withColumn("withdrawn", F.lit(False))
        )
        withdrawn = stored_crossings.join(crossings, "hit_id", "left_anti").withColumn(
            "withdrawn", F.lit(True)
        )
        state.commit(
            upsert={
                CROSSINGS: crossings.unionByName(withdrawn),
                LAST_READINGS: get_latest_records(
                    series, ["repo_id"], ["fetched_at", "hit_id"]
                ),
            }
        )
        ledger.append(readings.distinct())

    readings = history.star_readings(options.read(spark, hits_dir, SEARCH_HITS))
    run_foreach_batch(
        "band_crossings", LAST_READINGS.project(readings), state, process_batch, options
    )
    return state.read(CROSSINGS).where("withdrawn IS NOT TRUE").drop("withdrawn")


def _read_hit_stream(
    spark: SparkSession, hits_dir: str, options: StreamOptions
) -> DataFrame:
    return LAST_HITS.project(normalize_hits(options.read(spark, hits_dir, SEARCH_HITS)))


def _filter_newer_hits(state: Catalog, hits: DataFrame) -> DataFrame:
    return state.newer(LAST_HITS, hits, ["hit_id"])


def _get_current_repos(state: Catalog, repo_ids: DataFrame | None = None) -> DataFrame:
    """Return all repositories, or only ``repo_ids``, with the hits processed so far applied."""
    repos, hits = (
        state.read(table) if repo_ids is None else state.lookup(table, repo_ids)
        for table in (REPOS, LAST_HITS)
    )
    return _upsert_hits(repos.select(*_TRACKED_COLUMNS).fillna({"stars": 0}), hits)


def _upsert_hits(repos: DataFrame, hits: DataFrame) -> DataFrame:
    common_columns = [name for name in repos.columns if name in hits.columns]
    unchanged = repos.join(hits.select("repo_id"), "repo_id", "left_anti")
    return unchanged.select(*common_columns).unionByName(hits.select(*common_columns))
