"""Enrichment job: populate pending repositories from landed metadata responses."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcensus.operators import merge, queue, responses
from starcensus.operators.ranking import get_newer_records, get_latest_records
from starcensus.schemas import QUARANTINE, REPOS, Table
from starcensus.sources.catalog import Catalog
from starcensus.sources.landing import read_new_files
from starcensus.sources.scratch import materialize, temporary_scratch
from starcensus.sources.tables import Merge, Upserts

# The latest decoded response per name, stored for repositories that a later batch selects.
LATEST_RESPONSES = Table(
    "last_answers",
    {"full_name": "string", "seq": "bigint"}
    | {name: REPOS.columns[name] for name in merge.ANSWER_COLUMNS},
    key=("full_name",),
)

# Reader name used to track which files have been ingested into LATEST_RESPONSES.
READER = "enrichment"


@dataclass(frozen=True)
class EnrichmentRun:
    """The pending rows selected by a run, and the repositories as of its commit."""

    taken: DataFrame
    repos: DataFrame

    def outcomes(self) -> DataFrame:
        """Return the selected rows with their outcome: ``enriched``, ``not_found`` or ``failed``."""
        # Every document yields a subscriber count, even if 0, so null means not found.
        outcome = """CASE
            WHEN eco_synced_at IS NULL THEN 'failed'
            WHEN eco_subscribers IS NULL THEN 'not_found'
            ELSE 'enriched'
        END AS outcome"""
        joined = self.taken.join(self.repos.selectExpr("repo_id", outcome), "repo_id")
        return joined.select(*self.taken.columns, "outcome")

    def report(self) -> DataFrame:
        """Return one row counting the names this run synced and those pending in the catalog."""
        names = self.outcomes().select("full_name", "outcome").distinct()
        pending_count = queue.get_pending_names(self.repos).select(F.count("*"))
        return names.selectExpr(
            "count_if(outcome != 'failed') AS stamped",
            "count_if(outcome = 'not_found') AS not_found",
        ).withColumn("still_pending", pending_count.scalar())


def enrich_catalog(
    spark: SparkSession,
    landing_dir: str,
    catalog_dir: str,
    limit: int = 0,
    file_format: str = "parquet",
) -> EnrichmentRun:
    """Apply the latest landed response to each pending name. Names without one stay pending.

    A positive ``limit`` selects at most that many pending repositories, by stars descending.
    Invalid response bodies are quarantined regardless of which names are selected.

    Only files not yet processed by this job or the scheduled refresh are parsed. Earlier responses
    are looked up by name.
    """
    if limit < 0:
        raise ValueError("the limit must not be negative; 0 means all pending")
    catalog = Catalog(spark, catalog_dir)
    repos = catalog.repos()
    if limit:
        batch = materialize(queue.get_next_batch(repos, limit))
    else:
        batch = queue.pending(repos).select("repo_id", "full_name", "stars")

    with temporary_scratch(spark):
        log, file_upserts = read_new_files(catalog, READER, landing_dir, file_format)
        terminal_responses = log.where(
            f"{responses.IS_ENRICH} AND status IN (200, 404)"
        )
        decoded = materialize(responses.decode(terminal_responses))
        catalog.commit(
            upsert={QUARANTINE: responses.rejected(decoded), **file_upserts},
            steps=[partial(store_answers, catalog, decoded, batch)],
        )
    return EnrichmentRun(batch, catalog.repos())


def store_answers(
    catalog: Catalog, decoded: DataFrame, taken: DataFrame | None = None
) -> Upserts:
    """Build the upserts for new metadata responses.

    Each name in ``taken`` (default: all pending names) gets its latest response, new or stored.
    """
    taken = queue.pending(catalog.repos()) if taken is None else taken
    names = taken.select("full_name").distinct()
    incoming = LATEST_RESPONSES.project(responses.answers(decoded))
    key = LATEST_RESPONSES.key
    candidates = incoming.unionByName(catalog.lookup(LATEST_RESPONSES, names))
    latest_responses = materialize(
        get_latest_records(candidates, key, ["seq"]).join(
            names, "full_name", "left_semi"
        )
    )
    updates = get_newer_records(
        incoming, catalog.read_partitions(LATEST_RESPONSES, incoming), key, ["seq"]
    )
    return {
        LATEST_RESPONSES: updates,
        **build_enrichment_upserts(catalog, latest_responses),
    }


def build_enrichment_upserts(catalog: Catalog, latest_responses: DataFrame) -> Upserts:
    """Build the upserts for one response per name, matching repositories via the name index."""
    edits = materialize(
        merge.answer_edits(catalog.bearers(latest_responses), latest_responses)
    )
    return {REPOS: Merge(edits, merge.apply_edits)}
