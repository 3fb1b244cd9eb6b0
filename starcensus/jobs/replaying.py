"""Apply log batches to a stored catalog so that the result is independent of arrival order.

An in-order batch needs only the current rows of the repositories that it affects. A *late* batch
can invalidate earlier results: a rename that precedes a response changes which response, if any,
belongs to a repository. The catalog therefore stores enough history to replay a repository from its
baseline: its initial name and enrichment, every observed name, and all responses. Each table is
partitioned by its lookup key, so a replay reads only the relevant partitions. ``sealing`` advances
the baseline to keep this history bounded.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.operators import merge, responses, serials
from starcensus.operators.changes import FEED_COLUMNS, IS_PAGE_WRITE, change_feed
from starcensus.operators.ranking import get_latest_records
from starcensus.schemas import CORE_COLUMNS, REPOS, Table
from starcensus.session import run_concurrently
from starcensus.sources.catalog import NAME_INDEX, Catalog
from starcensus.sources.scratch import materialize
from starcensus.sources.tables import Merge, Upserts, with_tombstones

# Progress key for the ``seq`` up to which the log is final. Absent if the log was never sealed.
SEALED_SEQ_KEY = "sealed_seq"

APPLIED = serials.define_interval_table("applied")

WAS_STORED = "full_name IS NOT NULL"
_ENRICHMENT_COLUMNS = {name: REPOS.columns[name] for name in merge.ANSWER_COLUMNS}

# Each affected repository's state before the log applied. The name is null if the log inserted it.
BASELINES = Table(
    "origins",
    {"repo_id": "bigint", "full_name": "string", **_ENRICHMENT_COLUMNS},
    REPOS.key,
)
NAME_HISTORY = Table(
    "namings",
    {"repo_id": "bigint", "seq": "bigint", "full_name": "string"},
    key=("repo_id", "seq"),
    partition_by=("repo_id",),
)
RESPONSE_HISTORY = Table(
    "answers",
    {"full_name": "string", "seq": "bigint", "status": "int", **_ENRICHMENT_COLUMNS},
    key=("full_name", "seq"),
    partition_by=("full_name",),
)
# All names of repositories that were ever renamed. The catalog's name index covers the rest.
FORMER_NAMES = replace(NAME_INDEX, name="former_names")

# Every change, with the catalog version that last computed it. ``FEED_BASELINES`` holds each
# repository's full row before its first change.
CHANGE_FEED = Table(
    "change_feed",
    {**FEED_COLUMNS, "version": "bigint"},
    key=("repo_id", "seq"),
    partition_by=("repo_id",),
)
FEED_BASELINES = Table("feed_origins", REPOS.columns, REPOS.key)


def filter_unsealed(catalog: Catalog, df: DataFrame) -> DataFrame:
    """Return the rows whose ``seq`` is after the sealed part of the log."""
    sealed_seq = catalog.progress.get(SEALED_SEQ_KEY)
    return df if sealed_seq is None else df.where(F.col("seq") > sealed_seq)


class Replay:
    """Catalog updates for decoded, unapplied log rows. ``ids`` holds the affected repository IDs."""

    def __init__(self, catalog: Catalog, decoded: DataFrame, is_late: bool) -> None:
        self._catalog, self._is_late = catalog, is_late
        self._sightings = responses.sightings(decoded)
        self._answers = RESPONSE_HISTORY.project(responses.answers(decoded))
        tasks = {
            "namings": lambda: materialize(merge.get_name_assignments(self._sightings)),
            "moments": lambda: materialize(self._answers.select("full_name", "seq")),
            "bearers": self._find_bearers,
        }
        self._namings, self._moments, self._bearers = run_concurrently(
            catalog.spark, tasks
        ).values()
        self.ids = _union_distinct("repo_id", self._namings, self._bearers)

    def steps(self) -> list[Callable[[], Upserts]]:
        """Return the commit steps that apply the log rows."""
        feed_steps = [self._writes] if self._catalog.is_current(CHANGE_FEED) else []
        return [self._repos, self._history, *feed_steps]

    def _find_bearers(self) -> DataFrame:
        """Look up repositories by the responses' names, including former names for a late batch."""
        names = self._answers.select("full_name")
        matched_repos = self._catalog.bearers(names)
        if self._is_late:
            matched_repos = matched_repos.unionByName(
                self._catalog.lookup(FORMER_NAMES, names)
            )
        return materialize(matched_repos)

    def _repos(self) -> Upserts:
        if self._is_late:
            listing_edits, response_edits = self._corrections()
        else:
            latest_seqs = materialize(
                merge.get_latest_answer_seqs(
                    self._bearers, self._namings, self._moments
                )
            )
            listing_edits = merge.latest_listing_edits(self._sightings)
            response_edits = merge.with_answers(latest_seqs, self._answers)
        edits = materialize(listing_edits.join(response_edits, "repo_id", "full"))
        return {REPOS: Merge(edits, merge.apply_edits)}

    def _corrections(self) -> tuple[DataFrame, DataFrame]:
        """Replay with and without the late rows, and return the listings and responses that differ.

        Only the differences are written, so a replay does not revert updates made by other jobs.
        """
        baselines = self._origins(BASELINES, self._present(BASELINES))
        existing = baselines.where(WAS_STORED)
        prior_names = materialize(self._catalog.lookup(NAME_HISTORY, self.ids))
        prior_responses = self._earlier_answers(existing, prior_names)
        all_names = prior_names.unionByName(self._namings)
        all_responses = prior_responses.unionByName(self._answers)

        last_seen = all_names.groupBy("repo_id").agg(F.max("seq").alias("seq"))
        latest = get_latest_records(self._sightings, ["repo_id"], merge.PAGE_ORDER)
        listing_edits = merge.latest_listing_edits(
            latest.join(last_seen, ["repo_id", "seq"], "left_semi")
        )

        old_seqs = merge.get_latest_answer_seqs(
            existing, prior_names, prior_responses
        ).withColumnRenamed("seq", "held")
        new_seqs = merge.get_latest_answer_seqs(existing, all_names, all_responses)
        changed = materialize(
            new_seqs.join(old_seqs, "repo_id", "full").where("NOT seq <=> held")
        )
        retracted = baselines.join(changed.where("seq IS NULL"), "repo_id", "left_semi")
        response_edits = merge.with_answers(
            changed.select("repo_id", "seq"), all_responses
        )
        return listing_edits, response_edits.union(
            retracted.selectExpr(
                "repo_id", merge.struct_sql(merge.ANSWER_COLUMNS, "answer")
            )
        )

    def _history(self) -> Upserts:
        current = self._present(BASELINES)
        repo_names = self._namings.select(*NAME_INDEX.key).union(
            current.select(*NAME_INDEX.key)
        )
        renamed = repo_names.distinct().groupBy("repo_id").count().where("count > 1")
        return {
            BASELINES: self._first_touched(BASELINES, current),
            NAME_HISTORY: self._namings,
            RESPONSE_HISTORY: self._answers.dropDuplicates(["seq"]),
            FORMER_NAMES: repo_names.distinct().join(renamed, "repo_id", "left_semi"),
        }

    def _writes(self) -> Upserts:
        """Build the change feed upserts. A late batch replaces its repositories' unsealed rows."""
        baselines = current = self._present(FEED_BASELINES)
        observations = self._sightings
        response_rows = self._answers
        outdated = CHANGE_FEED.empty(self._catalog.spark)
        if self._is_late:
            baselines = self._origins(FEED_BASELINES, current).where(WAS_STORED)
            published = self._catalog.lookup(CHANGE_FEED, self.ids)
            outdated = materialize(filter_unsealed(self._catalog, published))
            page_writes = outdated.where(IS_PAGE_WRITE)
            prior_observations = page_writes.selectExpr(
                "seq", "0 AS position", *CORE_COLUMNS
            )
            observations = prior_observations.unionByName(
                observations.select(*prior_observations.columns)
            )
            response_rows = response_rows.unionByName(
                self._earlier_answers(baselines, prior_observations)
            )
        version = F.lit(self._catalog.version + 1)
        changes = change_feed(baselines, observations, response_rows).withColumn(
            "version", version
        )
        return {
            CHANGE_FEED: with_tombstones(changes, outdated.select(*CHANGE_FEED.key)),
            FEED_BASELINES: self._first_touched(FEED_BASELINES, current),
        }

    def _present(self, baseline_table: Table) -> DataFrame:
        return self._catalog.fetch(REPOS, self.ids, list(baseline_table.columns))

    def _first_touched(self, baseline_table: Table, current: DataFrame) -> DataFrame:
        tracked_ids = self._catalog.lookup(baseline_table, self.ids).select("repo_id")
        untracked_ids = self.ids.join(tracked_ids, "repo_id", "left_anti")
        existing = current.join(tracked_ids, "repo_id", "left_anti")
        inserted_ids = untracked_ids.join(current, "repo_id", "left_anti")
        return baseline_table.project(
            existing.unionByName(inserted_ids, allowMissingColumns=True)
        )

    def _origins(self, baseline_table: Table, current: DataFrame) -> DataFrame:
        stored_baselines = self._catalog.lookup(baseline_table, self.ids)
        return materialize(
            stored_baselines.unionByName(self._first_touched(baseline_table, current))
        )

    def _earlier_answers(self, *name_dfs: DataFrame) -> DataFrame:
        names = materialize(_union_distinct("full_name", self._sightings, *name_dfs))
        return materialize(self._catalog.lookup(RESPONSE_HISTORY, names))


def _union_distinct(column: str, *dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, (df.select(column) for df in dfs)).distinct()
