"""Bound a crawl's replay history by pruning the part of its log that can no longer change.

To accept arbitrarily late files, a crawl retains every observed name, every response and every
applied ``seq``. *Sealing* sets a watermark, declaring that all rows up to some ``seq`` have arrived.
Replays then start from the repositories' state at that watermark, and earlier history is dropped.
The retained state grows with the number of unsealed rows, not with the age of the crawl.

Sealing does not affect results: repositories, checkpoints, counters and the change feed are unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcensus.jobs.replaying import (
    RESPONSE_HISTORY,
    APPLIED,
    CHANGE_FEED,
    FEED_BASELINES,
    FORMER_NAMES,
    NAME_HISTORY,
    BASELINES,
    SEALED_SEQ_KEY,
    WAS_STORED,
)
from starcensus.operators import merge, serials
from starcensus.operators.joins import join_lookup
from starcensus.operators.ranking import get_latest_records
from starcensus.schemas import FETCH_LOG, Table, partition_by_serial
from starcensus.sources.catalog import Catalog
from starcensus.sources.scratch import materialize, temporary_scratch
from starcensus.sources.tables import Upserts

# Rows that arrived after their ``seq`` was sealed: redeliveries, or requests that must be retried.
SKIPPED_LATE_ROWS = Table(
    "passed_over",
    {
        name: FETCH_LOG.columns[name]
        for name in ("seq", "run_id", "source", "request_key", "page")
    },
    key=("seq",),
    partition_by=partition_by_serial("seq"),
)

_MIN_SEQ = -(2**63)


def seal_crawl(
    spark: SparkSession, catalog_dir: str, through_seq: int | None = None
) -> Catalog:
    """Seal a catalog's log up to ``through_seq``, by default the last applied row. Idempotent."""
    catalog = Catalog.existing(spark, catalog_dir)
    last_seq = catalog.progress.get("last_seq")
    if last_seq is None:
        raise ValueError(f"{catalog_dir} has not been crawled")
    through_seq = last_seq if through_seq is None else through_seq
    if through_seq > last_seq:
        raise ValueError(f"the log has only been applied up to seq {last_seq}")
    if through_seq > catalog.progress.get(SEALED_SEQ_KEY, _MIN_SEQ):
        _seal(catalog, through_seq)
    return catalog


def seal_overdue(catalog: Catalog, max_lateness: int | None) -> bool:
    """Seal rows more than ``max_lateness`` behind the highest ``seq``. Return whether sealing ran.

    Sealing is deferred until the watermark would advance by more than ``max_lateness``, so each row
    is rewritten about twice in total, and the history spans at most twice the allowed lateness.
    """
    if max_lateness is None or "last_seq" not in catalog.progress:
        return False
    if max_lateness < 0:
        raise ValueError("the lateness must not be negative")
    through_seq = catalog.progress["last_seq"] - max_lateness - 1
    should_seal = (
        through_seq - catalog.progress.get(SEALED_SEQ_KEY, _MIN_SEQ) > max_lateness
    )
    if should_seal:
        _seal(catalog, through_seq)
    return should_seal


def build_late_row_upserts(catalog: Catalog, log: DataFrame) -> Upserts:
    """Build upserts that record a batch's rows in the sealed range, so none is silently dropped."""
    if SEALED_SEQ_KEY not in catalog.progress:
        return {}
    late_rows = SKIPPED_LATE_ROWS.project(
        log.where(F.col("seq") <= catalog.progress[SEALED_SEQ_KEY])
    )
    return {} if late_rows.isEmpty() else {SKIPPED_LATE_ROWS: late_rows.distinct()}


def _seal(catalog: Catalog, through_seq: int) -> None:
    is_unsealed = F.col("seq") > through_seq
    with temporary_scratch(catalog.spark):
        baselines = materialize(_get_baselines_at(catalog, through_seq))
        name_history = catalog.read(NAME_HISTORY).where(is_unsealed)
        join_keys = list(FORMER_NAMES.key)
        retained_names = (
            baselines.select(join_keys).union(name_history.select(join_keys)).distinct()
        )
        replacements = {
            BASELINES: baselines,
            NAME_HISTORY: name_history,
            RESPONSE_HISTORY: catalog.read(RESPONSE_HISTORY).where(is_unsealed),
            FORMER_NAMES: catalog.read(FORMER_NAMES).join(
                retained_names, join_keys, "left_semi"
            ),
            APPLIED: serials.above(catalog.read(APPLIED), through_seq),
        }
        if catalog.is_current(CHANGE_FEED):
            replacements[FEED_BASELINES] = _get_feed_baselines_at(catalog, through_seq)
        catalog.commit(replace=replacements, progress={SEALED_SEQ_KEY: through_seq})


def _get_baselines_at(catalog: Catalog, seq: int) -> DataFrame:
    """Return the name and enrichment as of ``seq`` for each repository affected by a later row."""
    baselines, name_history, responses = map(
        catalog.read, (BASELINES, NAME_HISTORY, RESPONSE_HISTORY)
    )
    is_sealed = F.col("seq") <= seq
    name_summary = name_history.groupBy("repo_id").agg(
        F.max_by("full_name", F.when(is_sealed, F.col("seq"))).alias("sealed_name"),
        F.bool_or(~is_sealed).alias("sighted_later"),
    )
    updated_baselines = baselines.join(name_summary, "repo_id", "left").withColumn(
        "full_name", F.coalesce("sealed_name", "full_name")
    )
    response_names = (
        responses.where(~is_sealed)
        .selectExpr("full_name", "true AS answered_later")
        .distinct()
    )
    affected = materialize(
        join_lookup(updated_baselines, response_names, ["full_name"], "left").where(
            "sighted_later OR answered_later"
        )
    )

    existing = baselines.where(WAS_STORED).join(affected, "repo_id", "left_semi")
    renames = join_lookup(
        name_history.where(is_sealed),
        affected.select("repo_id"),
        ["repo_id"],
        "left_semi",
        "seq",
    )
    latest_seqs = materialize(
        merge.get_latest_answer_seqs(existing, renames, responses.where(is_sealed))
    )
    enrichment = (
        f"coalesce(answer, struct({', '.join(merge.ANSWER_COLUMNS)})) AS enrichment"
    )
    return (
        affected.join(merge.with_answers(latest_seqs, responses), "repo_id", "left")
        .selectExpr("repo_id", "full_name", enrichment)
        .select("repo_id", "full_name", "enrichment.*")
    )


def _get_feed_baselines_at(catalog: Catalog, seq: int) -> DataFrame:
    """Return the latest change as of ``seq``, or else the baseline, for repositories changed later."""
    baselines = catalog.read(FEED_BASELINES)
    changes = catalog.lookup(CHANGE_FEED, baselines.select("repo_id"))
    states = baselines.unionByName(
        changes.where(F.col("seq") <= seq), allowMissingColumns=True
    )
    affected_ids = changes.where(F.col("seq") > seq).select("repo_id").distinct()
    return get_latest_records(states, ["repo_id"], ["seq"]).join(
        affected_ids, "repo_id", "left_semi"
    )
