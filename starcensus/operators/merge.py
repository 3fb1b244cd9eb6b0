"""Merge listings, enrichment responses and whole catalogs into a catalog.

A column group is always overwritten as a whole, including nulls: a repository whose license was
removed must not keep the old one. Listing and enrichment updates never modify each other's columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.operators.joins import fits_broadcast, join_lookup
from starcensus.operators.ranking import get_latest_records
from starcensus.operators.scans import asof_join, last_before, prefix_scan_by_key
from starcensus.schemas import CORE_COLUMNS, ECO_COLUMNS, ENRICHMENT_VALUES, REPOS
from starcensus.sizing import scan_tasks
from starcensus.sources.scratch import materialize

PAGE_ORDER = ("seq", "position")

LISTING_COLUMNS = tuple(name for name in CORE_COLUMNS if name != "repo_id")
ANSWER_COLUMNS = ("eco_synced_at", *ENRICHMENT_VALUES)
ANSWER_EDIT_COLUMNS = ["repo_id", "answer"]

_END_OF_LOG = 2**63 - 1


def upsert_repos(
    repos: DataFrame, sightings: DataFrame, order_by: Sequence[str] = PAGE_ORDER
) -> DataFrame:
    """Upsert the core columns of each repository's latest sighting into the catalog.

    Adds an ``action`` column with the value ``inserted``, ``updated`` or ``kept``.
    """
    stored = repos.withColumn("_stored", F.lit(True))
    return _join_changes(stored, latest_listing_edits(sightings, order_by)).selectExpr(
        *_overlay_columns(listed=LISTING_COLUMNS),
        """CASE WHEN listed IS NULL THEN 'kept' WHEN _stored THEN 'updated' ELSE 'inserted' END
            AS action""",
    )


def apply_answers(repos: DataFrame, answers: DataFrame) -> DataFrame:
    """Update enrichment columns by ``full_name``. ``answers`` must have one row per name."""
    answers_by_name = answers.selectExpr(
        "full_name", struct_sql(ANSWER_COLUMNS, "answer")
    )
    joined = join_lookup(repos, answers_by_name, ["full_name"], "left")
    return joined.selectExpr(*_overlay_columns(answer=ANSWER_COLUMNS))


def replay(repos: DataFrame, sightings: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the catalog as if sightings and answers were applied sequentially in ``seq`` order.

    An answer applies to the repositories that have its name at that point in the log. It is dropped
    if it precedes the repository's insert, and retained across a later rename. Rather than
    iterating, this selects the latest answer within any of each repository's name intervals.
    """
    answer_seqs = materialize(
        get_latest_answer_seqs(repos, get_name_assignments(sightings), answers)
    )
    edits = latest_listing_edits(sightings).join(
        with_answers(answer_seqs, answers), "repo_id", "full"
    )
    return _join_changes(repos, edits).selectExpr(
        *_overlay_columns(listed=LISTING_COLUMNS, answer=ANSWER_COLUMNS)
    )


def apply_edits(repos: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert column groups by ``repo_id``.

    An *edit* is a ``repo_id`` with a ``listed`` struct, an ``answer`` struct or both; a null struct
    is a no-op. This uses a single join on the id, so a bucketed catalog is not shuffled.
    """
    groups = {"listed": LISTING_COLUMNS, "answer": ANSWER_COLUMNS}
    edited_groups = {
        name: columns for name, columns in groups.items() if name in edits.columns
    }
    return repos.join(edits, "repo_id", "full").selectExpr(
        *_overlay_columns(**edited_groups)
    )


def latest_listing_edits(
    sightings: DataFrame, order_by: Sequence[str] = PAGE_ORDER
) -> DataFrame:
    """Build one edit per repository from its latest sighting."""
    return listing_edits(get_latest_records(sightings, ["repo_id"], order_by))


def listing_edits(sightings: DataFrame) -> DataFrame:
    """Convert sightings to edits. The input must be unique by ``repo_id``."""
    return sightings.selectExpr("repo_id", struct_sql(LISTING_COLUMNS, "listed"))


def answer_edits(repos: DataFrame, answers: DataFrame) -> DataFrame:
    """Build edits by joining repositories to ``answers``, which must have one row per name."""
    answers_by_name = answers.selectExpr(
        "full_name", struct_sql(ANSWER_COLUMNS, "answer")
    )
    return join_lookup(repos, answers_by_name, ["full_name"]).select(
        ANSWER_EDIT_COLUMNS
    )


def get_name_assignments(sightings: DataFrame) -> DataFrame:
    """Return each repository's last ``full_name`` on each page, identified by ``seq``."""
    return sightings.groupBy("repo_id", "seq").agg(
        F.max_by("full_name", "position").alias("full_name")
    )


def get_latest_answer_seqs(
    repos: DataFrame, assignments: DataFrame, answers: DataFrame
) -> DataFrame:
    """Return the ``seq`` of each repository's latest answer, given its name assignments."""
    answer_events = answers.select("full_name", "seq").distinct()
    intervals = build_name_intervals(
        repos, assignments, answer_events.select("full_name").distinct()
    )
    return (
        asof_join(
            intervals,
            answer_events,
            "full_name",
            "seq",
            row_id="repo_id",
            event_id="seq",
        )
        .where("event IS NOT NULL AND (since IS NULL OR event.seq > since)")
        .groupBy("repo_id")
        .agg(F.max("event.seq").alias("seq"))
    )


def with_answers(answer_seqs: DataFrame, answers: DataFrame) -> DataFrame:
    """Build an edit for each ``repo_id`` by looking up its answer by ``seq``."""
    payloads = answers.selectExpr(
        "seq", struct_sql(ANSWER_COLUMNS, "answer")
    ).dropDuplicates(["seq"])
    return join_lookup(answer_seqs, payloads, ["seq"]).select(ANSWER_EDIT_COLUMNS)


def merge_catalogs(
    first: DataFrame, second: DataFrame, names: tuple[str, str] = ("first", "second")
) -> DataFrame:
    """Merge two catalogs by id, keeping the latest listing and the latest enrichment.

    Ties go to ``first``. ``core_from`` and ``eco_from`` hold the source's label from ``names``.
    """

    def nest_column_groups(catalog: DataFrame, side: str) -> DataFrame:
        return catalog.selectExpr(
            "repo_id",
            struct_sql(LISTING_COLUMNS, f"{side}_core"),
            struct_sql(ECO_COLUMNS, f"{side}_eco"),
        )

    merged_columns = {}
    for group, timestamp_col in (
        ("core", "source_synced_at"),
        ("eco", "eco_synced_at"),
    ):
        first_col = f"first_{group}"
        second_col = f"second_{group}"
        use_second = F.expr(
            f"""{first_col} IS NULL OR {second_col}.{timestamp_col} > {first_col}.{timestamp_col}
                OR {first_col}.{timestamp_col} IS NULL AND {second_col}.{timestamp_col} IS NOT NULL"""
        )
        merged_columns[group] = F.when(use_second, F.col(second_col)).otherwise(
            F.col(first_col)
        )
        merged_columns[f"{group}_from"] = F.when(use_second, names[1]).otherwise(
            names[0]
        )
    return (
        nest_column_groups(first, "first")
        .join(nest_column_groups(second, "second"), "repo_id", "full")
        .withColumns(merged_columns)
        .select("repo_id", "core.*", "eco.*", "core_from", "eco_from")
    )


def build_name_intervals(
    repos: DataFrame, assignments: DataFrame, names: DataFrame
) -> DataFrame:
    """Build the log intervals, ``since`` to ``seq``, during which a repository had each name.

    Each name assignment starts an interval, as does the stored row, with a null ``since``. Stored
    rows make up most of the input, so they are filtered to ``names`` first.
    """
    sighted_intervals = prefix_scan_by_key(
        assignments, ["repo_id"], ["seq"], reverse=True, until=last_before(F.col("seq"))
    ).selectExpr("repo_id", "full_name", "seq AS since", "until")
    first_seen = assignments.groupBy("repo_id").agg(F.min("seq").alias("until"))
    stored = join_lookup(
        repos.select("repo_id", "full_name"), names, ["full_name"], "left_semi"
    )
    return sighted_intervals.unionByName(
        stored.join(first_seen, "repo_id", "left"), allowMissingColumns=True
    ).selectExpr(
        "repo_id", "full_name", "since", f"coalesce(until, {_END_OF_LOG}) AS seq"
    )


def struct_sql(columns: Sequence[str], alias: str) -> str:
    return f"struct({', '.join(columns)}) AS {alias}"


def _join_changes(repos: DataFrame, changes: DataFrame) -> DataFrame:
    """Full outer join by id. Unchanged rows skip the shuffle if the changed ids can be broadcast."""
    if scan_tasks(repos) > 1:
        changes = materialize(changes)
        if fits_broadcast(changes.select("repo_id")):
            changed_ids = F.broadcast(changes.select("repo_id"))
            changed = repos.join(changed_ids, "repo_id", "left_semi").join(
                changes, "repo_id", "full"
            )
            unchanged = repos.join(changed_ids, "repo_id", "left_anti")
            return changed.unionByName(unchanged, allowMissingColumns=True)
    return repos.join(changes, "repo_id", "full")


def _overlay_columns(**groups: Sequence[str]) -> list[str]:
    """Build the catalog's select expressions, reading from each group's struct if it is not null."""
    struct_by_column = {
        column: struct for struct, columns in groups.items() for column in columns
    }
    return [
        (
            f"IF({struct_by_column[name]} IS NULL, {name}, {struct_by_column[name]}.{name}) AS {name}"
            if name in struct_by_column
            else name
        )
        for name in REPOS.columns
    ]
