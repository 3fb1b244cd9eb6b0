"""Change feed and lineage for a log: every catalog write, and the writes still in effect.

Both follow the semantics of ``merge.replay`` and, like it, avoid applying rows sequentially.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.functions.numbers import total
from starcensus.operators.joins import join_lookup
from starcensus.operators.merge import (
    ANSWER_COLUMNS,
    LISTING_COLUMNS,
    get_latest_answer_seqs,
    build_name_intervals,
    get_name_assignments,
    struct_sql,
)
from starcensus.operators.ranking import get_latest_records
from starcensus.operators.scans import (
    last_before,
    range_blocks,
    prefix_scan,
    prefix_scan_by_key,
    sum_before,
)
from starcensus.schemas import REPOS
from starcensus.sources.scratch import materialize

FEED_COLUMNS = {
    "seq": "bigint",
    "change": "string",
    "changed_columns": "array<string>",
    **REPOS.columns,
}

IS_PAGE_WRITE = "change IN ('inserted', 'updated')"

# Chunk size for exploding the range of answers that fall within one name interval.
_CHUNK_SIZE = 4096

_union_all = partial(reduce, partial(DataFrame.unionByName, allowMissingColumns=True))


def change_feed(
    repos: DataFrame, sightings: DataFrame, answers: DataFrame
) -> DataFrame:
    """Return one row per log row and affected repository, with the state after the write.

    ``change`` is ``inserted``, ``updated``, ``enriched`` or ``not_found``, and ``changed_columns``
    lists the columns whose value changed. If a page has duplicate ids, the last item is used.
    """
    listing_struct = struct_sql(LISTING_COLUMNS, "listed")
    answer_struct = struct_sql(ANSWER_COLUMNS, "answer")
    payloads = answers.selectExpr("seq", "status", answer_struct).dropDuplicates(
        ["seq"]
    )
    deduplicated_items = get_latest_records(sightings, ["repo_id", "seq"], ["position"])
    assignments = materialize(get_name_assignments(sightings))
    matched_answers = materialize(_match_answers_to_repos(repos, assignments, answers))
    writes = _union_all(
        [
            repos.selectExpr(
                "repo_id", "eco_dependencies", listing_struct, answer_struct
            ),
            deduplicated_items.selectExpr("repo_id", "seq", listing_struct),
            join_lookup(matched_answers, payloads, ["seq"]),
        ]
    )
    with_previous = prefix_scan_by_key(
        writes,
        ["repo_id"],
        ["seq"],
        key_rows=assignments.select("repo_id").union(matched_answers.select("repo_id")),
        last_listed=last_before(F.col("listed")),
        last_answer=last_before(F.col("answer")),
        dependencies=last_before(F.col("eco_dependencies")),
    )
    struct_by_column = dict.fromkeys(LISTING_COLUMNS, "listed") | dict.fromkeys(
        ANSWER_COLUMNS, "answer"
    )
    value_exprs = {"repo_id": "repo_id", "eco_dependencies": "dependencies"}
    value_exprs |= {
        name: f"coalesce({struct}, last_{struct}).{name}"
        for name, struct in struct_by_column.items()
    }
    is_changed = {"repo_id": "last_listed IS NULL", "eco_dependencies": "false"}
    is_changed |= {
        name: f"{struct} IS NOT NULL AND {struct}.{name} IS DISTINCT FROM last_{struct}.{name}"
        for name, struct in struct_by_column.items()
    }
    changed_sql = ", ".join(
        f"IF({is_changed[name]}, '{name}', NULL)" for name in REPOS.columns
    )
    return with_previous.where("seq IS NOT NULL").selectExpr(
        "seq",
        """CASE
            WHEN listed IS NOT NULL THEN IF(last_listed IS NULL, 'inserted', 'updated')
            ELSE IF(status = 404, 'not_found', 'enriched')
        END AS change""",
        f"array_compact(array({changed_sql})) AS changed_columns",
        *(f"{value_exprs[name]} AS {name}" for name in REPOS.columns),
    )


def contributions(
    repos: DataFrame, sightings: DataFrame, answers: DataFrame
) -> DataFrame:
    """Return the log rows that the final catalog depends on, keyed by ``seq``.

    ``current_rows`` counts the repositories whose current listing or enrichment comes from the row.
    ``named_rows`` counts those that a page inserted or renamed, which determines the repositories
    that answers are matched to.
    """
    assignments = materialize(get_name_assignments(sightings))
    latest_listings = assignments.groupBy("repo_id").agg(F.max("seq").alias("seq"))
    stored_names = repos.select("repo_id", "full_name").join(
        latest_listings, "repo_id", "left_semi"
    )
    name_history = range_blocks(
        _union_all([stored_names, assignments]), ["repo_id", "seq"]
    )
    name_changes = prefix_scan(
        name_history, ["repo_id"], ["seq"], former=last_before(F.col("full_name"))
    ).where("seq IS NOT NULL AND full_name IS DISTINCT FROM former")
    current_writes = latest_listings.unionByName(
        get_latest_answer_seqs(repos, assignments, answers)
    )
    indicators = [
        current_writes.selectExpr("seq", "1 AS current_rows"),
        name_changes.selectExpr("seq", "1 AS named_rows"),
    ]
    sums = (total(name).alias(name) for name in ("current_rows", "named_rows"))
    return _union_all(indicators).groupBy("seq").agg(*sums)


def _match_answers_to_repos(
    repos: DataFrame, assignments: DataFrame, answers: DataFrame
) -> DataFrame:
    """Match each answer (``seq``) to every repository (``repo_id``) that had its name at the time.

    Answers are numbered per name, and each name interval looks up the numbers at its endpoints.
    The cost is proportional to the output size, whereas a range join would compare every interval
    with every answer for a hot key.
    """
    answer_events = answers.select("full_name", "seq").distinct()
    intervals = build_name_intervals(
        repos, assignments, answer_events.select("full_name").distinct()
    )
    endpoints = intervals.selectExpr(
        "full_name", "repo_id", "since", "explode(array(since, seq)) AS seq"
    )
    # An answer at the very end of the log must sort before the intervals that end there.
    order = ["seq", "repo_id"]
    answer_index = sum_before(F.expr("int(repo_id IS NULL)"))
    names = _union_all([df.select("full_name") for df in (repos, assignments, answers)])
    numbered = materialize(
        prefix_scan_by_key(
            _union_all([endpoints, answer_events]),
            ["full_name"],
            order,
            key_rows=names,
            number=answer_index,
        )
    )
    matches = materialize(
        numbered.where("repo_id IS NOT NULL")
        .groupBy("repo_id", "full_name", "since")
        .agg(F.min("number").alias("first"), F.expr("max(number) - 1 AS last"))
        .where("first <= last")
        .withColumn("first", F.expr(f"explode(sequence(first, last, {_CHUNK_SIZE}))"))
        .repartition("repo_id", "first")
        .withColumn("last", F.least("last", F.col("first") + (_CHUNK_SIZE - 1)))
        .withColumn("number", F.explode(F.sequence("first", "last")))
        .select("repo_id", "full_name", "number")
    )
    seq_lookup = numbered.where("repo_id IS NULL").select("full_name", "number", "seq")
    return join_lookup(matches, seq_lookup, ["full_name", "number"]).select(
        "repo_id", "seq"
    )
