"""Catalog data quality checks: rule violations, duplicate names, source mismatches and diffs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcensus.functions.lists import (
    distinct_entries,
    list_or_empty,
    fill_null_entries,
    parse_list,
)
from starcensus.functions.numbers import total
from starcensus.operators.joins import join_lookup
from starcensus.schemas import REPOS
from starcensus.scope import BAND_EDGES, FIRST_DAY

# Each predicate is true for rows that violate the rule. NaN counts as out of range.
RULES = {
    "fork": "is_fork",
    "low_stars": f"stars IS NULL OR stars < {BAND_EDGES[0]}",
    "bad_created": f"""created_at IS NULL OR created_at > source_synced_at
        OR created_at < TIMESTAMP_NTZ '{FIRST_DAY}'""",
    "name_mismatch": "full_name IS DISTINCT FROM concat(owner, '/', name)",
    "bad_topics": "topics_text != 'null' AND topics IS NULL",
    "bad_files": "eco_files_text != 'null' AND eco_files IS NULL",
    "repeated_topic": "size(array_distinct(topics)) < size(topics)",
    "dds_range": "eco_dds NOT BETWEEN 0 AND 1",
    "score_range": "eco_scorecard_score NOT BETWEEN 0 AND 10",
    "health_missing": "eco_synced_at IS NOT NULL AND lacks_health",
}

# Rules that cannot be evaluated after list columns are migrated from strings to arrays. A violation
# persists until the row is rewritten, which updates the timestamp column mapped here.
LIST_RULES = {
    "bad_topics": "source_synced_at",
    "bad_files": "eco_synced_at",
    "health_missing": "eco_synced_at",
}

COMPARED_COLUMNS = ("full_name", "stars", "language", "license", "archived", "topics")


def audit(raw_repos: DataFrame, prior_violations: DataFrame | None = None) -> DataFrame:
    """Return one row per repository and violated rule.

    Accepts the table as stored, in any schema version. Migration makes missing and malformed lists
    indistinguishable, so a migrated table needs ``prior_violations``: the output of
    ``find_list_violations`` recorded before the migration.
    """
    if prior_violations is None:
        return _find_violations(raw_repos, RULES).select("repo_id", "rule", "full_name")
    unresolved = raw_repos.join(prior_violations, "repo_id").where(
        F.col("stamp").eqNullSafe(_rule_timestamp())
    )
    violations = _find_violations(
        raw_repos, [rule for rule in RULES if rule not in LIST_RULES]
    )
    return violations.unionByName(unresolved, True).select(
        "repo_id", "rule", "full_name"
    )


def find_list_violations(raw_repos: DataFrame) -> DataFrame:
    """Return the ``LIST_RULES`` violations in a table before it is migrated."""
    return _find_violations(raw_repos, LIST_RULES).select(
        "repo_id", "rule", _rule_timestamp().alias("stamp")
    )


def _rule_timestamp() -> Column:
    cases = " ".join(
        f"WHEN '{rule}' THEN {timestamp_col}"
        for rule, timestamp_col in LIST_RULES.items()
    )
    return F.expr(f"CASE rule {cases} END")


def _find_violations(raw_repos: DataFrame, rules: Iterable[str]) -> DataFrame:
    dtypes = dict(raw_repos.dtypes)
    normalized_columns = {
        n: F.lit(None).cast(dtype)
        for n, dtype in REPOS.columns.items()
        if n not in dtypes
    }
    for name in ("topics", "eco_files"):
        text_expr = name if dtypes.get(name) == "string" else "string(NULL)"
        is_array = dtypes.get(name, "").startswith("array")
        normalized_columns[f"{name}_text"] = F.expr(text_expr)
        normalized_columns[name] = (
            fill_null_entries(name) if is_array else parse_list(text_expr)
        )

    # A null array can also mean "no files". Health data always includes a subscriber count.
    lacks_health = "eco_files_text IS NULL"
    if dtypes.get("eco_files", "").startswith("array"):
        lacks_health = "eco_files IS NULL AND eco_subscribers IS NULL"
    rule_checks = ", ".join(f"IF({RULES[rule]}, '{rule}', NULL)" for rule in rules)
    return (
        raw_repos.withColumns(normalized_columns)
        .withColumn("lacks_health", F.expr(lacks_health))
        .selectExpr("*", f"explode(array({rule_checks})) AS rule")
        .where("rule IS NOT NULL")
    )


def find_repos_with_duplicate_names(repos: DataFrame) -> DataFrame:
    """Return one row per repository with a duplicate ``full_name``.

    ``current_id`` is the most recently listed repository, which likely has the name now. The long
    format scales to any number of repositories per name.
    """
    duplicate_names = (
        repos.groupBy("full_name")
        .agg(
            F.count("*").alias("bearers"),
            F.expr("max(struct(source_synced_at, repo_id)).repo_id AS current_id"),
        )
        .where("bearers > 1")
    )
    repo_details = repos.selectExpr(
        "full_name", "repo_id", "stars", "eco_synced_at IS NULL AS pending"
    )
    return join_lookup(repo_details, duplicate_names, ["full_name"]).selectExpr(
        "*", "repo_id != current_id AS stale"
    )


def name_collisions(repos: DataFrame) -> DataFrame:
    """Aggregate ``find_repos_with_duplicate_names`` to one row per name.

    The result lists the stale ids, so a name's ids (eight bytes each) are collected into a single
    row. All other values are partially aggregated before the shuffle.
    """
    return (
        find_repos_with_duplicate_names(repos)
        .groupBy("full_name")
        .agg(
            F.count("*").alias("repos"),
            F.count_if("pending").alias("pending"),
            F.max("current_id").alias("current_id"),
            F.expr("sort_array(collect_list(IF(stale, repo_id, NULL))) AS stale_ids"),
            total(F.expr("IF(stale, stars, 0)")).alias("stale_stars"),
        )
    )


def source_disagreement(repos: DataFrame) -> DataFrame:
    """Return enriched repositories whose two sources disagree on a field present in both."""
    both_have_topics = F.expr("topics IS NOT NULL AND eco_topics IS NOT NULL")
    search_topics = distinct_entries("topics")
    eco_topics = distinct_entries("eco_topics")
    mismatches = F.struct(
        F.expr(
            "(nullif(language, '') != nullif(eco_language, '')) IS TRUE AS language_differs"
        ),
        F.expr("""(lower(nullif(license, '')) != lower(nullif(eco_license, ''))) IS TRUE
                AS license_differs"""),
        list_or_empty(
            F.when(both_have_topics, F.array_except(search_topics, eco_topics))
        ).alias("only_search"),
        list_or_empty(
            F.when(both_have_topics, F.array_except(eco_topics, search_topics))
        ).alias("only_eco"),
    )
    # The generator blocks pushdown of the last filter, which would evaluate the comparisons twice.
    return (
        repos.where("eco_synced_at IS NOT NULL")
        .select("repo_id", F.inline(F.array(mismatches)))
        .where(
            "language_differs OR license_differs OR size(only_search) + size(only_eco) > 0"
        )
    )


def catalog_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the repositories that were added, removed or changed. Topics are compared as sets."""

    def nest_compared_columns(catalog: DataFrame, alias: str) -> DataFrame:
        normalized = catalog.withColumn(
            "topics", F.sort_array(F.array_distinct(list_or_empty("topics")))
        )
        return normalized.select("repo_id", F.struct(*COMPARED_COLUMNS).alias(alias))

    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    column_diffs = ", ".join(
        f"IF(change = 'changed' AND old.{name} IS DISTINCT FROM new.{name}, '{name}', NULL)"
        for name in COMPARED_COLUMNS
    )
    return (
        nest_compared_columns(old, "old")
        .join(nest_compared_columns(new, "new"), "repo_id", "full")
        .where("old IS DISTINCT FROM new")
        .withColumn("change", F.expr(change_type))
        .selectExpr(
            "repo_id",
            "change",
            f"array_compact(array({column_diffs})) AS changed_columns",
            "old.full_name AS old_name",
            "new.full_name AS new_name",
            "bigint(new.stars) - old.stars AS star_change",
        )
    )
