"""Parse raw API responses into typed rows: sightings, answers, attempt outcomes and rejects.

``decode`` parses every body once. The other functions operate on its output.

* A *sighting* is one occurrence of a repository on a search page.
* A *probe* is a first page whose total exceeds the result cap, so its search window must be split.
* An *answer* is a definitive metadata response for a name: a valid document, or a 404.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcensus.functions.payloads import (
    METADATA_SCHEMA,
    SEARCH_PAGE_SCHEMA,
    parse_json_strict,
)
from starcensus.functions.times import parse_time
from starcensus.operators.ranking import get_latest_records
from starcensus.schemas import BOUND_COLUMNS, ENRICHMENT_VALUES, QUARANTINE
from starcensus.scope import RESULT_CAP
from starcensus.sizing import repartition_small_input

IS_SEARCH = "source = 'search'"
IS_ENRICH = "source = 'enrich'"
IS_RATE_LIMIT = "status IN (403, 429)"
IS_SERVER_ERROR = "status >= 500"
IS_NETWORK_ERROR = "status IS NULL"

# Format of the search window in a request key. The capture groups are the four bounds.
_DATE_PATTERN = "([0-9]{4}-[0-9]{2}-[0-9]{2})"
_WINDOW_KEY_PATTERN = rf"\Astars:(-?[0-9]+)\.\.(-?[0-9]+) fork:false created:{_DATE_PATTERN}\.\.{_DATE_PATTERN}\z"

# Sentinel value that the search service returns for a missing timestamp.
_DEFAULT_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_ITEM_TIMESTAMP_COLUMNS = ("created_at", "pushed_at", "updated_at")

_CORE_FROM_ITEM = (
    "coalesce(id, 0) AS repo_id",
    "coalesce(full_name, '') AS full_name",
    "coalesce(owner.login, '') AS owner",
    "coalesce(name, '') AS name",
    "coalesce(description, '') AS description",
    "coalesce(stargazers_count, 0) AS stars",
    "coalesce(forks_count, 0) AS forks",
    "coalesce(open_issues_count, 0) AS open_issues",
    "coalesce(watchers_count, 0) AS watchers",
    "nullif(language, '') AS language",
    "transform(topics, topic -> coalesce(topic, '')) AS topics",
    "nullif(license.spdx_id, '') AS license",
    "nullif(homepage, '') AS homepage",
    "coalesce(size, 0) AS size_kb",
    "coalesce(default_branch, '') AS default_branch",
    "coalesce(archived, false) AS archived",
    "coalesce(fork, false) AS is_fork",
    "coalesce(html_url, '') AS html_url",
    *(
        f"nullif({name}, {_DEFAULT_TIMESTAMP}) AS {name}"
        for name in _ITEM_TIMESTAMP_COLUMNS
    ),
    "fetched_at AS source_synced_at",
)

# A missing object means "unknown" and maps to null. A missing number within an object maps to zero.
_VALUES_FROM_DOCUMENT = (
    "nullif(document.language, '') AS eco_language",
    "nullif(document.license, '') AS eco_license",
    "transform(document.topics, topic -> coalesce(topic, '')) AS eco_topics",
    "nvl2(document, coalesce(document.subscribers_count, 0), NULL) AS eco_subscribers",
    """nvl2(document.commit_stats, coalesce(document.commit_stats.total_commits, 0), NULL)
        AS eco_total_commits""",
    """nvl2(document.commit_stats, coalesce(document.commit_stats.total_committers, 0), NULL)
        AS eco_total_committers""",
    """nvl2(document.commit_stats, coalesce(try_cast(document.commit_stats.dds AS double), 0), NULL)
        AS eco_dds""",
    "nvl2(document, coalesce(document.tags_count, 0), NULL) AS eco_tags_count",
    """nullif(
        sort_array(array_distinct(
            filter(map_entries(document.metadata.files), file -> file.value != '').key
        )),
        array()
    ) AS eco_files""",
    """nvl2(document.scorecard.data, coalesce(document.scorecard.data.score, 0), NULL)
        AS eco_scorecard_score""",
)


def decode(log: DataFrame) -> DataFrame:
    """Parse the response bodies of a fetch log without dropping any rows.

    Adds ``valid``, ``answered``, the ``listing`` struct for search pages, and the enrichment
    columns for metadata documents. The raw body is retained only for rejected responses.
    """
    payloads = F.struct(
        _parse_payload(IS_SEARCH, SEARCH_PAGE_SCHEMA).alias("listing"),
        _parse_payload(IS_ENRICH, METADATA_SCHEMA).alias("document"),
    )
    is_valid = "(listing IS NOT NULL OR document IS NOT NULL)"
    # Wrap the parse in a generator so it runs once. With a plain projection, the optimizer would
    # duplicate it into every filter that references the result.
    parsed = repartition_small_input(log).select("*", F.inline(F.array(payloads)))
    return parsed.selectExpr(
        "* EXCEPT (body, document)",
        f"IF(status = 200 AND NOT {is_valid}, body, NULL) AS body",
        f"{is_valid} AS valid",
        f"document IS NOT NULL OR {IS_ENRICH} AND status <=> 404 AS answered",
        *_VALUES_FROM_DOCUMENT,
    )


def _parse_payload(source: str, schema: dict) -> Column:
    return F.when(
        F.expr(f"status = 200 AND {source}"), parse_json_strict("body", schema)
    )


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the HTTP 200 responses that failed validation, with their raw bodies."""
    invalid = decoded.where("status = 200 AND NOT valid")
    return invalid.select(*QUARANTINE.columns).dropDuplicates(["seq"])


def rejection_reasons(decoded: DataFrame) -> DataFrame:
    """Count rejected responses by source and reason, with the latest ``seq`` as an example.

    A rise in ``wrong_shape`` indicates an upstream schema change, in ``cut_off`` truncated
    transfers, and in ``markup`` an intermediary responding instead of the service.
    """
    reason = r"""CASE
        WHEN body IS NULL OR body RLIKE r'\A\s*+\z' THEN 'empty'
        WHEN body RLIKE r'\A\s*+<' THEN 'markup'
        WHEN body NOT RLIKE r'\A\s*+\{' THEN 'not_an_object'
        WHEN length(replace(structure, '}')) > length(replace(structure, '{')) THEN 'cut_off'
        ELSE 'wrong_shape'
    END"""
    without_strings = F.regexp_replace("body", r'(?s)"(?:[^"\\]++|\\.)*+"?', "")
    return (
        rejected(decoded)
        .withColumn("structure", without_strings)
        .groupBy("source", F.expr(reason).alias("reason"))
        .agg(
            F.count("*").alias("responses"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            F.max("seq").alias("last_seq"),
        )
    )


def classify_attempts(decoded: DataFrame) -> DataFrame:
    """Classify each attempt's outcome and flag whether it is retryable."""
    outcome = f"""CASE
        WHEN valid THEN 'ok'
        WHEN answered THEN 'not_found'
        WHEN {IS_NETWORK_ERROR} THEN 'network_error'
        WHEN {IS_RATE_LIMIT} THEN 'rate_limited'
        WHEN {IS_SERVER_ERROR} THEN 'server_error'
        ELSE 'fatal'
    END"""
    return (
        decoded.selectExpr("seq", "run_id", "source", "status", f"{outcome} AS outcome")
        .distinct()
        .withColumn("retryable", F.expr("outcome NOT IN ('ok', 'not_found', 'fatal')"))
    )


def get_search_pages(decoded: DataFrame) -> DataFrame:
    """Return the valid search pages, with any window bounds parsed from the request key."""
    bounds = [
        f"try_cast(nullif(regexp_extract(request_key, r'{_WINDOW_KEY_PATTERN}', {group}), '') AS {dtype})"
        f" AS {name}"
        for group, (name, dtype) in enumerate(BOUND_COLUMNS.items(), start=1)
    ]
    has_bounds = " AND ".join(f"{name} IS NOT NULL" for name in BOUND_COLUMNS)
    return (
        decoded.where(f"status = 200 AND {IS_SEARCH} AND valid")
        .selectExpr(
            "seq",
            "run_id",
            "request_key",
            "page",
            "fetched_at",
            *bounds,
            "coalesce(listing.total_count, 0) AS total_count",
            "coalesce(listing.incomplete_results, false) AS incomplete_results",
            "listing.items AS items",
        )
        .selectExpr(
            "*",
            f"{has_bounds} AS names_window",
            f"""{has_bounds} AND page <=> 1 AND total_count > {RESULT_CAP}
                AND (star_min < star_max OR date_min < date_max) AS probe""",
        )
    )


def explode_page_items(search_pages: DataFrame) -> DataFrame:
    """Explode ``get_search_pages`` output into one row per item, with core and lineage columns."""
    lineage_cols = ["seq", "position", "total_count", "incomplete_results", "probe"]
    items = (
        search_pages.selectExpr("*", "posexplode(items) AS (position, item)")
        .select(*lineage_cols, "fetched_at", "item.*")
        .withColumns({name: parse_time(name) for name in _ITEM_TIMESTAMP_COLUMNS})
    )
    return items.selectExpr(*lineage_cols, *_CORE_FROM_ITEM)


def sightings(decoded: DataFrame) -> DataFrame:
    """Return the non-probe search items for the catalog. ``seq, position`` gives arrival order."""
    return explode_page_items(get_search_pages(decoded).where("NOT probe"))


def normalize_hits(hits: DataFrame) -> DataFrame:
    """Normalize already-parsed search items to ``hit_id`` and the core columns."""
    return hits.selectExpr("hit_id", *_CORE_FROM_ITEM)


def documents(decoded: DataFrame) -> DataFrame:
    """Return the enrichment values of every HTTP 200 metadata response, all null if invalid."""
    return decoded.where(f"status = 200 AND {IS_ENRICH}").selectExpr(
        "seq", "request_key AS full_name", "valid", *ENRICHMENT_VALUES
    )


def answers(decoded: DataFrame) -> DataFrame:
    """Return definitive metadata responses with their sync timestamp and values (null on a 404)."""
    return decoded.where(
        f"status IN (200, 404) AND {IS_ENRICH} AND answered"
    ).selectExpr(
        "seq",
        "request_key AS full_name",
        "status",
        "fetched_at AS eco_synced_at",
        *ENRICHMENT_VALUES,
    )


def get_latest_responses(decoded: DataFrame) -> DataFrame:
    """Return the latest definitive metadata response for each repository name."""
    return get_latest_records(answers(decoded), ["full_name"], ["seq"])
