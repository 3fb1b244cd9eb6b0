"""Search by text, language and topics, with a single filter or a batch of filters.

A row matches if it has the language, has every topic, and contains the text in its name, its
description or a single topic. Language and topics must match exactly. The text is matched as one
literal, case-insensitive phrase. Empty filter fields are ignored.

All functions take the output of ``summaries.select_ranking_columns``, or an index exported from it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from starcensus.functions.text import or_empty, normalize_search_text
from starcensus.operators.joins import fits_broadcast, join_lookup
from starcensus.operators.ranking import star_order, top_per_group
from starcensus.operators.summaries import chart_aggregates
from starcensus.schemas import SEARCH_INDEX
from starcensus.sizing import scan_tasks, repartition_small_input

RESULT_PAGE_SIZE = 40

# Each task returns its own top rows. If their total would exceed this, partitions are coalesced.
MAX_CANDIDATE_ROWS = 400_000

# With up to this many text-only filters, each row is scanned for every phrase. With more, the
# row's n-grams of up to NGRAM_LENGTH characters are joined to the phrase prefixes.
MAX_SCANNED_PHRASES = 256
NGRAM_LENGTH = 3

# Phrases are lowercased, so an uppercase separator prevents a match from spanning two fields.
_FIELD_SEPARATOR = "A"


def matches(text: str = "", language: str = "", topics: Sequence[str] = ()) -> Column:
    """Build the predicate for one filter. The language check supports Parquet pushdown."""
    condition = F.col("language") == language if language else F.lit(True)
    for topic in topics:
        condition &= F.array_contains("topics", topic)
    if text:
        condition &= _searchable_text().contains(normalize_search_text(F.lit(text)))
    return condition


def search(
    index: DataFrame,
    text: str = "",
    language: str = "",
    topics: Sequence[str] = (),
    limit: int = RESULT_PAGE_SIZE,
) -> DataFrame:
    """Return the most-starred matches for one filter, with the exact match count as ``total``.

    Both come from one scan, which counts matches with an ``Observation``. That scan is the job's
    final stage, where Spark counts a task only once even if it is rerun after an executor loss.
    """
    observation = Observation()
    page = collect_top_rows(
        index.where(matches(text, language, topics)), limit, observation
    )
    total = observation.get["total"] if page else 0
    return to_ranked_df(index.sparkSession, page).withColumn(
        "total", F.lit(total).cast("bigint")
    )


def collect_top_rows(
    matched: DataFrame, limit: int, observation: Observation | None = None
) -> list[Row]:
    """Collect the top ``limit`` index rows by stars, breaking ties on the remaining columns."""
    if limit * scan_tasks(matched) > MAX_CANDIDATE_ROWS:
        cores = matched.sparkSession.sparkContext.defaultParallelism
        matched = matched.coalesce(max(MAX_CANDIDATE_ROWS // limit, cores))
    matched = matched.select(*SEARCH_INDEX.columns)
    if observation is not None:
        matched = matched.observe(observation, F.count("*").alias("total"))
    order = [
        F.desc("stars"),
        *(name for name in SEARCH_INDEX.columns if name != "stars"),
    ]
    return matched.orderBy(*order).limit(limit).collect()


def to_ranked_df(spark: SparkSession, page: Sequence[Row]) -> DataFrame:
    """Convert the output of ``collect_top_rows`` to a DataFrame with a ``rank`` column.

    The rows are embedded as a literal, so no Python worker is needed.
    """
    rows_json = json.dumps(
        [{"rank": rank, **row.asDict()} for rank, row in enumerate(page, start=1)]
    )
    schema = ArrayType(StructType.fromDDL(f"rank int, {SEARCH_INDEX.ddl}"))
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), schema))
    )


class SavedFilters:
    """A table of saved searches, evaluated together in one pass over the rows.

    Searches with identical filters share a ``filter_id`` and are matched only once.
    """

    def __init__(self, searches: DataFrame) -> None:
        required_topics = (
            "sort_array(array_distinct(array_compact(coalesce(topics, array()))))"
        )
        normalized = searches.select(
            "search_id",
            normalize_search_text("q").alias("phrase"),
            or_empty("lang").alias("lang"),
            F.expr(required_topics).alias("required"),
        )
        filter_cols = ["phrase", "lang", "required"]
        self._filters = normalized.groupBy(*filter_cols).agg(
            F.min("search_id").alias("filter_id")
        )
        self._ids = normalized.join(self._filters, filter_cols).select(
            "search_id", "filter_id"
        )

    def match(self, rows: DataFrame, fold_topics: bool = True) -> DataFrame:
        """Return the rows that match each filter, with its ``filter_id``.

        To avoid a cross join, each filter gets one blocking key (``anchor``) that all its matches
        must have: a topic, else its language, else its phrase. Rows are exploded by their blocking
        keys, and the full filter is evaluated only on the pairs that share a key.
        """
        phrase_key, row_phrase_keys = _phrase_anchors(self._filters)
        filter_key = (
            F.when(F.expr("size(required) > 0"), F.expr("'topic:' || required[0]"))
            .when(F.expr("lang != ''"), F.expr("'language:' || lang"))
            .otherwise(F.concat(F.lit("text:"), phrase_key))
        )
        row_keys = F.concat(
            F.expr("transform(array_distinct(topics), topic -> 'topic:' || topic)"),
            F.expr("array('language:' || language, 'text:')"),
            F.transform(
                row_phrase_keys, lambda phrase: F.concat(F.lit("text:"), phrase)
            ),
        )
        with_text = repartition_small_input(rows).withColumn(
            "text", _searchable_text(fold_topics)
        )
        keyed_rows = with_text.withColumn("anchor", F.explode(row_keys))
        keyed_filters = self._filters.withColumn("anchor", filter_key)
        if fits_broadcast(keyed_filters):
            candidates = keyed_rows.join(F.broadcast(keyed_filters), "anchor")
        else:
            candidates = join_lookup(keyed_rows, keyed_filters, ["anchor"])
        return candidates.where(
            """lang IN ('', language) AND contains(text, phrase)
                AND (size(required) < 2 OR size(array_except(required, topics)) = 0)"""
        ).select("filter_id", *rows.columns)

    def per_search(self, results: DataFrame, how: str = "inner") -> DataFrame:
        """Expand results keyed by ``filter_id`` to every ``search_id`` that uses the filter."""
        return self._ids.join(results, "filter_id", how).drop("filter_id")


def compute_search_totals(rows: DataFrame, searches: DataFrame) -> DataFrame:
    """Compute the match count and total stars for every saved search."""
    filters = SavedFilters(searches)
    totals = filters.match(rows).groupBy("filter_id").agg(*chart_aggregates())
    return filters.per_search(totals, "left").selectExpr(
        "search_id", "coalesce(repos, 0) AS total", "coalesce(stars, 0) AS stars"
    )


def get_search_results(
    rows: DataFrame, searches: DataFrame, n: int = RESULT_PAGE_SIZE
) -> DataFrame:
    """Return the ``n`` most-starred matches for every saved search."""
    filters = SavedFilters(searches)
    return filters.per_search(_get_top_matches(filters.match(rows), n))


def compute_scan_depths(
    index: DataFrame, searches: DataFrame, n: int = RESULT_PAGE_SIZE
) -> DataFrame:
    """Compute how many index rows each saved search must read to fill a page of ``n`` results.

    ``index`` has a 1-based ``position`` in descending star order. ``page_stars`` holds the stars of
    the first matches, and ``stop_row`` is the position of the last one. ``rows_needed`` also counts
    later rows tied with it on stars, which a reader relying only on the star order cannot skip.
    A search with fewer than ``n`` matches reads all ``index_rows``.
    """
    filters = SavedFilters(searches)
    index_rows = F.lit(index.count()).cast("bigint")
    matched = filters.match(index).select("filter_id", "position", "stars")
    pages = (
        top_per_group(matched, ["filter_id"], ["position"], n)
        .groupBy("filter_id")
        .agg(F.expr("sort_array(collect_list(struct(position, stars))) AS page"))
        .withColumn("last", F.get("page", n - 1))
        .selectExpr(
            "filter_id", "page.stars AS page_stars", "last.position", "last.stars"
        )
    )
    last_positions = index.groupBy("stars").agg(F.max("position").alias("last_tie"))
    return filters.per_search(
        pages.join(last_positions, "stars", "left"), "left"
    ).select(
        "search_id",
        index_rows.alias("index_rows"),
        F.coalesce("page_stars", F.array()).alias("page_stars"),
        F.coalesce("position", index_rows).alias("stop_row"),
        F.coalesce("last_tie", index_rows).alias("rows_needed"),
    )


def get_fallback_results(
    top: DataFrame, searches: DataFrame, n: int = RESULT_PAGE_SIZE
) -> DataFrame:
    """Return the site's results without an index: matches in ``summaries.rank_top_repos`` only.

    In this mode the site matches the phrase against topics as stored, without lowercasing them.
    """
    filters = SavedFilters(searches)
    matched = filters.match(top, fold_topics=False)
    with_total = matched.withColumn(
        "total", F.count("*").over(Window.partitionBy("filter_id"))
    )
    return filters.per_search(_get_top_matches(with_total, n, "total"))


def _get_top_matches(matched: DataFrame, n: int, *extra_cols: str) -> DataFrame:
    output_cols = ["repo_id", "full_name", "stars", *extra_cols]
    ranked = top_per_group(
        matched.select("filter_id", *output_cols), ["filter_id"], star_order(), n
    )
    return ranked.select("filter_id", "rank", *output_cols)


def _searchable_text(fold_topics: bool = True) -> Column:
    topics = (
        F.transform("topics", lambda topic: F.lower(topic)) if fold_topics else "topics"
    )
    return F.concat_ws(
        _FIELD_SEPARATOR, F.lower("full_name"), F.lower("description"), topics
    )


def _phrase_anchors(filters: DataFrame) -> tuple[Column, Column]:
    """Return a text-only filter's blocking key and the non-empty keys found in a row's ``text``."""
    text_only = filters.where(
        "size(required) = 0 AND lang = '' AND phrase != ''"
    ).select("phrase")
    sample = text_only.distinct().take(MAX_SCANNED_PHRASES + 1)
    if len(sample) <= MAX_SCANNED_PHRASES:
        phrases = F.lit([row.phrase for row in sample]).cast("array<string>")
        return F.col("phrase"), F.filter(
            phrases, lambda phrase: F.col("text").contains(phrase)
        )
    ngrams = [
        F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{length}}}))."))
        for length in range(1, NGRAM_LENGTH + 1)
    ]
    return F.substring("phrase", 1, NGRAM_LENGTH), F.array_distinct(F.concat(*ngrams))
