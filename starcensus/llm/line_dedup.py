"""Line deduplication using a partition-based edit-distance join, in DataFrame operations only.

If a line is split into ``max_edits + 1`` segments, any line within that many edits contains one of
them unchanged at a nearby offset. See Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011.

One earlier match is enough to remove a line, so a semi-join is used and no pairs are materialized.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcensus.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    bind_once,
    pack_documents,
    doc_key_exprs,
    index_range,
    join_by_document,
    run_stages,
    select_texts,
    unpack_struct,
)
from starcensus.llm.edit_distance import (
    bigram_parity,
    common_prefix_length,
    within_edit_distance,
)
from starcensus.operators.joins import join_lookup
from starcensus.sources.scratch import materialize

_LINE_ID_COLUMNS = [*DOC_KEY_COLUMNS, "position"]
_LINE_ID_SQL = ", ".join(_LINE_ID_COLUMNS)

# Shorter lines, such as "He is in." and "It is in.", can be within two edits of each other by
# chance, so they get a lower edit-distance threshold.
MIN_CHARS = 16

# Segment widths are rounded down to a multiple of this, so that most lines probe only one index.
_WIDTH_STEP = 4

# Approximate block size for comparing lines that share a segment.
BLOCK_LINES = 1024

# Above this bucket size, a signature prefilter saves enough comparisons to be worth computing.
_SIGNED_FROM = 8


def dedup_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove every line that is within ``max_edits`` edits of an earlier line in the corpus.

    Lines are delimited by ``\\n`` and ordered by ``doc_id``, then by position in the document.
    Matching uses the input, so removed lines still count as earlier lines. If the longer of two
    lines has fewer than ``min_chars`` code points, the threshold is reduced by the shortfall
    divided by ``max_edits + 1``, rounded up. Lines of up to ``max_edits`` code points match only
    exact duplicates. Lines without words are always kept. Lines are never truncated for
    comparison, and empty input produces empty output.

    Returns all rows and columns, with the updated ``text`` and the long columns ``n_lines`` and
    ``n_removed_lines``, which overwrite existing columns of those names. Null text stays null and,
    like empty text, has zero lines. Rows with the same id and text are treated as one document and
    get the same result. Other rows that share an id are ordered by text hash. Null ids sort last.
    """

    def zero_if_empty(line_count: Column) -> Column:
        return F.when(F.col("row.text") != "", line_count).otherwise(0).cast("long")

    row = (
        _rebuild_row_text()
        .withField("n_lines", zero_if_empty(F.col("before")))
        .withField("n_removed_lines", zero_if_empty(F.col("before") - F.size("lines")))
    )
    return unpack_struct(_with_retained_lines(docs, max_edits, min_chars), row)


def drop_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = MIN_CHARS,
    is_scrap: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Like ``dedup_lines``, but add no columns and drop rows that lose all their words.

    The optional ``is_scrap`` predicate receives the original and deduplicated text of each
    remaining row that lost a line. Rows that match it are also dropped.
    """
    rows = _with_retained_lines(docs, max_edits, min_chars)
    had_words = F.col("row.text").rlike(WORD_PATTERN).eqNullSafe(True)
    rows = rows.where(F.isnotnull("positions") | ~had_words)

    def should_drop(retained: Column) -> Column:
        is_rejected = is_scrap(F.col("row.text"), F.array_join(retained["lines"], "\n"))
        return F.when(
            F.size(retained["lines"]) < retained["before"], is_rejected
        ).otherwise(False)

    if is_scrap is not None:
        rows = rows.where(~bind_once(F.col("chosen"), should_drop))
    return unpack_struct(rows, _rebuild_row_text())


def _rebuild_row_text() -> Column:
    return F.col("row").withField("text", F.array_join("lines", "\n"))


def _with_retained_lines(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return each ``row`` with its retained ``lines`` and original line count (``before``)."""
    if min_chars <= max_edits:
        raise ValueError("min_chars must exceed max_edits")
    texts = select_texts(docs).select(*doc_key_exprs(), "text")
    kept_positions = run_stages(
        docs.sparkSession, lambda: _kept_positions(texts, max_edits, min_chars)
    )

    def retain_lines(lines: Column) -> Column:
        blank_positions = F.filter(
            index_range(F.size(lines)), lambda i: ~lines[i].rlike(WORD_PATTERN)
        )
        positions = F.sort_array(
            F.concat(blank_positions, F.coalesce("positions", F.array()))
        )
        retained_lines = F.transform(positions, lambda i: lines[i])
        return F.struct(retained_lines.alias("lines"), F.size(lines).alias("before"))

    retained = F.when(
        F.isnotnull("row.text"), bind_once(F.split("row.text", "\n"), retain_lines)
    )
    joined = join_by_document(pack_documents(docs), kept_positions, "left")
    return joined.withColumn("chosen", retained).select(
        "row", "positions", "chosen", "chosen.*"
    )


def _kept_positions(texts: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return, per document, the ``positions`` of lines with no earlier exact or near duplicate."""
    min_length = _min_indexed_length(max_edits, min_chars)
    first_occurrences = materialize(
        _find_first_occurrences(texts, max_edits, min_length)
    )
    members = materialize(_bucket_members(texts, first_occurrences, max_edits))
    entries = members.select(
        *_LINE_ID_COLUMNS, "line", "length", "signature", F.inline("buckets")
    )
    entries = _split_hot_buckets(entries, max_edits, min_length)
    return (
        first_occurrences.select(*_LINE_ID_COLUMNS)
        .join(
            _near_repeats(entries, max_edits, min_chars), _LINE_ID_COLUMNS, "left_anti"
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_list("position").alias("positions"))
    )


def _min_indexed_length(max_edits: int, min_chars: int) -> int:
    """Return the shortest length that allows an edit minus one, but at least the segment count."""
    num_segments = max_edits + 1
    return max(min_chars - max(max_edits - 1, 0) * num_segments - 1, num_segments)


def _find_first_occurrences(
    texts: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Find each distinct line's first occurrence and index ``keys``. Shuffles hashes, not text."""
    line, length = F.col("line"), F.col("length")
    lines = (
        texts.select(
            *DOC_KEY_COLUMNS,
            F.posexplode(F.split("text", "\n")).alias("position", "line"),
        )
        .where(line.rlike(WORD_PATTERN))
        .withColumn("length", F.length(line))
    )
    keys = F.when(
        length >= min_chars, _segment_keys(line, length, max_edits, min_chars)
    )
    return (
        lines.select(
            F.xxhash64(line).alias("high"),
            F.xxhash64(length, line).alias("low"),
            F.struct(*_LINE_ID_COLUMNS, keys.alias("keys")).alias("copy"),
        )
        .groupBy("high", "low")
        .agg(F.min("copy").alias("copy"))
        .select("copy.*")
    )


def _key(text: Column, start: Column, wide: Column, segment: int) -> Column:
    return F.xxhash64(wide, F.lit(segment), F.substring(text, start, wide))


def _key_and_rest(text: Column, start: Column, wide: Column, segment: int) -> Column:
    remainder = F.overlay(text, F.lit(""), start, wide)
    return F.struct(
        _key(text, start, wide, segment).alias("key"), remainder.alias("rest")
    )


def _segment_keys(
    line: Column,
    length: Column,
    max_edits: int,
    min_chars: int,
    step: int = _WIDTH_STEP,
    entry: Callable = _key,
) -> Column:
    """Build an entry for each of the line's segments, followed by one for each probe substring.

    There is one index per segment width and number. In any match, some segment i is unchanged, with
    at most i edits before it and ``max_edits - i`` after it. Each segment is therefore anchored to
    the nearer end of the line, and probes shift by at most the number of segments on that side.
    """
    segments = range(max_edits + 1)

    def segment_width(length_delta: int) -> Column:
        width = F.floor(
            F.greatest(length - length_delta, F.lit(min_chars)) / len(segments)
        )
        return F.when(width < step, width).otherwise(width - width % step).cast("int")

    def build_key(wide: Column, segment: int, shift: int) -> Column:
        from_end = length - wide * (len(segments) - segment)
        start = wide * segment if 2 * segment <= max_edits else from_end
        return entry(line, start + (shift + 1), wide, segment)

    def build_keys(wide: Column) -> Column:
        candidates = [
            (i, shift) for i in segments for shift in range(-max_edits, max_edits + 1)
        ]
        probes = [
            (i, shift) for i, shift in candidates if abs(shift) <= min(i, max_edits - i)
        ]
        return F.array(
            *(
                build_key(wide, *probe)
                for probe in sorted(probes, key=lambda p: abs(p[1]))
            )
        )

    narrower_keys = (
        F.when(
            segment_width(n) < segment_width(n - 1), build_keys(segment_width(n))
        ).otherwise(F.array())
        for n in segments[1:]
    )
    return F.array_distinct(F.concat(build_keys(segment_width(0)), *narrower_keys))


def _bucket_members(
    texts: DataFrame, first_occurrences: DataFrame, max_edits: int
) -> DataFrame:
    """Return lines that share an index bucket, with their text and shared ``buckets``."""
    entries = first_occurrences.select(
        *_LINE_ID_COLUMNS, F.posexplode("keys").alias("nth", "key")
    ).select(*_LINE_ID_COLUMNS, "key", (F.col("nth") <= max_edits).alias("indexed"))
    buckets = materialize(
        entries.groupBy("key")
        .agg(F.count("*").alias("size"), F.bool_or("indexed").alias("indexed"))
        .where("size > 1 AND indexed")
        .drop("indexed")
    )
    candidates = materialize(
        join_lookup(
            entries, buckets.hint("shuffle_hash"), ["key"], spread_by=_LINE_ID_SQL
        )
        .groupBy(*_LINE_ID_COLUMNS)
        .agg(F.collect_list(F.struct("key", "size", "indexed")).alias("buckets"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_list(F.struct("position", "buckets")).alias("wanted"))
    )

    def with_text(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda x: x.withField("line", lines[x["position"]])
        )

    needs_signature = F.array_max("buckets.size") > _SIGNED_FROM
    return (
        join_by_document(texts, candidates, "inner")
        .select(*DOC_KEY_COLUMNS, F.inline(bind_once(F.split("text", "\n"), with_text)))
        .distinct()
        .withColumn("signature", F.when(needs_signature, bigram_parity(F.col("line"))))
        .withColumn("length", F.length("line"))
    )


def _split_hot_buckets(entries: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Repeatedly split hot buckets while doing so more than halves their comparison count.

    Templated lines can share a segment without being near duplicates. Near duplicates still match
    once that segment is removed, so the remainders can be partitioned again. The new segments are
    as wide as possible, and probe-only buckets are dropped. Even variants just above the edit
    threshold then fall into buckets a third of the size, without increasing the number of entries.
    """
    columns = entries.columns
    finalized = []
    step = _WIDTH_STEP
    entries = entries.selectExpr("*", "line AS core", "key AS segment")
    while not (hot_entries := entries.where(F.col("size") > BLOCK_LINES)).isEmpty():
        refined = materialize(
            _refine_bucket_entries(hot_entries, max_edits, min_chars, step)
        )
        sizes = (
            refined.groupBy("key", "size", "finer")
            .agg(F.count("*").alias("count"), F.bool_or("indexed").alias("is_used"))
            .where("is_used")
        )
        keys_to_split = materialize(
            sizes.groupBy("key", "size")
            .agg(F.sum(F.pow("count", 2)).alias("comparisons"))
            .where("2 * comparisons < pow(size, 2)")
            .select("key")
        )
        if keys_to_split.isEmpty():
            break
        finalized.append(
            join_lookup(entries, keys_to_split, ["key"], "left_anti", _LINE_ID_SQL)
        )
        sub_buckets = (
            sizes.where("count > 1").join(keys_to_split, "key").select("finer", "count")
        )
        entries = materialize(
            join_lookup(
                refined.drop("key", "size"),
                sub_buckets,
                ["finer"],
                spread_by=_LINE_ID_SQL,
            ).withColumnsRenamed({"finer": "key", "count": "size"})
        )
        min_chars, step = max_edits + 1, 1
    return reduce(
        DataFrame.union, (df.select(*columns) for df in [*finalized, entries])
    )


def _refine_bucket_entries(
    crowded: DataFrame, max_edits: int, min_chars: int, step: int
) -> DataFrame:
    """Strip the bucket's shared segment, prefix and suffix from each ``core``, then re-key it."""
    core = F.col("core")
    remainder = F.col("rest")
    min_length = max_edits + 1
    splits = _segment_keys(
        core, F.length(core), max_edits, min_chars, step, _key_and_rest
    )
    matching_splits = F.filter(splits, lambda split: split["key"] == F.col("segment"))
    remainders = crowded.withColumn("rest", F.explode(matching_splits["rest"]))
    affix_lengths = (
        remainders.groupBy("key")
        .agg(
            common_prefix_length(F.min(remainder), F.max(remainder)).alias("head"),
            common_prefix_length(
                F.min(F.reverse(remainder)), F.max(F.reverse(remainder))
            ).alias("tail"),
            (F.min(F.length(remainder)) - min_length).alias("spare"),
        )
        .where("spare >= 0")
        .selectExpr(
            "key", "least(head, spare) AS head", "least(head + tail, spare) AS both"
        )
    )
    segments = bind_once(
        core, lambda c: _segment_keys(c, F.length(c), max_edits, min_length, step=1)
    )
    return (
        join_lookup(remainders, affix_lengths, ["key"], spread_by=_LINE_ID_SQL)
        .withColumn(
            "core",
            F.substring(
                remainder, F.col("head") + 1, F.length(remainder) - F.col("both")
            ),
        )
        .select("*", F.posexplode(segments).alias("nth", "finer_segment"))
        .withColumns(
            {"segment": F.col("finer_segment"), "indexed": F.col("nth") <= max_edits}
        )
        .select(*crowded.columns, F.xxhash64("key", "segment").alias("finer"))
    )


def _near_repeats(entries: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return the ids of lines that have an earlier near duplicate in any bucket.

    The first pass compares each line within its own block of each bucket. This resolves ordinary
    buckets and nearly all lines in a large near-duplicate cluster. Only unmatched lines are then
    compared against the other blocks, with one task per block.
    """
    entries = entries.withColumn("blocks", F.ceil(F.col("size") / BLOCK_LINES))
    entries = entries.withColumn(
        "block", F.pmod(F.xxhash64(*_LINE_ID_COLUMNS), "blocks")
    )
    shortfall = F.greatest(
        min_chars - F.greatest("ours.length", "theirs.length"), F.lit(0)
    )
    allowed_edits = max_edits - F.ceil(shortfall / (max_edits + 1))
    is_earlier_match = (
        F.expr(
            f"""(theirs.doc, theirs.variant, theirs.position) < (ours.doc, ours.variant, ours.position)
        AND (ours.indexed OR theirs.indexed)
        AND abs(ours.length - theirs.length) <= {max_edits}
        AND coalesce(bit_count(ours.signature ^ theirs.signature), 0) <= {4 * max_edits}"""
        )
        & within_edit_distance(
            F.col("ours.line"), F.col("theirs.line"), max_edits, allowed_edits
        )
    )

    def find_duplicates(probes: DataFrame) -> DataFrame:
        condition = (
            F.expr("ours.key = theirs.key AND ours.block = theirs.block")
            & is_earlier_match
        )
        matched = probes.alias("ours").join(
            entries.alias("theirs").hint("merge"), condition, "semi"
        )
        return matched.select(*_LINE_ID_COLUMNS)

    duplicates = materialize(find_duplicates(entries))
    other_blocks = F.array_remove(
        F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block")
    )
    unmatched = entries.where("blocks > 1").join(
        duplicates, _LINE_ID_COLUMNS, "left_anti"
    )
    return duplicates.union(
        find_duplicates(unmatched.withColumn("block", F.explode(other_blocks)))
    )
