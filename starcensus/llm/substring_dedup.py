"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes, and is a repeat if it also occurs earlier. A
suffix array only finds repeats within one shard, so identical windows must be co-located:

1. A window's *anchor* is its minimizer, the minimum hash of its short substrings, so identical
   windows have the same anchor. Adjacent windows usually share an anchor, so only runs of windows
   are shuffled, without their text.
2. Windows whose anchor occurs only once in the corpus are filtered out. This prunes most text.
3. The remaining runs are extracted as *segments* and assigned to shards. Rare anchors are keyed by
   a text block in which they occur, which keeps a duplicated passage contiguous. Other anchors are
   their own shard key. Identical segments are deduplicated, keeping the first occurrence.
4. Segments with a skewed anchor, one too frequent for a single shard, are reprocessed with
   whole-window hashes as anchors. This resolves any skew: a shard then receives only parts of one
   short segment.

Hashes are used only for partitioning. Equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcensus.llm.batches import (
    unflatten_strings,
    flatten_strings,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    slice_batches,
    rebatch_by_key,
)
from starcensus.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    join_by_document,
    run_stages,
    select_texts,
)
from starcensus.llm.suffix_array import permuted_lcp, suffix_array
from starcensus.operators.joins import join_lookup
from starcensus.sources.scratch import materialize

# An anchor is rare with at most RARE_RUNS runs, and skewed ("crowded") with more than CROWDED_RUNS.
RARE_RUNS = 32
CROWDED_RUNS = 4096

_MAX_RUN = 256
_BLOCK_BYTES = 4096
_SHARD_BYTES = 2**17
_SLAB_BYTES = 2**17

# A piece is a whole document or a segment of one, starting ``offset`` bytes into the document.
_PIECE_KEY = [*DOC_KEY_COLUMNS, "offset"]
_WINDOWS_SCHEMA = "doc long, variant long, start int, stop int"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start: int, stop: int>>, kept binary"
)


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurs earlier.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same document. Substrings may
    overlap, never span documents, and are matched against the original input.

    Each output row has ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as ``(start, stop)``
    byte offsets, the ``kept`` bytes, and those bytes decoded as ``text``, with U+FFFD replacing
    partially removed characters.

    Null text is treated as empty. Rows with the same id and text count as one document and get the
    same result. Other rows that share an id are ordered by text hash, and null ids sort last. Texts
    are never truncated, other columns are ignored, and empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    keyed_docs = select_texts(docs).select(
        *doc_key_exprs(), "doc_id", F.col("text").cast("binary")
    )
    pieces = keyed_docs.select(*DOC_KEY_COLUMNS, F.lit(0).alias("offset"), "text")
    repeats = run_stages(
        docs.sparkSession,
        lambda: _find_repeated_windows(pieces, min_bytes, -(-min_bytes // 3)),
    )
    runs_by_doc = repeats.groupBy(*DOC_KEY_COLUMNS).agg(
        _collect_sorted_set("start", "stop").alias("runs")
    )
    return (
        join_by_document(keyed_docs, runs_by_doc, "left")
        .select("doc_id", "text", F.coalesce("runs", F.array()).alias("runs"))
        .mapInArrow(partial(_remove_repeated_spans, width=min_bytes), _RESULT_SCHEMA)
        .withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
    )


def _find_repeated_windows(
    pieces: DataFrame, width: int, anchor_bytes: int
) -> DataFrame:
    """Return the start offsets of repeated windows as half-open ranges ``[start, stop)``."""
    routes = run_stages(
        pieces.sparkSession, lambda: _route_candidate_runs(pieces, width, anchor_bytes)
    )
    segments = materialize(
        pieces.join(routes.hint("shuffle_hash"), _PIECE_KEY).mapInArrow(
            partial(_extract_run_bytes, width=width),
            f"{_WINDOWS_SCHEMA}, shard long, crowded boolean, text binary",
        )
    )
    segment_key = [*DOC_KEY_COLUMNS, "start", "stop"]
    unique_segments = materialize(
        segments.groupBy("text")
        .agg(F.min(F.struct(*segment_key, "shard", "crowded")).alias("first"))
        .select("first.*", "text")
    )
    duplicates = segments.select(*segment_key).join(
        unique_segments.select(*segment_key), segment_key, "left_anti"
    )
    shard_repeats = (
        unique_segments.where("NOT crowded")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(partial(_search_shards, width=width), _WINDOWS_SCHEMA)
    )
    skewed = unique_segments.where("crowded").select(
        *DOC_KEY_COLUMNS, F.col("start").alias("offset"), "text"
    )
    repeats = duplicates.union(shard_repeats)
    return (
        repeats
        if skewed.isEmpty()
        else repeats.union(_find_repeated_windows(skewed, width, width))
    )


def _route_candidate_runs(
    pieces: DataFrame, width: int, anchor_bytes: int
) -> DataFrame:
    """Return each piece's ``runs`` of possibly repeated windows, each assigned to a ``shard``."""
    find_anchors = partial(_find_anchors, width=width, anchor_bytes=anchor_bytes)
    schema = "doc long, variant long, offset int, start int, stop int, anchor long, echo boolean"
    runs = materialize(pieces.mapInArrow(find_anchors, schema))
    block_hash = F.xxhash64(*_PIECE_KEY, F.expr(f"start div {_BLOCK_BYTES}"))
    is_whole_window = anchor_bytes == width
    anchor_shards = materialize(
        runs.groupBy("anchor")
        .agg(
            F.sum(F.expr("IF(echo, 2, 1)")).alias("seen"),
            F.min(block_hash).alias("block"),
        )
        .where("seen > 1")
        .selectExpr(
            "anchor",
            f"IF(seen <= {RARE_RUNS} OR {is_whole_window}, block, anchor) AS shard",
            f"seen > {CROWDED_RUNS} AND NOT {is_whole_window} AS crowded",
        )
    )
    return (
        join_lookup(
            runs,
            anchor_shards.hint("shuffle_hash"),
            ["anchor"],
            spread_by="doc, offset, start",
        )
        .groupBy(*_PIECE_KEY)
        .agg(_collect_sorted_set("start", "stop", "shard", "crowded").alias("runs"))
    )


def _collect_sorted_set(*fields: str) -> Column:
    return F.sort_array(F.collect_set(F.struct(*fields)))


def _find_anchors(
    batches: Iterable[pa.RecordBatch], width: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows that share an anchor.

    ``echo`` flags a run in which the anchor enters the window again, so it may contain repeats.
    """
    hashes_per_window = width - anchor_bytes + 1
    for batch in slice_batches(batches, _SLAB_BYTES):
        data, offsets = flatten_strings(batch["text"])
        if len(data) < width:
            continue
        hashes = _substring_hashes(data, anchor_bytes)
        anchors = _sliding_minimum(hashes, hashes_per_window)
        is_run_start = run_start_mask(anchors)
        is_run_start[offsets[offsets < len(anchors)]] = True
        starts = np.flatnonzero(is_run_start)
        rows = np.searchsorted(offsets, starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(anchors)), offsets[rows + 1] - width + 1
        )

        # Split runs longer than _MAX_RUN. Drop those starting too late in a piece to fit a window.
        n_parts = np.maximum(-((starts - stops) // _MAX_RUN), 0)
        run_idx = parent_indices(lengths_to_offsets(n_parts))
        rows, starts = rows[run_idx], starts[run_idx] + _MAX_RUN * concat_ranges(
            np.zeros_like(n_parts), n_parts
        )
        stops = np.minimum(stops[run_idx], starts + _MAX_RUN)
        anchor_hits = np.flatnonzero(hashes[hashes_per_window - 1 :] == anchors)
        columns = {
            "start": (starts - offsets[rows]).astype(np.int32),
            "stop": (stops - offsets[rows]).astype(np.int32),
            "anchor": anchors[starts].view(np.int64),
            "echo": np.searchsorted(anchor_hits, stops)
            > np.searchsorted(anchor_hits, starts, "right"),
        }
        yield pa.record_batch(
            {**{name: batch[name].take(rows) for name in _PIECE_KEY}, **columns}
        )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by combining the hashes of two shorter ones."""
    hashes = mix64(np.arange(1, 257, dtype=np.uint64))[data]
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        combined = hashes[:-step] * (mix64(np.array([covered], np.uint64)) | 1)
        combined ^= hashes[step:] >> 1
        hashes, covered = combined, covered + step
    return hashes * np.uint64(0x9E3779B97F4A7C15)


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _flatten_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten the ``runs`` column into parent row indices and one array per struct field."""
    entries = batch["runs"].flatten()
    rows = parent_indices(batch["runs"].offsets.to_numpy())
    names = (field.name for field in entries.type)
    return rows, {
        name: entries.field(name).to_numpy(zero_copy_only=False) for name in names
    }


def _bounds(is_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each group, given a mask of group starts."""
    return np.flatnonzero(is_first), np.flatnonzero(np.roll(is_first, -1))


def _extract_run_bytes(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs assigned to the same shard and extract their bytes.

    The parts of a split run are not merged back, so they deduplicate regardless of the run length.
    """
    for batch in slice_batches(batches, 4 * _SLAB_BYTES):
        data, offsets = flatten_strings(batch["text"])
        rows, runs = _flatten_runs(batch)
        is_max_length = runs["stop"] - runs["start"] == _MAX_RUN
        is_boundary = (runs["start"] != np.roll(runs["stop"], 1)) | np.roll(
            is_max_length, 1
        )
        first, last = _bounds(
            is_boundary | run_start_mask(rows) | run_start_mask(runs["shard"])
        )
        rows, starts, stops = rows[first], runs["start"][first], runs["stop"][last]
        lengths = stops - starts + width - 1
        shift = batch["offset"].to_numpy()[rows]
        segments = unflatten_strings(
            data[concat_ranges(offsets[rows] + starts, lengths)],
            lengths_to_offsets(lengths),
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in DOC_KEY_COLUMNS},
                "start": shift + starts,
                "stop": shift + stops,
                "shard": runs["shard"][first],
                "crowded": runs["crowded"][first],
                "text": segments.cast(batch["text"].type),
            }
        )


def _search_shards(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Find repeats per shard. Small shards can share a suffix array: they have no common window."""
    for batch in rebatch_by_key(batches, "shard"):
        shard_starts = np.flatnonzero(run_start_mask(batch["shard"].to_numpy()))
        group_ids = flatten_strings(batch["text"])[1][shard_starts] // _SHARD_BYTES
        boundaries = [*shard_starts[run_start_mask(group_ids)], len(batch)]
        for start, stop in zip(boundaries, boundaries[1:]):
            sort_keys = [(name, "ascending") for name in (*DOC_KEY_COLUMNS, "start")]
            yield _find_repeats_in_segments(
                batch.slice(start, stop - start).sort_by(sort_keys), width
            )


def _find_repeats_in_segments(segments: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Group identical windows with a suffix array and return all but the first of each group."""
    data, offsets = flatten_strings(segments["text"])
    text = np.append(np.insert(data.astype(np.int16) + 2, offsets[1:], 1), np.int16(0))
    segment_starts = offsets[:-1] + np.arange(len(segments))
    order = suffix_array(text)
    group_starts = np.flatnonzero(permuted_lcp(text, order)[order] < width)
    first_occurrence = np.repeat(
        np.minimum.reduceat(order, group_starts),
        np.diff(group_starts, append=len(order)),
    )

    is_window = np.zeros(len(text), bool)
    is_window[concat_ranges(segment_starts, np.diff(offsets) - width + 1)] = True
    is_repeat = np.zeros(len(text), bool)
    is_repeat[order] = order != first_occurrence
    starts, stops = (
        np.flatnonzero(np.diff(is_repeat & is_window, prepend=False)).reshape(-1, 2).T
    )
    rows = np.searchsorted(segment_starts, starts, "right") - 1
    shift = (segments["start"].to_numpy() - segment_starts)[rows]
    return pa.record_batch(
        {
            **{name: segments[name].take(rows) for name in DOC_KEY_COLUMNS},
            "start": (starts + shift).astype(np.int32),
            "stop": (stops + shift).astype(np.int32),
        }
    )


def _remove_repeated_spans(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Expand window runs to byte spans, merge overlapping or adjacent spans, and remove them."""
    for batch in slice_batches(batches, 8 * _SLAB_BYTES):
        data, offsets = flatten_strings(batch["text"])
        rows, runs = _flatten_runs(batch)
        starts = runs["start"]
        stops = runs["stop"] + (width - 1)
        first, last = _bounds(run_start_mask(rows) | (starts > np.roll(stops, 1)))
        rows = rows[first]
        starts = starts[first]
        stops = stops[last]
        span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        deduplicated = unflatten_strings(
            np.delete(data, concat_ranges(offsets[rows] + starts, stops - starts)),
            offsets - lengths_to_offsets(stops - starts)[span_offsets],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": deduplicated.cast(batch["text"].type),
            }
        )
