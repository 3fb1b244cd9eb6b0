"""SimHash near-duplicate detection, using a similarity join on a segment-popcount embedding.

Each of a fingerprint's 32 two-bit segments is reduced to its popcount. The Manhattan distance
between the resulting points never exceeds the fingerprints' Hamming distance. The axes are assigned
to groups round-robin; two points within distance d differ in at most d groups, so they share a cell
in one of the grids that ignore d groups. Within a cell, a range join on the coordinate sum and a
Manhattan distance filter leave a few candidate pairs for the exact Hamming distance check.

Null texts and texts with no words have fingerprint zero and match normally. Texts are not
truncated. Fingerprints are deduplicated before the join, which reduces edges to a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcensus.llm.batches import (
    HASH_SEED,
    flatten_strings,
    concat_ranges,
    slice_batches,
    split_words,
    rebatch_by_key,
)
from starcensus.llm.documents import (
    DOC_KEY_COLUMNS,
    pack_documents,
    content_hash,
    doc_key_exprs,
    join_by_document,
    run_stages,
    select_texts,
)
from starcensus.operators.components import connected_components
from starcensus.operators.joins import join_lookup
from starcensus.sources.scratch import materialize

MAX_DISTANCE = 15

# Larger cells are split into blocks of about this many points, and a task compares two blocks.
BLOCK_POINTS = 1024

# Maximum number of times a fingerprint is replicated per shuffle. More grids require more passes.
GRIDS_PER_PASS = 16

_AXES = 32
_SLAB_BYTES = 2**19
_MAX_PENDING_LINKS = 2**20

# Probability that two random segments have equal popcounts, and the cost of a row in comparisons.
_AGREEMENT = 3 / 8
_COMPARISONS_PER_ROW = 100


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long) and its group's ``component_id``.

    Groups are connected components of fingerprints that differ in at most ``max_distance`` bits.
    A group's id is its minimum ``doc_id``, with nulls last. Duplicate rows each get an output row.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one full row per near-duplicate group, chosen by lowest id, then lowest text hash."""
    canonical_keys = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .where("doc = first.doc AND variant = first.variant")
        .select(*DOC_KEY_COLUMNS)
        .distinct()
    )
    dedup_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(content_hash("row"))
    return (
        join_by_document(pack_documents(docs), canonical_keys, "left_semi")
        .withColumn("nth", F.row_number().over(dedup_window))
        .where("nth = 1")
        .select("row.*")
    )


def link_fingerprints(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all near ``fingerprint`` pairs.

    Ten billion fingerprints need 210 grids. These are joined in batches and each pass materialises
    its edges, so only one pass's shuffle data is on disk and a lost executor costs only that pass.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    mask_batches = batched(
        grid_masks(distinct_fingerprints.count(), max_distance), GRIDS_PER_PASS
    )
    edge_dfs = [
        materialize(_links_in_grids(distinct_fingerprints, masks, max_distance))
        for masks in mask_batches
    ]
    return (
        reduce(DataFrame.union, edge_dfs).distinct()
        if len(edge_dfs) > 1
        else edge_dfs[0]
    )


def _links_in_grids(
    distinct_fingerprints: DataFrame, masks: tuple[int, ...], max_distance: int
) -> DataFrame:
    grids = F.lit(np.array(masks, np.uint64).view(np.int64))
    cell_assignments = (
        distinct_fingerprints.select("fingerprint", F.explode(grids).alias("grid"))
        .withColumn(
            "cell", F.xxhash64("grid", _encode_unary_point().bitwiseAND(F.col("grid")))
        )
        .drop("grid")
    )
    skewed_cells = materialize(
        cell_assignments.groupBy("cell")
        .agg(F.ceil(F.count("*") / BLOCK_POINTS).alias("blocks"))
        .where("blocks > 1")
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    other_block = F.col("other")
    tile = F.xxhash64(
        "cell", F.least(block, other_block), F.greatest(block, other_block)
    )
    return (
        join_lookup(
            cell_assignments, skewed_cells, ["cell"], "left", spread_by="fingerprint"
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select(tile.alias("tile"), "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile", F.bit_count("fingerprint"))
        .withColumn("point", _encode_unary_point())
        .mapInArrow(partial(_link_tiles, radius=max_distance), "a long, b long")
        .distinct()
    )


def grid_masks(n_points: int, radius: int) -> list[int]:
    """Return a bitmask of axes for each grid. Larger inputs justify more grids with finer cells.

    Each grid has at least two groups, as a single group's few hundred cells would soon be too large.
    """

    def estimate_cost(group_count: int) -> float:
        points_per_cell = n_points * _AGREEMENT ** (
            _AXES * (group_count - radius) / group_count
        )
        return math.comb(group_count, radius) * (
            _COMPARISONS_PER_ROW + points_per_cell / 2
        )

    n_groups = min(range(radius + 2, _AXES + 1), key=estimate_cost)
    group_masks = [
        sum(0b11 << 2 * axis for axis in range(n, _AXES, n_groups))
        for n in range(n_groups)
    ]
    return [sum(subset) for subset in combinations(group_masks, n_groups - radius)]


def _encode_unary_point() -> Column:
    """Encode segment popcounts in unary, so that Hamming distance equals Manhattan distance."""
    low = F.col("fingerprint").bitwiseAND(0x5555555555555555)
    high = F.shiftrightunsigned("fingerprint", 1).bitwiseAND(0x5555555555555555)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's document key, fingerprint and its group's canonical document, ``first``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def build_groups() -> DataFrame:
        texts = select_texts(docs).select(*doc_key_exprs(), "doc_id", "text")
        schema = "doc long, variant long, doc_id long, fingerprint long"
        fingerprints = materialize(
            texts.mapInArrow(
                partial(_compute_fingerprints, width=shingle_words), schema
            )
        )
        distinct_fingerprints = materialize(
            fingerprints.groupBy("fingerprint").agg(
                F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
            )
        )
        components = connected_components(
            link_fingerprints(distinct_fingerprints, max_distance)
        )
        members = materialize(
            distinct_fingerprints.join(
                components.toDF("fingerprint", "component"), "fingerprint", "left"
            ).withColumn("component", F.coalesce("component", "fingerprint"))
        )
        canonical_docs = members.groupBy("component").agg(F.min("first").alias("first"))
        canonical_lookup = join_lookup(
            members.drop("first"),
            canonical_docs,
            ["component"],
            spread_by="fingerprint",
        )
        return join_lookup(
            fingerprints,
            canonical_lookup.drop("component"),
            ["fingerprint"],
            spread_by="doc",
        )

    return run_stages(docs.sparkSession, build_groups)


def _compute_fingerprints(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its SimHash fingerprint, the bitwise majority of its shingle hashes."""
    byte_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    for batch in slice_batches(batches, _SLAB_BYTES):
        hashes, counts = _shingle_hashes(batch["text"], width)
        bin_offsets = np.repeat(256 * np.arange(len(batch)), counts)
        byte_lanes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
        histograms = (
            np.bincount(bin_offsets + lane, minlength=256 * len(batch))
            for lane in byte_lanes
        )
        bit_counts = np.hstack(
            [hist.reshape(-1, 256).astype(float) @ byte_bits for hist in histograms]
        )
        fingerprints = np.packbits(
            2 * bit_counts > counts[:, None], axis=1, bitorder="little"
        ).view("<i8")
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints.ravel())
        )


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-text counts. Texts of 1 to ``width`` words have one shingle."""
    words, doc_offsets = split_words(pc.ascii_lower(texts))
    empty = pa.scalar("", words.type)
    space = pa.scalar(" ", words.type)
    word_bytes, offsets = flatten_strings(
        pc.binary_join_element_wise(words, empty, space)
    )
    n_words = np.diff(doc_offsets)
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    starts = concat_ranges(doc_offsets[:-1], counts)
    stops = starts + np.repeat(np.minimum(n_words, width), counts)
    data = word_bytes.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(memoryview(offsets[starts]), memoryview(offsets[stops] - 1))
    hashes = (digest(data[start:stop], HASH_SEED) for start, stop in spans)
    return np.fromiter(hashes, np.uint64, len(starts)), counts


def _link_tiles(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Scan all tiles of a batch at once and link each vertex to the minimum of its component."""
    for batch in rebatch_by_key(batches, "tile"):
        tiles = batch["tile"].to_numpy()
        signed_fingerprints = batch["fingerprint"].to_numpy()
        fingerprints = signed_fingerprints.view(np.uint64)
        points = batch["point"].to_numpy().view(np.uint64)
        popcounts = np.bitwise_count(points).astype(np.int16)
        vertices, vertex_idx = np.unique(signed_fingerprints, return_inverse=True)
        roots = np.arange(len(vertices))
        pending_edges = []
        n_pending = 0
        left = np.arange(len(batch))
        for gap in range(1, len(batch)):
            left = left[left + gap < len(batch)]
            right = left + gap
            left = left[
                (tiles[left] == tiles[right])
                & (popcounts[right] - popcounts[left] <= radius)
            ]
            if not len(left):
                break
            matches = left[
                np.bitwise_count(points[left] ^ points[left + gap]) <= radius
            ]
            matches = matches[
                np.bitwise_count(fingerprints[matches] ^ fingerprints[matches + gap])
                <= radius
            ]
            pending_edges.append(
                np.stack([vertex_idx[matches], vertex_idx[matches + gap]])
            )
            n_pending += len(matches)
            if n_pending > _MAX_PENDING_LINKS:
                roots = _union_roots(roots, pending_edges)
                pending_edges = []
                n_pending = 0
        roots = _union_roots(roots, pending_edges)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"a": vertices[non_roots], "b": vertices[roots[non_roots]]}
        )


def _union_roots(roots: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Vectorised union-find: attach each edge's larger root to the smaller, then compress paths."""
    endpoints = np.hstack(edges) if edges else np.zeros((2, 0), np.int64)
    while endpoints.size:
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots
