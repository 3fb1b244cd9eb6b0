from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from starcensus.llm import simhash
from starcensus.llm.batches import rebatch_by_key
from starcensus.llm.queries import simhash_groups
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    tokenize,
)


def fingerprint(text: str | None) -> int:
    words = tokenize(text, lower=True)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(vertices, edges) -> dict:
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def test_report_matches_brute_force(spark, tmp_path):
    base_text = generate_text(0, 400)
    near_duplicates = [f"{base_text} {generate_text(n, n)}" for n in range(0, 60, 4)]
    texts = [
        *EDGE_CASE_TEXTS,
        "A b  C",
        "a b c",
        "a b c d e",
        base_text.upper(),
        generate_text(1, 20_000),
        *near_duplicates,
    ]
    make_documents(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    fingerprints = list(map(fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    components = find_connected_components(range(len(texts)), edges)
    expected = [
        (n, f"{bits:016x}", min(components[n])) for n, bits in enumerate(fingerprints)
    ]
    assert_same_rows(simhash_groups(spark, tmp_path).collect(), expected)


@pytest.mark.parametrize(
    ("radius", "block_points", "grids"),
    [(4, 16, 16), (4, 1024, 6), (7, 1024, 16), (0, 1024, 16)],
)
def test_connected_components_match_brute_force(
    cluster, monkeypatch, radius, block_points, grids
):
    monkeypatch.setattr(simhash, "BLOCK_POINTS", block_points)
    monkeypatch.setattr(simhash, "GRIDS_PER_PASS", grids)
    rng = random.Random(radius)
    fingerprints = {0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))}
    while len(fingerprints) < 700:
        flipped_bits = rng.sample(range(64), rng.randint(1, radius + 2))
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_df = table(
        cluster,
        [((v + 2**63) % 2**64 - 2**63,) for v in fingerprints],
        "fingerprint long",
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in simhash.link_fingerprints(signed_df, radius).collect()
    ]
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, near_pairs
    )


@pytest.mark.parametrize("points", [0, 10**5, 10**7, 10**11])
def test_any_four_axes_are_excluded_by_at_least_one_grid_mask(points):
    masks = simhash.grid_masks(points, 4)
    for axes in combinations(range(32), 4):
        changed_bits = sum(0b11 << 2 * axis for axis in axes)
        assert any(not mask & changed_bits for mask in masks)


def test_groups_are_never_split_between_batches():
    keys = [[1, 1], [], [1, 2], [3], [3], [4, 5, 5]]
    batches = [
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1, 1, 1], [2], [3, 3, 4], [5, 5]]


def test_keeps_one_row_per_duplicate_group(spark):
    a, b, c = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (7, a.upper()),
        (None, a),
        (5, b),
        (None, c),
        (8, None),
        (9, " "),
    ]
    docs = make_documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(5, a), (5, b), (None, c), (8, None)]
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


def test_handles_empty_input(spark):
    assert simhash.near_duplicates(make_documents(spark, [])).isEmpty()
