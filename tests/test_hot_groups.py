"""Tests that skew-handling operators return correct results and spread hot keys across tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starcensus.operators import changes, joins, ranking, responses, scans
from starcensus.operators.components import connected_components
from starcensus.schemas import FETCH_LOG, REPOS
from starcensus.sources.scratch import materialize
from tests.compare import assert_same_rows, physical_plan, count_shuffled_rows
from tests.rows import (
    make_df,
    make_search_item,
    make_search_page,
    repo,
    make_df_from_tuples,
    values,
)


def make_skewed_df(spark, num_rows: int):
    """Build a skewed DataFrame in which one third of the rows have key 0."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def max_partition_share(df, partition_col) -> float:
    sizes = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


def test_join_lookup_spreads_hot_key_across_partitions(cluster):
    df = make_skewed_df(cluster, 300_000)
    lookup_df = cluster.range(300_000).selectExpr("id AS key", "-id AS value")
    assert (
        max_partition_share(df.join(lookup_df, "key"), F.spark_partition_id()) > 1 / 3
    )
    joined_df = joins.join_lookup(df, lookup_df, ["key"], spread_by="id")
    assert max_partition_share(joined_df, F.spark_partition_id()) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster, monkeypatch, how):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 10)
    monkeypatch.setattr(joins, "PROBE_FRACTION", 1.0)
    keys = [0, 1, None] * 100 + list(range(50))
    df = make_df_from_tuples(cluster, "id bigint, key bigint", enumerate(keys))
    lookup_df = make_df_from_tuples(
        cluster, "key int, value int", [(0, 1), (0, 2), (7, 3), (None, 4)]
    )
    salted_df = joins.join_lookup(df, lookup_df, ["key"], how, spread_by="id")
    assert joins.SALT in physical_plan(salted_df)
    assert_same_rows(salted_df.collect(), df.join(lookup_df, "key", how).collect())


def test_salt_count_scales_with_hot_key_frequency(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 10)
    monkeypatch.setattr(joins, "PROBE_FRACTION", 1.0)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    df = session.range(45_000, numPartitions=1).selectExpr(
        "IF(id % 3 = 0, -1, id % 499) AS key"
    )
    salt_counts = sorted(joins.HotKeys(df, ["key"]).salts.values())
    assert (
        len(salt_counts) == 500
        and salt_counts[-1] > 100 * salt_counts[-2]
        and sum(salt_counts) < 17 * 20_000
    )


def test_fits_broadcast_accepts_only_small_tables(spark):
    assert joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(spark.range(5_000_000))
    assert not joins.fits_broadcast(
        spark.range(100).selectExpr("repeat('x', 1000000) AS text")
    )


def test_with_known_size_materializes_narrow_projection_of_large_table(
    spark, sample_dir, monkeypatch
):
    names_df = spark.read.parquet(f"{sample_dir}/repos.parquet").select("full_name")
    assert joins.with_known_size(names_df) is names_df
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    materialized_df = joins.with_known_size(names_df)
    assert (
        materialized_df.inputFiles() != names_df.inputFiles()
        and materialized_df.count() == names_df.count()
    )


@pytest.mark.parametrize("reverse", [False, True])
@pytest.mark.parametrize("in_blocks", [False, True])
def test_prefix_scan_matches_window_partitioned_by_key(
    spark, cluster, in_blocks, reverse
):
    session = cluster if in_blocks else spark
    df = make_skewed_df(session, 900).selectExpr(
        "id", "key % 40 AS key", "nullif(id % 7, 3) AS value"
    )
    value = F.col("value")
    scanned_df = scans.prefix_scan(
        scans.range_blocks(df, ["key", "id"]),
        ["key"],
        ["id"],
        reverse,
        total=scans.sum_before(value),
        highest=scans.max_before(value),
        nearest=scans.last_before(value),
        whole=scans.sum_over_key(value),
    )
    ordered_window = Window.partitionBy("key").orderBy(
        F.desc("id") if reverse else "id"
    )
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.coalesce(F.sum(value).over(preceding_window), F.lit(0)).alias("total"),
        F.max(value).over(preceding_window).alias("highest"),
        F.last(value, ignorenulls=True).over(preceding_window).alias("nearest"),
        F.sum(value).over(Window.partitionBy("key")).alias("whole"),
    )
    assert_same_rows(
        scanned_df.select(*expected_df.columns).collect(), expected_df.collect()
    )


def test_only_hot_keys_are_split_into_blocks(cluster, monkeypatch):
    split_keys = []
    original_range_blocks = scans.range_blocks

    def range_blocks_spy(df, order):
        split_keys.extend(values(df.select("key").distinct(), "key"))
        return original_range_blocks(df, order)

    monkeypatch.setattr(scans, "range_blocks", range_blocks_spy)
    monkeypatch.setattr(scans, "CROWDED_ROWS", 100)
    df = make_skewed_df(cluster, 900).selectExpr(
        "id", "key % 40 AS key", "nullif(id % 7, 3) AS value"
    )
    value = F.col("value")
    aggregates = {"total": scans.sum_before(value), "nearest": scans.last_before(value)}
    scanned_df = scans.prefix_scan_by_key(df, ["key"], ["id"], **aggregates)
    assert_same_rows(
        scanned_df.collect(),
        scans.prefix_scan(df, ["key"], ["id"], **aggregates).collect(),
    )
    assert split_keys == [0]


def test_change_feed_does_not_shuffle_summaries_for_low_volume_repos(cluster):
    repos_df = make_df(cluster, REPOS, map(repo, range(100)))
    log_df = make_df(
        cluster,
        FETCH_LOG,
        [make_search_page(1, [make_search_item(repo_id) for repo_id in range(100)])],
    )
    decoded_df = materialize(responses.decode(log_df))
    feed_df = changes.change_feed(
        repos_df, responses.sightings(decoded_df), responses.answers(decoded_df)
    )
    # Each search result is shuffled once for deduplication and again to match its stored row.
    assert count_shuffled_rows(feed_df) <= 3 * 100
    assert values(feed_df, "repo_id", "change") == [
        (repo_id, "updated") for repo_id in range(100)
    ]


@pytest.mark.parametrize("spacing", [1, 2**40])
def test_range_blocks_splits_hot_key_regardless_of_id_spacing(cluster, spacing):
    df = make_skewed_df(cluster, 30_000).withColumn("id", F.col("id") * spacing)
    assert (
        0.05
        < max_partition_share(scans.range_blocks(df, ["key", "id"]), scans.BLOCK_COLUMN)
        < 0.2
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force(cluster, forward):
    rng = random.Random(3)
    rows, events = (
        [
            (row_id, rng.choice("aaab" + unmatched_key), rng.randrange(40))
            for row_id in range(num_rows)
        ]
        for num_rows, unmatched_key in ((200, "c"), (30, "d"))
    )
    ddl = "id bigint, key string, time int"
    joined_df = scans.asof_join(
        make_df_from_tuples(cluster, ddl, rows),
        make_df_from_tuples(cluster, ddl, events),
        "key",
        "time",
        "id",
        "id",
        forward,
    )

    def find_nearest_event_id(key: str, time: int) -> int | None:
        key_events = sorted(
            (ts, event_id) for event_id, event_key, ts in events if event_key == key
        )
        candidate_ids = [
            event_id
            for ts, event_id in key_events
            if (ts >= time if forward else ts <= time)
        ]
        return candidate_ids[0 if forward else -1] if candidate_ids else None

    expected = [
        (row_id, find_nearest_event_id(key, time)) for row_id, key, time in rows
    ]
    assert (
        values(joined_df.selectExpr("id", "event.id AS found"), "id", "found")
        == expected
    )


@pytest.mark.parametrize("n", [3, 1500])
def test_top_per_group_with_and_without_salting(cluster, n):
    top_df = ranking.top_per_group(
        make_skewed_df(cluster, 6000), ["key"], [F.desc("id")], n
    )
    expected = list(enumerate(range(5997, -1, -3), start=1))[:n]
    assert values(top_df.where("key = 0"), "rank", "id") == expected
    assert top_df.count() == 4000 + n


def test_ranking_uses_two_stage_merge_for_high_task_counts(cluster, monkeypatch):
    df = make_skewed_df(cluster, 6000)
    order = [F.desc("id")]
    monkeypatch.setattr(ranking, "scan_tasks", lambda df: 10_000_000)
    global_top_df = ranking.top_n(df, order, 2)
    group_top_df = ranking.top_per_group(df, ["key"], order, 2)
    assert "Coalesce" in physical_plan(global_top_df) and "_part" in physical_plan(
        group_top_df
    )
    assert values(global_top_df, "rank", "id") == [(1, 5999), (2, 5998)]
    assert values(group_top_df.where("key = 0"), "rank", "id") == [(1, 5997), (2, 5994)]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = list(range(300))
    random.Random(4).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
    ]
    components_df = connected_components(
        make_df_from_tuples(spark, "a bigint, b bigint", edges + edges[:9])
    )
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([2000, *range(1000, 1200)], 1000)
    assert values(components_df, "vertex", "component") == sorted(expected.items())
