"""Topic co-occurrence analysis: related topics, clusters, centrality and frequent itemsets.

Each repository contributes its distinct non-empty topics. Pairs are generated within each
repository's topic list and partially aggregated before any shuffle, so popular topics do not
cause skew. Lists longer than ``SHORT_LIST`` use a separate, exact code path so that one oversized
list cannot create a straggler task.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.functions.lists import distinct_entries
from starcensus.operators.components import connected_components
from starcensus.operators.joins import HotKeys, fits_broadcast, join_lookup
from starcensus.operators.ranking import top_per_group
from starcensus.operators.summaries import chart_aggregates
from starcensus.sizing import useful_tasks
from starcensus.sources.scratch import materialize

SHORT_LIST = 64
MIN_COOCCURRENCES = 2

_ITERATIONS_PER_PLAN = 5
_BASKET_COLUMNS = ("basket", "repos", "stars")


class _CooccurrenceGraph(NamedTuple):
    """Compressed co-occurrence graph that avoids enumerating every topic pair in long lists.

    Topics are equivalent if they appear in the same long lists and have the same repository count.
    Only one representative per equivalence class is paired within long lists.

    Edges are stored in both directions. An edge from ``a`` to ``b`` holds their co-occurrence
    count (``together``) and the sum of their individual repository counts (``carriers``).

    Attributes:
        twins: Maps each ``topic`` in a long list to its class representative, ``first``.
        shared: Edges between classes, counting long lists only. Each topic in the class of ``a``
            has ``others`` neighbors in the class of ``b``. Multi-topic classes have a self-loop.
        own: Edges between topics that co-occur in a short list. Counts cover all lists, and
            ``in_long`` is the part that comes from long lists.
    """

    twins: DataFrame
    shared: DataFrame
    own: DataFrame


def related_topics(repos: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequently co-occurring topics for each topic."""
    topic_classes, class_edges, topic_edges = _build_cooccurrence_graph(repos)
    order = [F.desc("together"), "related"]
    metrics = ["together", "carriers"]

    # Equivalent topics share neighbors. Keep n + 1 at each step, as self-matches are dropped later.
    top_edges = top_per_group(
        class_edges, ["a"], [F.desc("together"), "b"], n + 1
    ).drop("rank")
    top_members = top_per_group(topic_classes, ["first"], ["topic"], n + 1).select(
        "first", "topic"
    )
    expanded = join_lookup(
        top_edges, top_members.toDF("b", "related"), ["b"], spread_by="a"
    )
    class_neighbors = top_per_group(expanded, ["a"], order, n + 1).withColumnRenamed(
        "a", "first"
    )
    neighbors = join_lookup(
        topic_classes, materialize(class_neighbors), ["first"], spread_by="topic"
    )
    candidates = (
        neighbors.where("topic != related")
        .select("topic", "related", *metrics)
        .union(topic_edges.select("a", "b", *metrics))
        .groupBy("topic", "related")
        .agg(*(F.max(name).alias(name) for name in metrics))
    )
    return top_per_group(candidates, ["topic"], order, n).selectExpr(
        "topic",
        "rank",
        "related",
        "together",
        "together / (carriers - together) AS jaccard",
    )


def topic_clusters(repos: DataFrame, jaccard_denominator: int = 10) -> DataFrame:
    """Cluster topics into connected components, each labeled by its first topic in sort order.

    An edge requires a Jaccard similarity of at least ``1 / jaccard_denominator``.
    """

    def meets_threshold(count: str) -> str:
        return f"({count} >= {MIN_COOCCURRENCES} AND {count} * {jaccard_denominator} >= carriers - {count})"

    topic_classes, class_edges, topic_edges = _build_cooccurrence_graph(repos)
    class_edges = materialize(
        class_edges.where(meets_threshold("together")).select("a", "b", "others")
    )
    topic_edges = materialize(
        topic_edges.where(
            f"{meets_threshold('together')} AND NOT {meets_threshold('in_long')}"
        )
    )
    class_degrees = class_edges.groupBy(F.col("a").alias("first")).agg(
        F.sum("others").alias("others")
    )
    member_degrees = join_lookup(
        topic_classes, class_degrees, ["first"], spread_by="topic"
    )
    weighted_edges = materialize(
        topic_edges.selectExpr("a", "b", "1L AS others").union(
            member_degrees.select("topic", "first", "others")
        )
    )
    edges = weighted_edges.union(class_edges).where("a > b").select("a", "b")
    members = materialize(
        weighted_edges.groupBy(F.col("a").alias("vertex"))
        .agg(F.sum("others").alias("links"))
        .join(connected_components(edges), "vertex")
        .selectExpr("vertex AS topic", "component AS cluster", "links")
    )
    sizes = members.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    return join_lookup(members, sizes, ["cluster"], spread_by="topic").select(
        "topic", "cluster", "cluster_size", "links"
    )


def topic_centrality(
    repos: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over topics, with edges weighted by co-occurrence count.

    Short lists are aggregated into weighted edges once. Long lists are never expanded into pairs:
    each topic receives the list's total contribution minus its own.
    """
    lists = _materialize_topic_lists(repos, at_least=2)
    edges = materialize(
        _count_pairs(lists.where(f"size(topics) <= {SHORT_LIST}")).selectExpr(
            "stack(2, a, b, b, a) AS (topic, target)", "together AS weight"
        )
    )
    long_list_topics = _explode_topics(lists.where(f"size(topics) > {SHORT_LIST}"))
    has_long_lists = not long_list_topics.isEmpty()
    strengths = materialize(
        lists.selectExpr("size(topics) - 1 AS partners", "explode(topics) AS topic")
        .groupBy("topic")
        .agg(F.sum("partners").alias("strength"))
    )
    num_topics = max(strengths.count(), 1)
    edge_hot_keys = HotKeys(edges, ["topic"])
    list_hot_keys = HotKeys(long_list_topics, ["topic"])
    can_broadcast = fits_broadcast(strengths)
    if can_broadcast:
        # Broadcasting scores and partitioning edges by target avoids a shuffle per iteration.
        # A target has at most one edge per topic, so no key can be too large for its task.
        edges = edges.repartition(useful_tasks(edges), "target").persist()

    def compute_contributions(shares: DataFrame) -> DataFrame:
        if can_broadcast:
            joined = edges.join(F.broadcast(shares), "topic")
        else:
            joined = edge_hot_keys.join(edges, shares, spread_by="target")
        contributions = joined.selectExpr(
            "target AS topic", "weight", "weight * share AS amount"
        )
        if not has_long_lists:
            return contributions
        return contributions.unionByName(
            list_hot_keys.join(long_list_topics, shares).selectExpr(
                "topic",
                "count(*) OVER (PARTITION BY repo_id) - 1 AS weight",
                "sum(share) OVER (PARTITION BY repo_id) - share AS amount",
            )
        )

    scores = strengths.withColumn("score", F.lit(1 / num_topics))
    for remaining in reversed(range(iterations)):
        # Edges are symmetric, so summing incoming weights recovers the strength without a join.
        scores = (
            compute_contributions(
                scores.selectExpr("topic", "score / strength AS share")
            )
            .groupBy("topic")
            .agg(
                F.sum("weight").alias("strength"),
                ((1 - damping) / num_topics + damping * F.sum("amount")).alias("score"),
            )
        )
        if has_long_lists or remaining % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
    edges.unpersist()
    return scores


def frequent_topic_sets(
    repos: DataFrame,
    max_size: int = 4,
    min_repos: int = 3,
    support_denominator: int = 2000,
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` topics to offer as filters.

    An itemset must appear in at least ``min_repos`` repositories and in at least
    ``1 / support_denominator`` of the repositories with topics. Only frequent itemsets are
    extended, one topic at a time (the Apriori principle). Infrequent topics are pruned first, and
    the resulting lists are deduplicated into weighted baskets.
    """
    lists = _materialize_topic_lists(repos, "stars")
    min_support = max(min_repos, -(-lists.count() // support_denominator))
    frequent_topics = materialize(
        _explode_topics(lists).groupBy("topic").count().where(f"count >= {min_support}")
    )
    baskets = materialize(
        _filter_topics(lists, frequent_topics)
        .where("size(topics) > 1")
        .groupBy("topics")
        .agg(F.min("repo_id").alias("basket"), *chart_aggregates())
    )

    def extend_itemsets(itemsets: DataFrame) -> DataFrame:
        return itemsets.selectExpr(
            "*", "posexplode(rest) AS (index, topic)"
        ).selectExpr(
            "concat(topics, array(topic)) AS topics",
            "slice(rest, index + 2, size(rest)) AS rest",
            "repos",
            "stars",
        )

    short_baskets = baskets.where(f"size(topics) <= {SHORT_LIST}")
    long_baskets = baskets.where(f"size(topics) > {SHORT_LIST}")
    short_candidates = extend_itemsets(
        short_baskets.selectExpr(
            "array() AS topics", "topics AS rest", "repos", "stars"
        )
    )
    long_candidates = None
    if not long_baskets.isEmpty():
        long_candidates = _generate_pairs(
            _split_into_suffixes(long_baskets)
        ).selectExpr("array(a, b) AS topics", *_BASKET_COLUMNS)
    levels = []
    for _ in range(2, max_size + 1):
        if levels:
            short_candidates = join_lookup(
                short_candidates, levels[-1], ["topics"], "left_semi", "rest, stars"
            )
            long_candidates = long_candidates and _extend_long_basket_itemsets(
                long_candidates, long_baskets, levels
            )
        short_candidates = extend_itemsets(short_candidates)
        candidates = (
            short_candidates.unionByName(long_candidates, allowMissingColumns=True)
            if long_candidates
            else short_candidates
        )
        support_counts = candidates.groupBy("topics").agg(
            F.sum("repos").alias("repos"), F.sum("stars").alias("stars")
        )
        levels.append(materialize(support_counts.where(f"repos >= {min_support}")))
    return reduce(DataFrame.unionByName, levels).selectExpr(
        "topics", "size(topics) AS size", "repos", "stars"
    )


def _extend_long_basket_itemsets(
    itemsets: DataFrame, baskets: DataFrame, levels: list[DataFrame]
) -> DataFrame:
    """Extend frequent itemsets in long baskets, using only their last topic's frequent pairs."""
    frequent = join_lookup(
        itemsets, levels[-1].select("topics"), ["topics"], "left_semi", "basket"
    )
    with_last_topic = materialize(
        frequent.withColumn("last", F.element_at("topics", -1))
    )
    frequent_pairs = levels[0].selectExpr("topics[0] AS last", "topics[1] AS topic")
    return (
        join_lookup(
            with_last_topic, frequent_pairs, ["last"], spread_by="basket, topics"
        )
        .join(_explode_topics(baskets), ["basket", "topic"], "left_semi")
        .selectExpr("array_append(topics, topic) AS topics", *_BASKET_COLUMNS)
    )


def _build_cooccurrence_graph(repos: DataFrame) -> _CooccurrenceGraph:
    lists = _materialize_topic_lists(repos)
    is_long = F.size("topics") > SHORT_LIST
    class_keys = ["carriers", "in_long", "high", "low"]
    topics = materialize(
        _explode_topics(lists.withColumn("is_long", is_long))
        .groupBy("topic")
        .agg(
            F.count("*").alias("carriers"),
            F.count_if("is_long").alias("in_long"),
            F.expr("bit_xor(IF(is_long, xxhash64(repo_id, 0), 0)) AS high"),
            F.expr("bit_xor(IF(is_long, xxhash64(1, repo_id), 0)) AS low"),
        )
        .where(f"carriers >= {MIN_COOCCURRENCES}")
    )
    representatives = materialize(
        topics.where("in_long > 0")
        .groupBy(*class_keys)
        .agg(F.min("topic").alias("first"), F.count("*").alias("twins"))
    )
    topics = materialize(
        join_lookup(topics, representatives, class_keys, "left", "topic").drop(
            "high", "low"
        )
    )

    def with_topic_stats(pairs: DataFrame) -> DataFrame:
        for endpoint in ("a", "b"):
            stats = topics.selectExpr(
                f"topic AS {endpoint}", f"struct(* EXCEPT (topic)) AS of_{endpoint}"
            )
            pairs = join_lookup(pairs, stats, [endpoint], spread_by="a, b")
        return pairs.withColumn("carriers", F.expr("of_a.carriers + of_b.carriers"))

    # A pair seen in only one short list can still reach the threshold through a long list.
    short_pairs = _count_pairs(lists.where(~is_long))
    short_pairs = materialize(
        short_pairs.where(f"together >= {MIN_COOCCURRENCES}")
        if representatives.isEmpty()
        else short_pairs
    )
    class_pair_expr = "IF(of_a.in_long * of_b.in_long > 0, sort_array(array(of_a.first, of_b.first)), NULL)"
    short_pairs = materialize(
        with_topic_stats(short_pairs).withColumn("kinds", F.expr(class_pair_expr))
    )
    lookup_pairs = short_pairs.where("kinds[0] != kinds[1]").selectExpr(
        "kinds[0]", "kinds[1]", "0", "true"
    )
    suffixes = _split_into_suffixes(
        _filter_topics(
            lists.where(is_long), representatives.selectExpr("first AS topic")
        )
    )
    class_pairs = materialize(
        _generate_pairs(suffixes)
        .selectExpr("a", "b", "1 AS together", "false AS is_asked")
        .union(lookup_pairs)
        .groupBy("a", "b")
        .agg(
            F.sum("together").alias("together"), F.bool_or("is_asked").alias("is_asked")
        )
        .where(f"together >= IF(is_asked, 1, {MIN_COOCCURRENCES})")
    )

    bidirectional_expr = (
        "stack(2, a, b, of_b.twins, b, a, of_a.twins) AS (a, b, others)"
    )
    class_edges = with_topic_stats(class_pairs).selectExpr(
        bidirectional_expr, "together", "carriers"
    )
    self_loops = representatives.where("twins > 1").selectExpr(
        "first AS a", "first AS b", "twins - 1", "in_long", "2 * carriers"
    )
    long_list_counts = class_pairs.where("is_asked").selectExpr(
        "array(a, b) AS kinds", "together AS answer"
    )
    topic_edges = (
        join_lookup(short_pairs, long_list_counts, ["kinds"], "left", spread_by="a, b")
        .withColumn(
            "in_long",
            F.expr("IF(kinds[0] = kinds[1], of_a.in_long, coalesce(answer, 0))"),
        )
        .selectExpr(
            bidirectional_expr, "together + in_long AS together", "carriers", "in_long"
        )
    )
    is_frequent = f"together >= {MIN_COOCCURRENCES}"
    topic_classes = topics.where("in_long > 0").select("topic", "first")
    return _CooccurrenceGraph(
        topic_classes,
        class_edges.union(self_loops).where(is_frequent),
        topic_edges.where(is_frequent),
    )


def _materialize_topic_lists(
    repos: DataFrame, *extra_cols: str, at_least: int = 1
) -> DataFrame:
    lists = repos.select(
        "repo_id", *extra_cols, distinct_entries("topics").alias("topics")
    )
    return materialize(lists).where(f"size(topics) >= {at_least}")


def _explode_topics(lists: DataFrame) -> DataFrame:
    return lists.withColumn("topic", F.explode("topics")).drop("topics")


def _filter_topics(lists: DataFrame, allowed: DataFrame) -> DataFrame:
    """Keep only the ``allowed`` topics in each list, dropping lists that become empty."""
    return (
        join_lookup(_explode_topics(lists), allowed, ["topic"], "left_semi")
        .groupBy(*[name for name in lists.columns if name != "topics"])
        .agg(F.expr("sort_array(collect_list(topic)) AS topics"))
    )


def _split_into_suffixes(lists: DataFrame) -> DataFrame:
    """Emit a suffix every ``SHORT_LIST`` topics and repartition to parallelize pair generation."""
    return (
        lists.withColumn(
            "start", F.expr(f"explode(sequence(1, size(topics), {SHORT_LIST}))")
        )
        .withColumn("topics", F.expr("slice(topics, start, size(topics))"))
        .drop("start")
        .repartition(lists.sparkSession.sparkContext.defaultParallelism)
    )


def _generate_pairs(lists: DataFrame) -> DataFrame:
    """Generate pairs ``(a, b)`` with ``a`` in the first ``SHORT_LIST`` topics of a sorted list."""
    starts = lists.selectExpr(
        "*", f"posexplode(slice(topics, 1, {SHORT_LIST})) AS (index, a)"
    )
    return starts.withColumn(
        "b", F.expr("explode(slice(topics, index + 2, size(topics)))")
    )


def _count_pairs(lists: DataFrame) -> DataFrame:
    return _generate_pairs(lists).groupBy("a", "b").agg(F.count("*").alias("together"))
