"""Predict a repository's language and topics from its text by weighted voting.

Each token votes for the labels it co-occurred with in training, weighted by the fourth power of
the share of its rows that had the label, so one discriminative token outweighs many weak ones.
The model is a table of (token, label) rows, fitted by aggregation and applied with a join, so the
vocabulary does not have to fit on one machine. A token's labels and shares form its label vector.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcensus.functions.lists import distinct_entries, list_or_empty
from starcensus.functions.text import or_empty, words
from starcensus.models.features import role
from starcensus.sizing import repartition_small_input
from starcensus.sources.scratch import materialize

# Pseudocount added to each token's row count when computing shares, to down-weight rare tokens.
_SMOOTHING_ROWS = 4

# Added to every row, so predictions fall back to the most frequent labels if nothing else matches.
_BIAS_TOKEN = ""

# Maximum number of model rows to broadcast, most frequent tokens first. The rest are joined.
BROADCAST_ROWS = 400_000

# Approximate limits on input tokens and model rows per block, so a block fits in task memory.
_BLOCK_TOKENS = 2_000_000
_BLOCK_MODEL_ROWS = 5_000_000

# Approximate number of votes that a task aggregates per chunk.
_VOTES_PER_STEP = 250_000


def predict_language(repos: DataFrame) -> DataFrame:
    """Predict each repository's language from its name, description and topics."""
    topics = F.transform(list_or_empty("topics"), lambda topic: F.lower(topic))
    rows = materialize(
        repartition_small_input(repos).select(
            "repo_id", role("language != ''"), _tokens(topics), "language"
        )
    )
    training = rows.where("role = 'train'").selectExpr(
        "tokens", "array(language) AS labels"
    )
    predictions = rank_labels(rows, fit_label_shares(training), 1)
    return rows.join(predictions, "repo_id", "left").selectExpr(
        "repo_id", "role", "label AS predicted", "confidence"
    )


def suggest_topics(repos: DataFrame, n: int = 3, candidates: int = 100) -> DataFrame:
    """Suggest ``n`` of the most frequent topics for each untagged repository and each test row."""
    language = F.array(F.concat(F.lit("language:"), or_empty("language")))
    with_topics = repartition_small_input(repos).withColumn(
        "topics", distinct_entries("topics")
    )
    rows = materialize(
        with_topics.select(
            "repo_id", role("size(topics) > 0"), _tokens(language), "topics"
        )
    )
    training = rows.where("role = 'train'")
    top_topics = (
        training.selectExpr("explode(topics) AS topic")
        .groupBy("topic")
        .count()
        .orderBy(F.desc("count"), "topic")
        .take(candidates)
    )
    candidate_topics = F.lit([row.topic for row in top_topics]).cast("array<string>")
    model = fit_label_shares(
        training.select(
            "tokens", F.array_intersect("topics", candidate_topics).alias("labels")
        )
    )
    inference_rows = rows.where("role != 'train'")
    return rank_labels(inference_rows, model, n, "role").selectExpr(
        "repo_id", "rank", "role", "label AS topic"
    )


def fit_label_shares(training: DataFrame) -> DataFrame:
    """Compute each label's smoothed share per token from rows of ``tokens`` and ``labels``."""
    # Append a null label to get each token's total row count in the same pass.
    counts = (
        training.selectExpr("tokens", "explode(array_append(labels, NULL)) AS label")
        .selectExpr("label", "explode(tokens) AS token")
        .groupBy("token", "label")
        .count()
    )
    token_total = "max(count) OVER (PARTITION BY token)"
    shares = counts.withColumn(
        "share", F.expr(f"count / ({token_total} + {_SMOOTHING_ROWS})")
    )
    return materialize(shares.where("label IS NOT NULL").drop("count"))


def rank_labels(
    rows: DataFrame, model: DataFrame, n: int, *extra_columns: str
) -> DataFrame:
    """Return each row's top ``n`` labels. ``confidence`` is the label's highest token share.

    Votes are integers, so identical rows get identical totals regardless of summation order. Votes
    are never shuffled: rows are hash-partitioned into blocks, and a block receives each label
    vector once, however many of its rows contain the token. Vectors of common tokens are
    broadcast; the rest are joined.
    """
    keys = ["repo_id", *extra_columns]
    common_tokens, n_blocks = _common_tokens_and_blocks(rows, model)
    block_id = F.pmod(F.hash("repo_id"), F.lit(n_blocks)).alias("block")
    blocks = rows.select(block_id, *keys, "tokens")
    rare_tokens = (
        blocks.selectExpr("block", "explode(tokens) AS token")
        .join(F.broadcast(common_tokens), "token", "left_anti")
        .distinct()
    )
    label_index = "row_number() OVER (ORDER BY label) - 1 AS number"
    labels = F.broadcast(
        materialize(model.select("label").distinct().selectExpr("label", label_index))
    )
    common_vectors, rare_vectors = (
        _group_labels_by_token(
            model.join(labels, "label").join(F.broadcast(common_tokens), "token", how)
        )
        for how in ("left_semi", "left_anti")
    )
    partitioned = blocks.unionByName(
        rare_tokens.join(rare_vectors.hint("merge"), "token"), allowMissingColumns=True
    ).repartitionById(n_blocks, "block")
    broadcast_vectors = rows.sparkSession.sparkContext.broadcast(
        _with_votes(common_vectors).toArrow()
    )
    result_schema = "number bigint, votes bigint, confidence double, rank int"
    ranked = _with_votes(partitioned).mapInArrow(
        _make_block_ranker(broadcast_vectors, keys, n),
        f"{rows.select(keys).schema.toDDL()}, {result_schema}",
    )
    return ranked.join(labels, "number").select(
        *keys, "label", "votes", "confidence", "rank"
    )


def _common_tokens_and_blocks(
    rows: DataFrame, model: DataFrame
) -> tuple[DataFrame, int]:
    """Return the most frequent tokens whose labels fit in a broadcast, and the block count."""
    token_stats = materialize(
        rows.selectExpr("explode(tokens) AS token")
        .groupBy("token")
        .agg(F.count("*").alias("uses"))
        .join(
            model.groupBy("token").agg(F.count("*").alias("labels")).hint("merge"),
            "token",
        )
        .withColumn("level", F.expr("int(16 * log2(uses))"))
    )
    histogram = (
        token_stats.groupBy("level")
        .agg(F.sum("labels"), F.expr("sum(uses * labels)"))
        .collect()
    )
    broadcast_size, cutoff_level = 0, -1
    for level, n_labels, _ in sorted(histogram, reverse=True):
        broadcast_size += n_labels
        if broadcast_size > BROADCAST_ROWS:
            cutoff_level = level
            break

    n_tokens = rows.agg(F.sum(F.array_size("tokens"))).first()[0] or 1
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_blocks = cores * math.ceil(n_tokens / cores / _BLOCK_TOKENS)
    # A label vector is sent at most once per block, and at most once per occurrence of its token.
    rare_counts = [
        (n_labels, n_votes)
        for level, n_labels, n_votes in histogram
        if level <= cutoff_level
    ]
    while (
        sum(min(n_labels, n_votes / n_blocks) for n_labels, n_votes in rare_counts)
        > _BLOCK_MODEL_ROWS
    ):
        n_blocks += cores
    return token_stats.where(f"level > {cutoff_level}").select("token"), n_blocks


def _group_labels_by_token(model: DataFrame) -> DataFrame:
    """Collect each token's label indices and shares, sorted by share for better compression."""
    vector = F.sort_array(F.collect_list(F.struct("share", "number"))).alias("ballot")
    by_token = model.repartition("token").groupBy("token").agg(vector)
    return by_token.selectExpr(
        "token", "ballot.number AS labels", "ballot.share AS shares"
    )


def _with_votes(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr(
        "*", "transform(shares, s -> bigint(1e12 * pow(s, 4))) AS votes"
    )


def _make_block_ranker(
    broadcast_vectors: Broadcast, keys: list[str], n: int
) -> Callable:
    """Build the ``mapInArrow`` function that ranks labels for one block.

    The helpers are nested so that executors do not need this package installed.
    """

    def rank_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, vectors = [], [broadcast_vectors.value]
        for batch in map(pa.table, batches):
            rows.append(
                batch.select([*keys, "tokens"]).filter(batch["tokens"].is_valid())
            )
            vectors.append(
                batch.select(vectors[0].column_names).filter(batch["token"].is_valid())
            )
        vectors = pa.concat_tables(vectors, promote_options="default")
        if not any(map(len, rows)) or not len(vectors):
            return
        rows = with_vector_indices(pa.concat_tables(rows), vectors)
        if len(rows):
            for top_labels in get_top_labels(rows, vectors):
                yield from with_ranks(top_labels).to_batches()

    def with_vector_indices(rows: pa.Table, vectors: pa.Table) -> pa.Table:
        """Return the keys sorted by id, with their tokens' vector indices in ``ballot_list``."""
        indices = pc.index_in(pc.list_flatten(rows["tokens"]), vectors["token"])
        exploded = rows.select(keys).take(pc.list_parent_indices(rows["tokens"]))
        exploded = exploded.append_column("ballot", indices).filter(indices.is_valid())
        by_key = exploded.group_by(keys, use_threads=False).aggregate(
            [("ballot", "list")]
        )
        return by_key.sort_by("repo_id")

    def get_top_labels(rows: pa.Table, vectors: pa.Table) -> Iterator[pa.Table]:
        labels, votes, shares = (
            pc.list_flatten(vectors[name]).to_numpy()
            for name in ("labels", "votes", "shares")
        )
        lengths = pc.list_value_length(vectors["labels"]).to_numpy()
        end_offsets = np.cumsum(lengths)
        n_labels = int(labels.max()) + 1

        max_cumulative_votes = (
            np.cumsum(pc.list_value_length(rows["ballot_list"]).to_numpy()) * n_labels
        )
        _, chunk_starts = np.unique(
            max_cumulative_votes // _VOTES_PER_STEP, return_index=True
        )
        for start, stop in pairwise(
            [*np.unique(get_group_offsets(rows)[chunk_starts]), len(rows)]
        ):
            chunk = rows[start:stop]
            vector_idx = pc.list_flatten(chunk["ballot_list"]).to_numpy()
            sizes = lengths[vector_idx]
            vote_idx = np.repeat(
                end_offsets[vector_idx] - np.cumsum(sizes), sizes
            ) + np.arange(sizes.sum())
            parent_idx = np.repeat(
                pc.list_parent_indices(chunk["ballot_list"]).to_numpy(), sizes
            )
            flat_idx = parent_idx * n_labels + labels[vote_idx]
            scores = np.zeros((len(chunk), n_labels), np.int64)
            max_shares = np.full(scores.shape, -1.0)
            np.add.at(scores.ravel(), flat_idx, votes[vote_idx])
            np.maximum.at(max_shares.ravel(), flat_idx, shares[vote_idx])

            # A vote can be 0, so use -1 as the sentinel for labels with no votes.
            scores[max_shares < 0] = -1
            top_n = np.argsort(-scores, axis=1, kind="stable")[:, :n]
            row_idx, rank_idx = np.nonzero(
                np.take_along_axis(scores, top_n, axis=1) >= 0
            )
            label_idx = top_n[row_idx, rank_idx]
            results = [
                label_idx,
                scores[row_idx, label_idx],
                max_shares[row_idx, label_idx],
            ]
            columns = [*chunk.select(keys).take(row_idx).columns, *results]
            yield pa.table(columns, [*keys, "number", "votes", "confidence"])

    def with_ranks(top_labels: pa.Table) -> pa.Table:
        order = {"repo_id": "ascending", "votes": "descending", "number": "ascending"}
        top_labels = top_labels.sort_by(list(order.items()))
        ranks = np.arange(1, len(top_labels) + 1, dtype=np.int32) - get_group_offsets(
            top_labels
        )
        return top_labels.append_column("rank", pa.array(ranks)).filter(ranks <= n)

    def get_group_offsets(rows: pa.Table) -> np.ndarray:
        """Return the index at which each row's id first appears. Rows must be sorted by id."""
        return (
            pc.rank(rows["repo_id"], tiebreaker="min").to_numpy().astype(np.int32) - 1
        )

    return rank_block


def _tokens(extra_tokens: Column) -> Column:
    text_tokens = words(F.concat_ws(" ", "name", "description"))
    return F.array_distinct(
        F.concat(F.array(F.lit(_BIAS_TOKEN)), text_tokens, extra_tokens)
    ).alias("tokens")
