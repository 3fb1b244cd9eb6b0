"""Corpus reports with production settings, each a function of ``(spark, data_dir)``.

The data directory contains ``documents.parquet``. Some reports also need a ``labels``,
``benchmark`` or ``conversations`` Parquet table.
"""

from __future__ import annotations

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcensus.llm.chat import (
    format_chats,
    extract_loss_text,
    parse_turns,
    merge_chat_parts,
)
from starcensus.llm.conversation_repair import repair_conversations, repair_report
from starcensus.llm.decontamination import find_contamination
from starcensus.llm.language_model import score_documents, train_model
from starcensus.llm.lexical_search import search
from starcensus.llm.licenses import scan_licenses
from starcensus.llm.line_dedup import dedup_lines
from starcensus.llm.mixing import mix_sources
from starcensus.llm.quality import assess_quality, learn_rules
from starcensus.llm.quality_classifier import score_quality, train_classifier
from starcensus.llm.simhash import near_duplicates
from starcensus.llm.substring_dedup import remove_repeats
from starcensus.llm.token_counts import count_tokens

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
QUALITY_THRESHOLD = 0.3
NEIGHBOURS = 20

# File-level metadata features for the quality classifier. Language and source are deliberately
# excluded: a score should reflect the text, not its origin.
FILE_METADATA = {
    "size_class": "int(log2(1 + octet_length(coalesce(text, ''))))",
    "is_ascii": "octet_length(coalesce(text, '')) = length(coalesce(text, ''))",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def expected_sql(name: str) -> str:
    """Load the DuckDB reference query for the report columns that can be expressed in SQL."""
    return (files("starcensus.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def mixed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document training order, weighting each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    columns = "position", "doc_id", "source", "slot", "epoch", "target_weight"
    return mix_sources(docs.select("doc_id", "source")).select(*columns)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained with a 20% holdout."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 5 <=> 1")
    model = train_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.totals.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the reparsed turns and the text selected by the loss mask."""
    chats = merge_chat_parts(format_chats(turns)).withColumns(
        {
            "turns": parse_turns(F.col("text")),
            "learned": extract_loss_text(F.col("segments")),
        }
    )
    serialized_turns = r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')"
    return chats.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({serialized_turns}, 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
        "valid",
        "final_state",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``chat_digests`` for all conversations."""
    return chat_digests(read_table(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and apply quality rules learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    return assess_quality(
        docs, learn_rules(docs, read_table(spark, data_dir, "labels"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    return near_duplicates(read_table(spark, data_dir, "documents")).withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates earlier text, and hash the remainder."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license statements in each document and their positions."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with 20% of the labels held out."""
    metadata_cols = {name: F.expr(expr) for name, expr in FILE_METADATA.items()}
    docs = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .withColumns(metadata_cols)
    )
    held_out = F.expr("crc32(string(doc_id)) % 5 <=> 0")
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return score_quality(
        docs, train_classifier(docs, labels, list(FILE_METADATA))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's errors and the minimum-cost edits that repair its turn order."""
    return repair_report(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top documents for each benchmark item by lexical search."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search(docs, benchmark, NEIGHBOURS)
