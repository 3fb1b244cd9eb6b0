"""Build a training stream from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder containing the
``labels`` and ``benchmark`` tables. Every stage but the last preserves the schema of ``docs``,
including any columns besides ``doc_id``, ``text`` and ``source``. Empty input produces empty output.
See each stage's operator for how it handles nulls, ties and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcensus.llm.decontamination import ContaminationConfig, drop_contaminated
from starcensus.llm.documents import run_stages
from starcensus.llm.line_dedup import drop_repeated_lines
from starcensus.llm.mixing import mix_sources
from starcensus.llm.quality import fails_base_checks, filter_by_quality, learn_rules
from starcensus.llm.queries import read_table
from starcensus.llm.simhash import drop_near_duplicates
from starcensus.sources.scratch import materialize

COPIED_FRACTION = 0.8


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or learned rules, including null and empty texts."""
    return filter_by_quality(
        docs, learn_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near-identical lines, keeping the first, and drop documents left as fragments.

    A document that loses at least ``COPIED_FRACTION`` of its characters is dropped as a near
    duplicate, since later stages could not detect that from the remaining text. A document whose
    remaining text fails the base quality checks is also dropped. ``n_chars`` is updated to the new
    length if it is an int or bigint column, and is left unchanged otherwise.
    """

    def is_fragment(original: Column, deduplicated: Column) -> Column:
        is_near_duplicate = F.length(original) - F.length(
            deduplicated
        ) >= COPIED_FRACTION * F.length(original)
        return is_near_duplicate | fails_base_checks(deduplicated)

    deduplicated_df = drop_repeated_lines(docs, is_scrap=is_fragment)
    n_chars_type = dict(docs.dtypes).get("n_chars")
    if n_chars_type not in ("int", "bigint"):
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", F.length("text").cast(n_chars_type))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. The latent space is fitted on all passages."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, ContaminationConfig(fit_passages=None))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document its stream positions. Small sources are upsampled; none is truncated."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's ``documents`` table, materializing intermediate results."""

    def apply_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return run_stages(spark, apply_stages)
