"""Quality filtering: two fixed base checks, then a decision list learned from labelled documents.

Statistics and rules are row-level Spark expressions, so assessing a corpus takes a single scan with
no shuffle or Python UDFs. Null text has no words and fails the base checks. Rows are evaluated
independently, regardless of id, so duplicate rows get the same result. Text is never truncated, and
empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcensus.llm.decision_list import DecisionList, learn_from_table
from starcensus.llm.documents import (
    WORD_PATTERN,
    bind_once,
    index_range,
    text_or_empty,
    select_texts,
)
from starcensus.operators.joins import fits_broadcast
from starcensus.sizing import repartition_small_input
from starcensus.sources.scratch import materialize, temporary_scratch

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WINDOW_WORDS = 3
_LOW_BITS_MASK = 2**32 - 1


def learn_rules(docs: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn rejection rules from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Labelled documents are used without sampling. Statistics are computed in Spark, and the join
    with the labels shuffles no text. Null and conflicting labels are excluded, as are documents
    that already fail the base checks. Returns an empty decision list if there are no labels.
    """
    valid_labels = (
        labels.where(F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("best"))
        .where("quality = best")
        .selectExpr("doc_id", "int(quality) = 0 AS bad")
    )
    with temporary_scratch(docs.sparkSession):
        texts, valid_labels = select_texts(docs), materialize(valid_labels)
        ids = valid_labels.select("doc_id")
        if fits_broadcast(ids):
            texts = texts.join(F.broadcast(ids), "doc_id", "left_semi")
        examples = (
            _with_assessment(texts, DecisionList())
            .where("NOT base_failed")
            .groupBy("row.doc_id")
            .agg(F.min("features").alias("features"))
            .join(valid_labels.hint("merge"), "doc_id")
            .withColumnRenamed("doc_id", "id")
        )
        return learn_from_table(materialize(examples))


def assess_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's ``doc_id``, statistics, ``base_failed``, ``kept`` and rejecting ``rule``."""
    assessed = _with_assessment(select_texts(docs), rules)
    return assessed.select("row.doc_id", "statistics.*", "base_failed", "kept", "rule")


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass the base checks and ``rules``, with all columns unchanged."""
    return (
        _with_assessment(repartition_small_input(docs), rules)
        .where("kept")
        .select("row.*")
    )


def fails_base_checks(text: Column) -> Column:
    """Check for too few words or too much repetition, without computing the other statistics."""
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return bind_once(
        words,
        lambda tokens: _counts_fail_base_checks(
            F.size(tokens), _count_repeated_words(tokens)
        ),
    )


def _counts_fail_base_checks(word_count: Column, repeat_count: Column) -> Column:
    word_count = word_count.cast("long")
    repeat_count = repeat_count.cast("long")
    return (word_count < MIN_WORDS) | (
        100 * repeat_count > MAX_REPEAT_PERCENT * word_count
    )


def text_statistics(text: Column) -> Column:
    """Compute word, line and character counts for the full text as a struct of longs."""

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_stats(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_digits": count_matches("[0-9]"),
            "n_exclamations": count_matches("[!?]"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        all_words,
        lambda words: bind_once(
            nonblank_lines, lambda lines: build_stats(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a word trigram that occurs more than once.

    Each trigram's hash and position are packed into one long for fast sorting. Only the few
    trigrams with matching hashes are then sorted and compared by text, so the count is exact.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_ngram(start: Column) -> Column:
        return F.xxhash64(*get_ngram(start)).bitwiseAND(~_LOW_BITS_MASK) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(_LOW_BITS_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    packed_ngrams = F.transform(
        index_range(F.size(words) - (_WINDOW_WORDS - 1)), pack_ngram
    )
    candidates = _find_duplicates_by_key(
        packed_ngrams, lambda packed: F.shiftright(packed, 32)
    )
    starts = _find_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )["start"]
    covered = F.transform(
        starts, lambda start: F.sequence(start, start + (_WINDOW_WORDS - 1))
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _find_duplicates_by_key(values: Column, key) -> Column:
    """Return all elements with a duplicate key. ``key`` must be the elements' primary sort key."""

    def find_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(F.get(sorted_values, i - 1)))
            | (key(value) == key(F.get(sorted_values, i + 1))),
        )

    return bind_once(F.sort_array(values), find_adjacent_duplicates)


def _features(statistics: Column) -> Column:
    """Build the features that rules test. Most are ratios, which generalize across text lengths."""
    ratios = {
        "chars_per_word": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "exclamations_per_word": ("n_exclamations", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "words_per_line": ("n_words", "n_lines"),
    }
    return F.struct(
        *(
            (
                statistics[numerator] / F.greatest(statistics[denominator], F.lit(1))
            ).alias(name)
            for name, (numerator, denominator) in ratios.items()
        ),
        statistics["n_words"].alias("n_words"),
    )


def _with_assessment(docs: DataFrame, rules: DecisionList) -> DataFrame:
    # Wrap the statistics in explode() to compute them once; a filter would otherwise inline them.
    docs_with_stats = docs.select(
        F.struct("*").alias("row"),
        F.explode(F.array(text_statistics(text_or_empty()))).alias("statistics"),
    )
    word_count = F.col("statistics.n_words")
    repeat_count = F.col("statistics.n_repeat_words")
    base_failed = _counts_fail_base_checks(word_count, repeat_count)
    features = _features(F.col("statistics"))
    return (
        docs_with_stats.withColumns({"base_failed": base_failed, "features": features})
        .withColumn(
            "rule", F.when(~F.col("base_failed"), rules.first_match(F.col("features")))
        )
        .withColumn("kept", F.expr("NOT base_failed AND rule IS NULL"))
    )
