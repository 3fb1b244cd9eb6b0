"""Document quality classifier: a factorisation machine over word, structure and metadata features.

Each document has the following features:

* hashed words, ASCII-lowercased and weighted by the square root of their relative frequency;
* structural statistics, each linearly interpolated between the two nearest of a few fixed knots,
  so that the model can learn a nonlinear response;
* the values of any metadata columns, hashed as categorical features.

Pairwise feature interactions let a word or layout score well in one context and poorly in another.
The model is trained on a bounded sample of the labelled documents. Scoring is a single pass over
the full texts, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcensus.llm.batches import (
    flatten_strings,
    hash_strings,
    lengths_to_offsets,
    parent_indices,
    slice_batches,
    split_words,
)
from starcensus.llm.documents import text_or_empty
from starcensus.llm.factorization import FactorizationMachine, SparseRows, fit
from starcensus.operators.ranking import top_per_group
from starcensus.sizing import repartition_small_input
from starcensus.sources.scratch import materialize, temporary_scratch

WORD_BUCKETS = 2**15
METADATA_BUCKETS = 2**10
KNOTS = 12

_BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".",
    "pause": b",;:",
    "outcry": b"!?",
    "symbol": b"#$%&*+/<=>@\\^_`|~[]{}",
    "wide": bytes(range(0x80, 0x100)),
}
_SHAPE_STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "distinct_words",
    "commonest_word",
    "distinct_pairs",
    "short_words",
    "distinct_lines",
    "closed_lines",
)
STATISTICS = (*_BYTE_CLASSES, *_SHAPE_STATISTICS)

_KNOT_OFFSET = WORD_BUCKETS + METADATA_BUCKETS
N_FEATURES = _KNOT_OFFSET + KNOTS * len(STATISTICS)

_SLAB_BYTES = 2**20

# The feature layout is saved with the model, so that incompatible code cannot misread its weights.
_LAYOUT = f"{WORD_BUCKETS} words, {METADATA_BUCKETS} categories, {KNOTS} knots of {STATISTICS}"


class QualityModel(NamedTuple):
    """A trained factorisation machine (about 2 MB) and the metadata columns it requires."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    *,
    label: str = "quality",
    rank: int = 8,
    penalty: float = 2e-4,
    max_labelled: int = 12_000,
    max_entries: int = 8_000_000,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier on the documents whose ``label`` column in ``labels`` is 0 or 1.

    Labelled ids are sampled in hash order, up to ``max_labelled`` ids and ``max_entries`` total
    feature values (eight bytes each). Texts are not truncated. Null ids, other label values and
    ids with conflicting labels are dropped. Rows are deduplicated by id, keeping the one whose
    serialised features sort first. With no labels, the model scores every document 0.5.
    """
    valid_labels = _clean_labels(labels, label)
    inputs = _prepare_inputs(docs, metadata)
    sample_order = [F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    with temporary_scratch(docs.sparkSession):
        matched_labels = valid_labels.join(
            inputs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sampled_labels = materialize(
            matched_labels.orderBy(*sample_order).limit(max_labelled)
        )
        examples = (
            repartition_small_input(inputs)
            .join(F.broadcast(sampled_labels), "doc_id")
            .mapInArrow(
                _featurize_examples,
                "doc_id long, label double, index binary, value binary",
            )
        )
        sample = (
            top_per_group(examples, ["doc_id"], ["index", "value"], 1)
            .withColumn(
                "entries",
                F.sum(F.length("index") / 4).over(Window.orderBy(*sample_order)),
            )
            .where(F.col("entries") <= max_entries)
            .toArrow()
            .sort_by("entries")
        )
    (indices, offsets), (values, _) = (
        flatten_strings(sample[name].combine_chunks()) for name in ("index", "value")
    )
    rows = SparseRows(offsets // 4, indices.view(np.int32), values.view(np.float32))
    fm = fit(rows, sample["label"].to_numpy(), N_FEATURES, rank, penalty, seed)
    return QualityModel(fm, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability of label 1.

    A score depends only on the full text, of any length, and the model's metadata columns. Null
    text is treated as empty and null metadata as its own category. Duplicate rows and null ids are
    scored normally, extra columns are ignored, and empty input returns an empty DataFrame.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLAB_BYTES):
            scores = model.machine.probabilities(
                features(batch["text"], batch["categories"])
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return repartition_small_input(_prepare_inputs(docs, model.metadata)).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def evaluate_thresholds(
    scores: DataFrame, labels: DataFrame, label: str = "quality", steps: int = 100
) -> DataFrame:
    """Evaluate the filter ``score >= threshold`` for each ``threshold`` from 0 to 1.

    ``kept`` and ``kept_share`` cover all scored rows. ``precision`` and ``recall`` for label 1
    cover only labelled rows, so pass held-out labels. Labels are cleaned as in training, null
    scores are dropped, and a ratio with a zero denominator is null.
    """
    if steps < 1:
        raise ValueError("steps must be positive")
    nearest_step = f"bigint(round(score * {steps}))"
    step_col = F.expr(f"{nearest_step} - int(score < {nearest_step} / {steps}) AS step")
    binned_scores = (
        scores.where("score IS NOT NULL").groupBy("doc_id", step_col).count()
    )
    count_exprs = {
        "kept": "count",
        "judged": "count * int(label IS NOT NULL)",
        "good": "count * label",
    }
    cumulative_window = Window.orderBy(F.desc("step"))
    return (
        binned_scores.join(_clean_labels(labels, label), "doc_id", "left")
        .unionByName(
            scores.sparkSession.range(steps + 1).toDF("step"), allowMissingColumns=True
        )
        .groupBy("step")
        .agg(
            *(
                F.expr(f"coalesce(sum({expr}), 0) AS {name}")
                for name, expr in count_exprs.items()
            )
        )
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in count_exprs}
        )
        .selectExpr(
            f"step / {steps} AS threshold",
            "kept",
            "try_divide(kept, max(kept) OVER ()) AS kept_share",
            "try_divide(good, judged) AS precision",
            "try_divide(good, max(good) OVER ()) AS recall",
        )
    )


def save_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Save a model to a new Parquet directory, so that later datasets get comparable scores."""
    model_data = {
        "layout": [_LAYOUT],
        "metadata": pa.array([model.metadata], pa.list_(pa.string())),
        "bias": [float(model.machine.bias)],
        "factors": [list(model.machine.table)],
    }
    spark.createDataFrame(pa.table(model_data)).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> QualityModel:
    """Read what ``save_model`` wrote. A model of other features than today's is refused."""
    [model_data] = spark.read.parquet(path).toArrow().to_struct_array()
    if model_data["layout"].as_py() != _LAYOUT:
        raise ValueError(
            f"the model in {path} was fitted on other features; train it again"
        )
    factors = np.stack([factor.values.to_numpy() for factor in model_data["factors"]])
    return QualityModel(
        FactorizationMachine(model_data["bias"].as_py(), factors),
        tuple(model_data["metadata"].as_py()),
    )


def features(texts: pa.Array, categories: pa.Array) -> SparseRows:
    """Build a sparse feature vector from each text and its list of metadata buckets."""
    n_docs = len(texts)
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = pc.dictionary_encode(words)
    doc_idx = parent_indices(offsets)
    n_words = np.diff(offsets)
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    buckets = (hash_strings(encoded.dictionary) % WORD_BUCKETS).astype(np.int64)[
        word_ids
    ]
    keys, counts = np.unique(doc_idx * WORD_BUCKETS + buckets, return_counts=True)
    word_rows = keys // WORD_BUCKETS

    stats = (
        _byte_shares(texts)
        | _word_statistics(words, word_ids, offsets)
        | _line_statistics(texts)
    )
    scaled_stats = np.clip([stats[name] for name in STATISTICS], 0, 1).T * (KNOTS - 1)
    lower_knots = np.minimum(scaled_stats.astype(np.int64), KNOTS - 2)
    knot_idx = (_KNOT_OFFSET + KNOTS * np.arange(len(STATISTICS)) + lower_knots).ravel()
    upper_weights = (scaled_stats - lower_knots).ravel()
    stat_rows = np.repeat(np.arange(n_docs), len(STATISTICS))

    category_ids = categories.flatten().to_numpy()
    category_rows = np.repeat(np.arange(n_docs), categories.value_lengths().to_numpy())
    rows = np.concatenate([word_rows, category_rows, stat_rows, stat_rows])
    indices = np.concatenate(
        [keys % WORD_BUCKETS, WORD_BUCKETS + category_ids, knot_idx, knot_idx + 1]
    )
    word_weights = np.sqrt(counts / n_words[word_rows])
    values = np.concatenate(
        [word_weights, np.ones(len(category_ids)), 1 - upper_weights, upper_weights]
    )
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        lengths_to_offsets(np.bincount(rows)),
        indices[order],
        values[order].astype(np.float32),
    )


def _clean_labels(labels: DataFrame, label: str) -> DataFrame:
    return (
        labels.select(
            F.col("doc_id").cast("long"), F.col(label).cast("double").alias("label")
        )
        .where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where("label IN (0, 1)")
    )


def _prepare_inputs(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    buckets = [
        F.pmod(
            F.xxhash64(F.lit(name), F.col(name).cast("string")), F.lit(METADATA_BUCKETS)
        )
        for name in metadata
    ]
    return docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        F.array(*buckets).cast("array<long>").alias("categories"),
    )


def _featurize_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def serialize_rows(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        return [row.tobytes() for row in np.split(values, offsets[1:-1])]

    for batch in slice_batches(batches, _SLAB_BYTES):
        rows = features(batch["text"], batch["categories"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "label": batch["label"],
                "index": serialize_rows(rows.index.astype(np.int32), rows.offsets),
                "value": serialize_rows(rows.value, rows.offsets),
            }
        )


def _byte_shares(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the square root of each byte class's fraction, so small fractions get more knots."""
    data, offsets = flatten_strings(texts)
    counts = np.array(
        [
            np.bincount(doc_bytes, minlength=256)
            for doc_bytes in np.split(data, offsets[1:-1])
        ]
    )
    return {
        name: np.sqrt(
            _ratio(counts[:, list(class_bytes)].sum(axis=1), np.diff(offsets))
        )
        for name, class_bytes in _BYTE_CLASSES.items()
    }


def _word_statistics(
    words: pa.Array, word_ids: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    doc_idx = parent_indices(offsets)
    n_words = np.diff(offsets)
    n_docs = len(offsets) - 1
    lengths = pc.binary_length(words).to_numpy()
    vocab_size = int(word_ids.max(initial=0)) + 1
    word_keys, counts = np.unique(doc_idx * vocab_size + word_ids, return_counts=True)
    max_counts = np.zeros(n_docs, np.int64)
    np.maximum.at(max_counts, word_keys // vocab_size, counts)
    bigram_keys = (
        (doc_idx[1:] * vocab_size + word_ids[1:]) * vocab_size + word_ids[:-1]
    )[doc_idx[1:] == doc_idx[:-1]]
    return {
        "words": np.log2(1 + n_words) / 14,
        "word_length": np.log2(
            1 + _ratio(np.bincount(doc_idx, lengths, n_docs), n_words)
        )
        / 5,
        "distinct_words": _ratio(
            np.bincount(word_keys // vocab_size, minlength=n_docs), n_words
        ),
        "commonest_word": np.sqrt(_ratio(max_counts, n_words)),
        "distinct_pairs": _ratio(
            _count_distinct_per_doc(bigram_keys, vocab_size * vocab_size, n_docs),
            n_words - 1,
        ),
        "short_words": _ratio(np.bincount(doc_idx, lengths <= 3, n_docs), n_words),
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    doc_lines = pc.split_pattern(texts, "\n")
    n_docs = len(texts)
    lines = pc.ascii_trim_whitespace(doc_lines.flatten())
    non_empty = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(pa.array(non_empty))
    doc_idx = parent_indices(doc_lines.offsets.to_numpy())[non_empty]
    data, offsets = flatten_strings(lines)
    n_lines = np.bincount(doc_idx, minlength=n_docs)
    stride = len(lines) + 1
    line_keys = doc_idx * stride + pc.dictionary_encode(lines).indices.to_numpy()
    n_bytes = np.bincount(doc_idx, np.diff(offsets), n_docs)
    ends_sentence = np.isin(data[offsets[1:] - 1], list(b".!?"))
    return {
        "line_length": np.log2(1 + _ratio(n_bytes, n_lines)) / 14,
        "distinct_lines": _ratio(
            _count_distinct_per_doc(line_keys, stride, n_docs), n_lines
        ),
        "closed_lines": _ratio(np.bincount(doc_idx, ends_sentence, n_docs), n_lines),
    }


def _count_distinct_per_doc(keys: np.ndarray, stride: int, n_docs: int) -> np.ndarray:
    """Count distinct keys per document, where document d's key range starts at ``d * stride``."""
    distinct_keys, _ = np.unique(keys, return_counts=True)
    return np.bincount(distinct_keys // stride, minlength=n_docs)


def _ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)
