from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starcensus.llm import decontamination
from starcensus.sources.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
)

BENCHMARK_TEXT = generate_text(999, 40, 10**6)
FOOTER = "the same made-up footer stands under many documents"


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write a corpus where documents 0-39 are clean and the pipeline should remove all other rows."""
    data_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = [
        f"{generate_text(n, 300, 10**6)}\n{FOOTER}{n % 10}" for n in range(40)
    ]
    uppercase_texts = [generate_text(n, 100, 10**6).upper() for n in range(40, 80)]
    rows = [
        *enumerate([*clean_texts, *uppercase_texts, *EDGE_CASE_TEXTS]),
        (100, clean_texts[1]),
        (101, clean_texts[2].replace(" ", "\n", 9)),
        (102, f"{generate_text(102, 80, 10**6)} {BENCHMARK_TEXT}"),
        (3, clean_texts[3]),
        (None, clean_texts[4]),
    ]
    extra_columns = {
        "source": F.expr("nullif(string(doc_id % 3), '0')"),
        "n_chars": F.lit(0).cast("long"),
    }
    labels = [(n, int(n < 40)) for n in range(80)]
    for name, df in {
        "documents": make_documents(spark, rows).withColumns(extra_columns),
        "labels": table(spark, labels, "doc_id long, quality int"),
        "benchmark": table(spark, [(0, BENCHMARK_TEXT)], "item_id long, text string"),
    }.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes, extra_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
        ids = [row.doc_id for row in docs.collect()]
        for clean_id in range(40):
            ids.remove(clean_id)
        extra_ids_by_stage.append(set(ids))
    assert extra_ids_by_stage == [{None, 3, 100, 101, 102}, {3, 101, 102}, {102}, set()]


def test_pipeline_outputs_stream_of_clean_documents(spark, corpus_dir):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert sorted(row.position for row in rows) == list(range(len(rows)))
    assert {row.doc_id for row in rows} == set(range(40))
    assert {row.doc_id for row in rows if FOOTER in row.text} == {0}
    assert all(row.n_chars == len(row.text) for row in rows)
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def test_detects_benchmark_leak_when_middle_line_is_deduplicated(spark, tmp_path):
    first, middle, last = (
        generate_text(900 + n, length, 10**6) for n, length in enumerate((10, 35, 5))
    )
    item_text = f"{first}\n{middle}\n{last}"
    benchmark = table(spark, [(0, item_text)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [
        f"{generate_text(n, 80, 10**6)} {leaked_text} {generate_text(n + 10, 80, 10**6)}"
        for n, leaked_text in enumerate([item_text, item_text, ""])
    ]
    docs = make_documents(spark, enumerate(texts)).withColumn("source", F.lit("web"))
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.where(F.col("text").contains(middle)).count() <= 1
    assert [row.doc_id for row in docs.collect()] == [2]


def test_latent_space_is_fitted_on_all_passages(spark, corpus_dir, monkeypatch):
    svd_row_counts = []
    original_svd = decontamination.randomized_svd

    def spy_svd(rows, terms, rank):
        svd_row_counts.append(rows.count())
        return original_svd(rows, terms, rank)

    monkeypatch.setattr(decontamination, "randomized_svd", spy_svd)
    # Replace every fifth word so that only latent-space matching can detect the benchmark item.
    paraphrase = " ".join(
        word if n % 5 else "other" for n, word in enumerate(BENCHMARK_TEXT.split())
    )
    docs = make_documents(
        spark, enumerate([*(generate_text(n, 1616) for n in range(300)), paraphrase])
    )
    decontaminated_df = corpus_pipeline.remove_benchmark_leaks(spark, docs, corpus_dir)
    assert {row.doc_id for row in decontaminated_df.select("doc_id").collect()} == set(
        range(300)
    )
    # Expect 100 passages per long text, two for the paraphrase, and one row for the benchmark item.
    assert svd_row_counts == [300 * 100 + 2 + 1]


@pytest.mark.parametrize(("given", "is_updated"), [(0, True), ("mine", False)])
def test_line_dedup_stage_drops_near_duplicates_and_low_quality_fragments(
    spark, given, is_updated
):
    lines = [generate_text(n, 60, 10**6) for n in range(14)]
    texts = [
        lines[:10],
        [*lines[:9], lines[10]],
        [lines[0], generate_text(20, 49, 10**6)],
        [lines[0], " ".join([generate_text(21, 30, 10**6)] * 2)],
        [lines[0], lines[11]],
        ["short, but whole"],
    ]
    docs = make_documents(spark, enumerate(map("\n".join, texts))).withColumn(
        "n_chars", F.lit(given)
    )
    deduped_df = corpus_pipeline.remove_repeated_lines(spark, docs, "")
    rows = sorted(deduped_df.collect())
    assert [row.doc_id for row in rows] == [
        0,
        4,
        5,
    ] and deduped_df.dtypes == docs.dtypes
    assert rows[1].n_chars == (len(lines[11]) if is_updated else given)


def test_all_stages_handle_empty_input(spark, corpus_dir):
    empty_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").limit(0)
    assert all(
        stage(spark, empty_df, corpus_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
