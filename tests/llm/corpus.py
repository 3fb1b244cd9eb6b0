"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcensus.llm.queries import expected_sql
from tests.compare import assert_same_rows, physical_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "É ü ß 😀 日本語\x00",
    "a\n\na\n",
    "x" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "variant",
    "lines",
    "kept",
    "positions",
    "lane",
    "size",
    "nth",
    "a.b",
]


def table(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    docs = table(spark, rows, "doc_id long, text string")
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    syllables = "ka lo mi ne su ta ri po da ve".split()
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def tokenize(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(df))


def assert_equals_sql(report: DataFrame, query_name: str, data_dir) -> None:
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark", "conversations"):
            if Path(data_dir, f"{view}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'"
                )
        expected = connection.sql(expected_sql(query_name))
        assert_same_rows(
            report.select(*expected.columns).collect(), expected.fetchall()
        )
