"""Compare each named query with its reference SQL on sample, edge-case and empty data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from starcensus.operators import joins
from starcensus.plans.registry import load_expected_sql, discover_queries
from tests.compare import assert_matches_sql, physical_plan

QUERIES = discover_queries()
EXPECTED_SQL = load_expected_sql()

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


@pytest.fixture(scope="module", autouse=True)
def strict_library():
    """Check every write plan for unscalable operators, and salt hot keys even in small tables."""

    def with_plan_check(write):
        def checked_write(writer, *args, **options):
            assert not UNSCALABLE_PLAN_PATTERN.search(physical_plan(writer._df))
            return write(writer, *args, **options)

        return checked_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "insertInto"):
            patch.setattr(
                DataFrameWriter, name, with_plan_check(getattr(DataFrameWriter, name))
            )
        patch.setattr(joins, "MIN_HOT_ROWS", 50)
        patch.setattr(joins, "PROBE_FRACTION", 0.5)
        yield


def make_query_checker(session, data_dir):
    def check(name: str) -> None:
        result = QUERIES[name](session, str(data_dir))
        assert not UNSCALABLE_PLAN_PATTERN.search(physical_plan(result))
        assert_matches_sql(result, EXPECTED_SQL[name], data_dir)

    return check


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_sample_data(request, cases_together, spark, sample_dir, name):
    cases_together(request, make_query_checker(spark, sample_dir))


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_edge_case_data_in_many_partitions(
    request, cases_together, cluster, odd_dir, name
):
    cases_together(request, make_query_checker(cluster, odd_dir))


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_empty_tables(request, cases_together, spark, empty_dir, name):
    cases_together(request, make_query_checker(spark, empty_dir))


def test_missing_data_directory_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        QUERIES["top_repos"](spark, str(tmp_path / "nowhere"))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("top_repos", "TakeOrderedAndProject(limit=1000"),
        ("top_repos", "GreaterThanOrEqual(stars,"),
        ("topic_counts", "ReadSchema: struct<stars:int,topics:string>"),
        ("language_distribution", "ReadSchema: struct<stars:int,language:string>"),
        ("select_population", "GreaterThanOrEqual(stars,10)"),
        ("facet_rankings", "row_number(), 40, Partial"),
        ("drain_windows", "row_number(), 1000, Partial"),
    ],
)
def test_plans_use_column_pruning_and_pushdown(spark, sample_dir, name, expected):
    assert expected in physical_plan(QUERIES[name](spark, str(sample_dir)))
