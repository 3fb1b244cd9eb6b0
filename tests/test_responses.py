"""Decoding and judging landed responses. All bodies, damaged or not, are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from starcensus.operators import checkpoints, fetch_stats, queue, responses
from starcensus.schemas import ENRICHMENT_VALUES, FETCH_LOG, REPOS
from tests.compare import physical_plan
from tests.rows import (
    NOON,
    make_enrichment_attempt,
    make_df,
    make_search_item,
    make_search_page,
    repo,
    values,
    make_window_key,
)


def decode_log(spark, log):
    return responses.decode(make_df(spark, FETCH_LOG, log))


def parse_documents(spark, bodies) -> list:
    log = [
        make_enrichment_attempt(seq, "o/r", body=body)
        for seq, body in enumerate(bodies)
    ]
    return responses.documents(decode_log(spark, log)).orderBy("seq").collect()


def test_parses_all_enrichment_fields(spark):
    files = {"security": "S.md", "readme": "R.md", "funding": None, "governance": ""}
    body = {
        "language": "Pyrel",
        "license": "mit",
        "topics": ["ui", None],
        "subscribers_count": 812,
        "tags_count": 44,
        "commit_stats": {
            "total_commits": 9000,
            "total_committers": 310,
            "dds": 0.81,
            "other": [],
        },
        "metadata": {"files": files},
        "scorecard": {"data": {"score": 7.5}},
    }
    (row,) = parse_documents(spark, [body])
    expected = [
        "Pyrel",
        "mit",
        ["ui", ""],
        812,
        9000,
        310,
        0.81,
        44,
        ["readme", "security"],
        7.5,
    ]
    assert [row[name] for name in ENRICHMENT_VALUES] == expected


def test_distinguishes_missing_empty_and_zero_values(spark):
    empty_objects = {
        "commit_stats": {},
        "scorecard": {"data": {}},
        "metadata": {"files": {}},
    }
    missing, empty = parse_documents(
        spark, [{"language": "", "scorecard": {}}, empty_objects | {"topics": []}]
    )
    assert {
        name: missing[name] for name in ENRICHMENT_VALUES if missing[name] is not None
    } == {
        "eco_subscribers": 0,
        "eco_tags_count": 0,
    }
    assert (empty.eco_total_commits, empty.eco_dds, empty.eco_scorecard_score) == (
        0,
        0,
        0,
    )
    assert (empty.eco_topics, empty.eco_files) == ([], None)


def test_dds_accepts_numeric_strings(spark):
    raw_values = [
        0.1234567890123456,
        "0.1234567890123456",
        "",
        None,
        "abc",
        "NaN",
        True,
        [1],
    ]
    rows = parse_documents(
        spark, [{"commit_stats": {"dds": value}} for value in raw_values]
    )
    assert [row.eco_dds for row in rows] == [0.1234567890123456] * 2 + [0, 0] + [
        None
    ] * 4


def test_string_fields_accept_json_literals_only_if_quoted(spark):
    literals = ["5", "-1.5e3", "1e999", "true", "[1]", '{"a":1}']
    quoted = parse_documents(
        spark,
        [{"language": literal, "topics": [literal, None]} for literal in literals],
    )
    assert [row.eco_language for row in quoted] == literals
    templates = [
        '{"language":%s}',
        '{"topics":["a",%s]}',
        '{"metadata":{"files":{"readme":%s}}}',
    ]
    unquoted = parse_documents(
        spark, [template % literal for template in templates for literal in literals]
    )
    assert not any(row.valid for row in unquoted)


def test_body_must_be_single_json_object_matching_schema(spark):
    bodies = [
        None,
        "",
        "null",
        "[{}]",
        "{}{}",
        "{},{}",
        "{}]} x",
        '{"a":1',
        "{'a':1}",
        "<html>",
    ]
    bodies += ['{},{"__seal":0}]}', '{"scorecard":{"data":{"score":"7"}}}']
    bodies += [{"tags_count": invalid_count} for invalid_count in (1.0, "1", "", 2**31)]
    assert not any(row.valid for row in parse_documents(spark, bodies))


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir):
    log = spark.read.parquet(f"{sample_dir}/fetch_log.parquet")
    base_plan = physical_plan(responses.decode(log))
    filtered_plan = physical_plan(
        responses.answers(responses.decode(log)).where("eco_dds > 0.5")
    )
    assert filtered_plan.count("from_json") == base_plan.count("from_json")


def test_sparse_search_item_gets_defaults(spark):
    sparse_item = make_search_item(
        7, language="", pushed_at="0001-01-01T00:00:00Z", license={"spdx_id": None}
    )
    row = responses.sightings(
        decode_log(spark, [make_search_page(0, [sparse_item])])
    ).first()
    assert (row.stars, row.description, row.owner, row.archived) == (0, "", "", False)
    assert (row.language, row.license, row.topics, row.created_at, row.pushed_at) == (
        None,
    ) * 5
    assert row.source_synced_at == NOON


def test_invalid_item_rejects_page_and_probe_yields_no_records(spark):
    single_point_key = make_window_key(10, 10, (date(2020, 1, 1),) * 2)
    log = [
        make_search_page(
            1,
            [
                make_search_item(1),
                make_search_item(2, created_at="2021-02-30T00:00:00Z"),
            ],
        ),
        make_search_page(2, [make_search_item(3)], total=1001),
        make_search_page(
            3, [make_search_item(4)], total=1001, request_key=single_point_key
        ),
        make_search_page(4, [make_search_item(5)], total=1001, page=2),
    ]
    decoded_df = decode_log(spark, log + log)
    assert set(values(responses.sightings(decoded_df), "repo_id")) == {4, 5}
    assert values(responses.rejected(decoded_df), "seq", "body") == [
        (1, log[0]["body"])
    ]


def test_window_is_done_when_all_pages_are_fetched(spark):
    log = [
        make_search_page(
            1, [make_search_item(1), make_search_item(2)], total=250, run_id="complete"
        ),
        make_search_page(2, [make_search_item(2)], page=2, run_id="complete"),
        make_search_page(3, [make_search_item(3)], page=3, run_id="complete"),
        make_search_page(4, [make_search_item(1)], total=250, run_id="gap"),
        make_search_page(5, [make_search_item(3)], page=3, run_id="gap"),
        make_search_page(6, [make_search_item(1)], total=900, run_id="overstated"),
        make_search_page(7, [], page=2, run_id="overstated"),
        make_search_page(8, [make_search_item(1)], total=5000, run_id="probe"),
    ]
    page_summaries = checkpoints.page_outlines(
        responses.get_search_pages(decode_log(spark, log))
    )
    columns = ("run_id", "state", "pages_needed", "fetched", "distinct_ids")
    assert values(checkpoints.window_states(page_summaries), *columns) == [
        ("complete", "done", 3, 4, 3),
        ("gap", "open", 3, 2, 2),
        ("overstated", "done", 2, 1, 1),
        ("probe", "split", None, None, None),
    ]


def test_retry_stats_report_counts_and_backoff_time(spark):
    reset_epoch = int((NOON - datetime(1970, 1, 1)).total_seconds()) + 100
    runs = {
        "exhausted": [520, 520, 520, 520],
        "mixed": [520, (429, {"retry_after_s": 5}), None, 200],
        "not_found": [404],
        "recovered": [520, 520, 200],
        "reset": [(403, {"reset_epoch": reset_epoch}), (403, {"reset_epoch": 1}), 200],
    }
    log = []
    for run_id, run_responses in runs.items():
        for attempt, response in enumerate(run_responses, start=1):
            status, headers = (
                response if isinstance(response, tuple) else (response, {})
            )
            columns = {
                "run_id": run_id,
                "attempt": attempt,
                "fetched_at": NOON,
                **headers,
            }
            log.append(make_enrichment_attempt(len(log), "o/r", status, **columns))
    stats = fetch_stats.retry_stats(make_df(spark, FETCH_LOG, log))
    assert values(stats, *stats.columns) == [
        ("exhausted", 4, 0, 3, 7),
        ("mixed", 1, 1, 3, 9),
        ("not_found", 0, 0, 0, 0),
        ("recovered", 2, 0, 2, 3),
        ("reset", 0, 2, 2, 131),
    ]


def test_queue_excludes_only_current_run_failures(spark):
    repos = make_df(
        spark, REPOS, [repo(1, stars=30), repo(2, stars=20), repo(3, stars=None)]
    )
    log = [
        make_enrichment_attempt(1, "o/r1", 500, run_id="old"),
        make_enrichment_attempt(2, "o/r2", 500, run_id="new"),
    ]
    failures = queue.get_current_run_failures(make_df(spark, FETCH_LOG, log))
    assert values(
        queue.get_next_batch(repos, skip=failures), "position", "repo_id"
    ) == [(1, 1), (2, 3)]
