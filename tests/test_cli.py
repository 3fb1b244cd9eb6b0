from __future__ import annotations

import json
import shlex

import pytest

from starcensus.cli import main
from starcensus.schemas import REPOS, SEARCH_HITS, WINDOW_MARKS
from tests.rows import (
    make_enrichment_attempt,
    make_search_hit,
    make_search_item,
    write_landing_file,
    make_leaf_window,
    make_search_page,
    repo,
    write_parquet,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns parsed stdout lines."""

    def run_command(command: str) -> list:
        main(shlex.split(command.replace("@", f"{tmp_path}/")), spark)
        stdout_lines = capsys.readouterr().out.splitlines()
        return [
            json.loads(line) if line.startswith("{") else line for line in stdout_lines
        ]

    return run_command


def test_end_to_end_from_landing_files_to_search(run, tmp_path):
    search_page = make_search_page(
        1,
        [make_search_item(1, stargazers_count=12, topics=["web"]), make_search_item(2)],
    )
    write_landing_file(
        tmp_path / "landing", [search_page, make_enrichment_attempt(2, "o/r1")]
    )
    assert run("migrate --catalog @catalog")[0]["total_repos"] == 0
    assert run("enumerate --landing @landing --catalog @catalog")[0]["pending"] == 2
    assert (
        run("enrich --landing @landing --catalog @catalog --limit 1")[0]["stamped"] == 1
    )
    assert run("sql 'SELECT max(stars) AS most FROM repos' --catalog @catalog") == [
        {"most": 12}
    ]
    assert run("query topic_counts --data @catalog")[0]["topic"] == "web"
    assert run("export-index --catalog @catalog --out @index") == run(
        "release --out @index"
    )
    (result,) = run("search --index @index --text R1 --topic web")
    assert (result["full_name"], result["total"]) == ("o/r1", 1)
    assert "total" not in run("search --index @index --text R1 --no-total")[0]
    assert len(run("superseded --folder @catalog")) >= 2
    assert run("compact --catalog @catalog --into @compact")[0]["stored_rows"] == 2
    assert (
        len(run("compact-log --landing @landing --catalog @compact --into @archive"))
        == 2
    )


def test_merge_and_stream_commands(run, tmp_path):
    write_parquet(tmp_path / "other", REPOS, [repo(1)])
    write_landing_file(tmp_path / "hits", [make_search_hit(1, 2)], SEARCH_HITS)
    write_landing_file(
        tmp_path / "marks",
        [make_leaf_window(10, 14, mark_id=1), make_leaf_window(15, 19, mark_id=2)],
        WINDOW_MARKS,
    )
    assert (
        run("merge-catalog --other @other --catalog @catalog")[0]["core_from"]
        == "other"
    )
    assert {"action": "inserted", "count": 1} in run(
        "merge-hits --hits @hits --catalog @catalog"
    )
    assert run("merge-marks --marks @marks --catalog @catalog")[0]["windows_done"] == 2
    assert run("complete-subtrees --catalog @catalog --last-day 2026-06-30") == [
        {"added": 1}
    ]
    run("stream-crawl-progress --marks @marks --catalog @catalog --state @state")
    assert run("show progress --folder @state")[0]["windows_done"] == 2


@pytest.mark.parametrize(
    "line",
    [
        "stats --catalog @nowhere",
        "publish --catalog @nowhere --out @site",
        "search --index @nowhere",
        "resume --catalog @catalog --last-day 2001-01-01",
    ],
)
def test_invalid_input_exits_with_error_message(run, capsys, line):
    with pytest.raises(SystemExit, match="1"):
        run(line)
    assert capsys.readouterr().err.startswith("starcensus: ")
