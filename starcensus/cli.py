"""The command line: ``python -m starcensus COMMAND``. Results are printed as JSON lines."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcensus.jobs import (
    archive,
    crawl,
    deploy,
    enrichment,
    follow_up,
    listing,
    maintenance,
    publish,
    refresh,
    sealing,
    search_index,
    shards,
)
from starcensus.jobs.replaying import SEALED_SEQ_KEY
from starcensus.operators.search import RESULT_PAGE_SIZE
from starcensus.operators.summaries import catalog_stats
from starcensus.plans.registry import discover_queries
from starcensus.schemas import REPOS
from starcensus.scope import BAND_EDGES, FIRST_DAY, RESULT_CAP, STAR_CEILING, Scope
from starcensus.session import build_session
from starcensus.sources.catalog import Catalog
from starcensus.sources.versions import current_release
from starcensus.streaming import ingest, monitors, sightings
from starcensus.streaming.runner import POLL_INTERVAL_S, RETENTION_S, StreamOptions

Args = argparse.Namespace

OPTIONS = {
    "--catalog": {"required": True, "help": "the catalog folder"},
    "--landing": {"required": True, "help": "the folder of landed responses"},
    "--hits": {"required": True, "help": "the folder of decoded sightings"},
    "--marks": {"required": True, "help": "the folder of checkpoint writes"},
    "--other": {"required": True, "help": "the catalog folder to merge in"},
    "--state": {
        "required": True,
        "help": "the folder for the stream's state and results",
    },
    "--folder": {
        "required": True,
        "help": "a catalog, or the state folder of a stream",
    },
    "--out": {"required": True, "help": "the folder to publish to"},
    "--site": {"required": True, "help": "the folder that a static host serves"},
    "--deploy": {
        "action": "store_true",
        "help": "serve the release from data/ in the out folder",
    },
    "--unmerged-marks": {"help": "a folder of checkpoint writes to take into account"},
    "--index": {
        "required": True,
        "help": "a folder written by export-index or publish",
    },
    "--data": {
        "required": True,
        "help": "a catalog folder, with further tables as NAME.parquet",
    },
    "--save": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
    "--format": {
        "choices": ["parquet", "json"],
        "default": "parquet",
        "help": "of landed files",
    },
    "--restore-repos": {"help": "a stored repository table to start from"},
    "--restore-windows": {"help": "a stored checkpoint table to start from"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the time to record (default: now)",
    },
    "--min-stars": {"type": int, "default": BAND_EDGES[0]},
    "--max-stars": {"type": int, "default": 0, "help": "0 for no limit"},
    "--first-day": {"type": date.fromisoformat, "default": FIRST_DAY},
    "--last-day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "last creation day",
    },
    "--cap": {"type": int, "default": RESULT_CAP, "help": "most rows in a window"},
    "--parts": {
        "type": int,
        "default": 256,
        "help": "a shard holds at most 1/PARTS of the rows",
    },
    "--limit": {
        "type": int,
        "default": 0,
        "help": "pending repositories to take; 0 for all",
    },
    "--until-seq": {"type": int, "help": "stop after this log row"},
    "--max-lateness": {
        "type": int,
        "help": "forget log rows further behind the greatest seq",
    },
    "--skip-listing": {"action": "store_true"},
    "--skip-enrichment": {"action": "store_true"},
    "--keep-stages": {
        "action": "store_true",
        "help": "keep the versions between the stages",
    },
    "--text": {
        "default": "",
        "help": "a phrase in the name, the description or a topic",
    },
    "--language": {"default": ""},
    "--topic": {
        "action": "append",
        "default": [],
        "help": "a required topic; may be repeated",
    },
    "--top": {"type": int, "default": RESULT_PAGE_SIZE, "help": "matches to return"},
    "--no-total": {
        "action": "store_true",
        "help": "stop reading as soon as the page is full",
    },
    "--into": {"required": True, "help": "a new folder to write to"},
    "--since": {
        "type": int,
        "default": 0,
        "help": "the catalog version that the copy has",
    },
    "--retain": {
        "type": float,
        "default": RETENTION_S,
        "help": "seconds to keep superseded versions",
    },
    "--follow": {"action": "store_true", "help": "keep waiting for new files"},
    "--poll": {
        "type": float,
        "default": POLL_INTERVAL_S,
        "help": "seconds between looks for new files",
    },
    "--max-runtime": {"type": float, "help": "stop cleanly after this many seconds"},
    "--files-per-batch": {"type": int},
    "statement": {"help": "Spark SQL over the views repos and crawl_windows"},
    "table": {"help": "the table's name"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}

_SCOPE_OPTIONS = "--min-stars --max-stars --first-day --last-day"
_STREAM_OPTIONS = "--follow --poll --max-runtime --files-per-batch --retain --format"

# Each stream, and the folders that it takes, in order.
STREAMS = {
    ingest.stream_enumerate: "landing catalog",
    ingest.stream_enrich: "landing catalog",
    ingest.stream_crawl: "landing catalog",
    ingest.stream_catalog_changes: "landing catalog",
    ingest.stream_crawl_frontier: "landing catalog",
    sightings.stream_facet_totals: "hits catalog state",
    sightings.stream_top_repos: "hits catalog state",
    sightings.stream_band_crossings: "hits state",
    monitors.stream_fetch_rates: "landing state",
    monitors.stream_failing_names: "landing state",
    monitors.stream_enrichment_lag: "hits landing state",
    monitors.stream_crawl_progress: "marks catalog state",
}
_CRAWL_STREAMS = (ingest.stream_crawl, ingest.stream_catalog_changes)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    args.as_of = vars(args).get("as_of") or datetime.now(timezone.utc)
    try:
        result = args.run(spark or build_session(args.master, dict(args.conf)), args)
    except (AnalysisException, FileNotFoundError, FileExistsError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if not isinstance(result, DataFrame):
        print(result)
    elif vars(args).get("save"):
        result.write.parquet(args.save)
    else:
        as_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        with suppress(BrokenPipeError):  # the reader, such as head, has had enough
            for (line,) in result.select(as_json).toLocalIterator():
                print(line)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starcensus", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf", action="append", default=[], type=_setting, metavar="KEY=VALUE"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str, run: Callable[[SparkSession, Args], object], options: str
    ) -> None:
        summary = run.__doc__.splitlines()[0]
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=run)
        for option in options.split():
            command.add_argument(option, **OPTIONS[option])

    add("migrate", _migrate, "--catalog --restore-repos --restore-windows")
    add("enumerate", _enumerate, "--landing --catalog --format")
    add("enrich", _enrich, "--landing --catalog --limit --format")
    add("crawl", _crawl, "--landing --catalog --until-seq --format --max-lateness")
    add("seal", _seal, "--catalog --until-seq")
    add("checkpoint", _checkpoint, "--landing --catalog --format")
    add("report-runs", _report_runs, "--landing --catalog --format --save")
    add(
        "plan-top-up",
        _plan_top_up,
        f"--catalog --out {_SCOPE_OPTIONS} --unmerged-marks",
    )
    add("check-presence", _check_presence, "--landing --hits --catalog --out --format")
    add("resume", _resume, f"--catalog {_SCOPE_OPTIONS} --cap --as-of")
    add("complete-subtrees", _complete_subtrees, f"--catalog {_SCOPE_OPTIONS} --as-of")
    add("merge-hits", _merge_hits, "--hits --catalog")
    add("merge-marks", _merge_marks, "--marks --catalog")
    add("merge-catalog", _merge_catalog, "--other --catalog")
    add("publish", _publish, "--catalog --out --as-of")
    add("deploy", _deploy, "--catalog --site --as-of")
    add(
        "refresh",
        _refresh,
        """--landing --catalog --out --as-of --restore-repos --restore-windows
        --skip-listing --skip-enrichment --deploy --keep-stages --format""",
    )
    add("export-index", _export_index, "--catalog --out")
    add("serve-index", _serve_index, "--catalog --site")
    add("export-shards", _export_shards, f"--catalog --out {_SCOPE_OPTIONS} --parts")
    add("release", _release, "--out")
    add("search", _search, "--index --text --language --topic --top --no-total")
    add("stats", _stats, "--catalog")
    add("sql", _sql, "statement --catalog --save")
    add("query", _query, "name --data --save")
    add("show", _show, "table --folder --save")
    add("changes", _changes, "--catalog --since --save")
    add("compact", _compact, "--catalog --into")
    add("compact-log", _compact_log, "--landing --catalog --into --format")
    add("superseded", _superseded, "--folder")
    for stream, folders in STREAMS.items():
        options = " ".join(f"--{folder}" for folder in folders.split())
        if stream in _CRAWL_STREAMS:
            options += " --max-lateness"
        add(
            stream.__name__.replace("_", "-"),
            _make_stream_command(stream, folders),
            f"{options} {_STREAM_OPTIONS}",
        )
    return parser


def _migrate(spark: SparkSession, args: Args) -> DataFrame:
    """Create a catalog, or bring one to the current schema."""
    Catalog(spark, args.catalog).restore(args.restore_repos, args.restore_windows)
    maintenance.migrate_catalog(spark, args.catalog)
    return _stats(spark, args)


def _enumerate(spark: SparkSession, args: Args) -> DataFrame:
    """Upsert the repositories of landed search pages."""
    listing.enumerate_catalog(spark, args.landing, args.catalog, args.format)
    return _stats(spark, args)


def _enrich(spark: SparkSession, args: Args) -> DataFrame:
    """Fill pending repositories from landed metadata."""
    run = enrichment.enrich_catalog(
        spark, args.landing, args.catalog, args.limit, args.format
    )
    return run.report()


def _crawl(spark: SparkSession, args: Args) -> DataFrame:
    """Apply pages and metadata together, in their order of arrival."""
    catalog = crawl.crawl_catalog(
        spark,
        args.landing,
        args.catalog,
        args.until_seq,
        args.format,
        args.max_lateness,
    )
    return crawl.crawl_report(catalog)


def _seal(spark: SparkSession, args: Args) -> str:
    """Declare that all log rows up to one have landed, and forget what replaying them takes."""
    catalog = sealing.seal_crawl(spark, args.catalog, args.until_seq)
    return json.dumps({SEALED_SEQ_KEY: catalog.progress.get(SEALED_SEQ_KEY)})


def _checkpoint(spark: SparkSession, args: Args) -> DataFrame:
    """Checkpoint the windows that landed pages finish."""
    listing.checkpoint_listing(spark, args.landing, args.catalog, args.format)
    return _stats(spark, args)


def _report_runs(spark: SparkSession, args: Args) -> DataFrame:
    """Show what each landed run that was not crawled yet does to the catalog."""
    return crawl.report_runs(spark, args.landing, args.catalog, args.format).orderBy(
        "run_id"
    )


def _plan_top_up(spark: SparkSession, args: Args) -> DataFrame:
    """Write a work list of what no finished window covers."""
    gaps = follow_up.plan_top_up(
        spark, args.catalog, args.out, _build_scope(args), args.unmerged_marks
    )
    return gaps.selectExpr(
        "count(*) AS gaps", "coalesce(sum(known_repos), 0) AS known_repos"
    )


def _check_presence(spark: SparkSession, args: Args) -> DataFrame:
    """Write a list of the repositories that a full relisting of their window lacked."""
    statuses = follow_up.check_presence(
        spark, args.landing, args.hits, [args.catalog], args.out, args.format
    )
    return statuses.groupBy("status").count()


def _resume(spark: SparkSession, args: Args) -> DataFrame:
    """Split, drain and checkpoint the unfinished windows."""
    listing.resume_enumeration(spark, args.catalog, _build_scope(args), args.as_of)
    return _stats(spark, args)


def _complete_subtrees(spark: SparkSession, args: Args) -> DataFrame:
    """Add the missing interior checkpoints."""
    added = maintenance.record_completed_subtrees(
        spark, args.catalog, _build_scope(args), args.as_of
    )
    return added.selectExpr("count(*) AS added")


def _merge_hits(spark: SparkSession, args: Args) -> DataFrame:
    """Upsert sightings that landed already decoded."""
    return (
        maintenance.merge_hits(spark, args.hits, args.catalog).groupBy("action").count()
    )


def _merge_marks(spark: SparkSession, args: Args) -> DataFrame:
    """Merge later checkpoint writes."""
    maintenance.merge_checkpoint_writes(spark, args.marks, args.catalog)
    return _stats(spark, args)


def _merge_catalog(spark: SparkSession, args: Args) -> DataFrame:
    """Take the fresher parts of another catalog."""
    other = Catalog.existing(spark, args.other).repos()
    merged = maintenance.merge_other_catalog(spark, other, args.catalog)
    return merged.groupBy("core_from", "eco_from").count()


def _publish(spark: SparkSession, args: Args) -> str:
    """Write the site's summaries and search index, and print their folder."""
    return publish.publish_site(spark, args.catalog, args.out, args.as_of).path()


def _deploy(spark: SparkSession, args: Args) -> str:
    """Build a release, serve it under fixed names, and print the served folder."""
    deploy.deploy_site(spark, args.catalog, args.site, args.as_of)
    return deploy.get_served_folder(spark, args.site).path()


def _refresh(spark: SparkSession, args: Args) -> str:
    """Restore, migrate, list, enrich and publish, and print the published folder."""
    return refresh.scheduled_refresh(
        spark,
        args.landing,
        args.catalog,
        args.out,
        args.as_of,
        restore_repos=args.restore_repos,
        restore_windows=args.restore_windows,
        skip_listing=args.skip_listing,
        skip_enrichment=args.skip_enrichment,
        deploy=args.deploy,
        keep_stages=args.keep_stages,
        file_format=args.format,
    ).path()


def _export_index(spark: SparkSession, args: Args) -> str:
    """Write the search index, and print its folder."""
    return search_index.export_index(spark, args.catalog, args.out).path()


def _serve_index(spark: SparkSession, args: Args) -> str:
    """Replace a site's search index with one Parquet file, and print its path."""
    return deploy.serve_index(spark, args.catalog, args.site).path(
        search_index.INDEX_NAME
    )


def _export_shards(spark: SparkSession, args: Args) -> str:
    """Write the catalog as size-capped shards, and print their folder."""
    return shards.export_shards(
        spark, args.catalog, args.out, _build_scope(args), args.parts
    ).path()


def _release(spark: SparkSession, args: Args) -> str:
    """Print the folder of the current release, for a deployment to pick up."""
    return current_release(spark, args.out).path()


def _search(spark: SparkSession, args: Args) -> DataFrame:
    """Search an exported index."""
    find = search_index.first_page if args.no_total else search_index.search_index
    return find(spark, args.index, args.text, args.language, args.topic, args.top)


def _stats(spark: SparkSession, args: Args) -> DataFrame:
    """Show a catalog's size and progress."""
    catalog = Catalog.existing(spark, args.catalog)
    return catalog_stats(catalog.repos(), catalog.windows())


def _sql(spark: SparkSession, args: Args) -> DataFrame:
    """Run your own SQL on a catalog."""
    return Catalog.existing(spark, args.catalog).sql(args.statement)


def _query(spark: SparkSession, args: Args) -> DataFrame:
    """Run a named query."""
    return discover_queries()[args.name](spark, args.data)


def _show(spark: SparkSession, args: Args) -> DataFrame:
    """Read a table that a job or a stream keeps, such as quarantine or work_queue."""
    folder = Catalog.existing(spark, args.folder)
    return folder.read(folder.table(args.table))


def _changes(spark: SparkSession, args: Args) -> DataFrame:
    """Show the rows that bring a copy of the catalog up to the current version."""
    catalog = Catalog.existing(spark, args.catalog)
    return crawl.read_changes_since(catalog, args.since).withColumn(
        "version", F.lit(catalog.version)
    )


def _compact(spark: SparkSession, args: Args) -> DataFrame:
    """Write a catalog's live rows and saved progress to a new folder."""
    compacted = archive.compact_catalog(spark, args.catalog, args.into)
    return archive.storage_report(compacted, REPOS, "stars")


def _compact_log(spark: SparkSession, args: Args) -> DataFrame:
    """Archive the landed responses that still count, given the catalog from before them."""
    kept = archive.compact_fetch_log(
        spark, args.landing, args.catalog, args.into, args.format
    )
    return kept.groupBy("source").count()


def _superseded(spark: SparkSession, args: Args) -> str:
    """List the data folders that the current version no longer needs."""
    return "\n".join(Catalog.existing(spark, args.folder).superseded())


def _make_stream_command(
    stream: Callable, folders: str
) -> Callable[[SparkSession, Args], str]:
    def run(spark: SparkSession, args: Args) -> str:
        options = StreamOptions(
            follow=args.follow,
            poll_s=args.poll,
            max_runtime_s=args.max_runtime,
            files_per_batch=args.files_per_batch,
            file_format=args.format,
            retain_s=args.retain,
            max_lateness=vars(args).get("max_lateness"),
        )
        paths = [getattr(args, folder) for folder in folders.split()]
        stream(spark, *paths, options)
        return paths[-1]

    run.__doc__ = stream.__doc__
    return run


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_scope(args: Args) -> Scope:
    return Scope(
        min_stars=args.min_stars,
        max_stars=args.max_stars or STAR_CEILING,
        first_day=args.first_day,
        last_day=args.last_day,
        cap=vars(args).get("cap", RESULT_CAP),
    )
