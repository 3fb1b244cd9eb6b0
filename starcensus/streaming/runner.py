"""Run streaming queries that merge each micro-batch into a table folder.

Spark's checkpoint tracks which files were read, and may replay the last batch after a crash.
Every batch handler in this package is idempotent: it skips rows it has already applied, and
commits its state and output as one version. Together this gives exactly-once processing.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starcensus.schemas import CRAWL_WINDOWS, REPOS, Table
from starcensus.sources.catalog import Catalog
from starcensus.sources.landing import stream_landed
from starcensus.sources.scratch import materialize, temporary_scratch
from starcensus.sources.tables import TableFolder

POLL_INTERVAL_S = 15
RETENTION_S = 6 * 3600

CHECKPOINTS = "checkpoints"

# Batch size limit, in bytes per core and second of the time budget. It is well below a core's
# throughput, so the batch in flight at the deadline overruns the budget only slightly.
_BATCH_BYTES_PER_CORE_S = 4096


@dataclass(frozen=True, kw_only=True)
class StreamOptions:
    """Source, trigger and retention options for a stream.

    By default a stream stops once the available files are consumed. With ``follow`` it polls for new
    ones every ``poll_s`` seconds. ``max_runtime_s`` stops it early, after the in-flight batch; a
    backlog is then split into batches sized for that budget, unless ``files_per_batch`` is set.

    A stream deletes the versions it wrote once they have been superseded for ``retain_s`` seconds,
    so its folder does not grow with every batch. Readers must finish within that period.

    ``max_lateness`` lets a crawl assume that no row arrives more than that far behind the highest
    ``seq``, so it can drop state for older rows; see ``jobs.sealing``. Other streams ignore it.
    """

    follow: bool = False
    poll_s: float = POLL_INTERVAL_S
    max_runtime_s: float | None = None
    files_per_batch: int | None = None
    file_format: str = "parquet"
    retain_s: float = RETENTION_S
    max_lateness: int | None = None

    def read(self, spark: SparkSession, path: str, table: Table) -> DataFrame:
        core_seconds = (self.max_runtime_s or 0) * spark.sparkContext.defaultParallelism
        limits = self.files_per_batch, math.ceil(core_seconds * _BATCH_BYTES_PER_CORE_S)
        return stream_landed(spark, path, table, self.file_format, *limits)


DEFAULT_STREAM_OPTIONS = StreamOptions()


def run_foreach_batch(
    name: str,
    stream: DataFrame,
    state: TableFolder,
    process_batch: Callable[[DataFrame], None],
    options: StreamOptions,
    decode: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch, optionally decoded, and block until the stream ends."""
    batch_lock = threading.Lock()

    def on_batch(batch: DataFrame, _batch_id: int) -> None:
        with batch_lock, temporary_scratch(state.spark):
            # Handlers read a batch several times and need the main session's adaptive execution.
            process_batch(materialize(decode(batch) if decode else batch, state.spark))
            state.reclaim(options.retain_s)

    polling_trigger = {"processingTime": f"{round(options.poll_s * 1000)} milliseconds"}
    query = (
        stream.writeStream.option(
            "checkpointLocation", state.folder.path(f"{CHECKPOINTS}/{name}")
        )
        .trigger(**(polling_trigger if options.follow else {"availableNow": True}))
        .foreachBatch(on_batch)
        .start()
    )
    try:
        query.awaitTermination(options.max_runtime_s or None)
    finally:
        # Wait for the in-flight batch to commit. Any later batch is cancelled and replayed on restart.
        with batch_lock:
            pass
        query.stop()


def open_stream_state(spark: SparkSession, catalog_dir: str, state_dir: str) -> Catalog:
    """Open a stream's state folder, initializing it with a catalog snapshot on the first run.

    Imported tables are immutable and are read in place. Versioned tables are copied, because their
    versions may be reclaimed.
    """
    if not TableFolder(spark, state_dir).version:
        catalog = Catalog.existing(spark, catalog_dir)
        tables = [REPOS, CRAWL_WINDOWS]
        if any(map(catalog.is_current, tables)):
            catalog.copy(state_dir, tables)
        else:
            catalog.branch(state_dir)
    return Catalog(spark, state_dir)
