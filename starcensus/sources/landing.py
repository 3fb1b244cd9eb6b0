"""Batch and streaming readers for landed files with an explicit schema."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcensus.schemas import FETCH_LOG, Table, partition_by_serial
from starcensus.sources.files import Folder
from starcensus.sources.scratch import materialize
from starcensus.sources.tables import TableFolder, Upserts

_FILE_COLUMNS = {
    "reader": "string",
    "path": "string",
    "length": "bigint",
    "modified": "bigint",
}
PROCESSED_FILES = Table(
    "read_files",
    _FILE_COLUMNS,
    key=tuple(_FILE_COLUMNS),
    partition_by=partition_by_serial("modified"),
)

# A malformed body is treated as data and quarantined. A malformed enclosing record is a fetcher
# bug, so fail fast rather than parse it into a row of nulls.
_OPTIONS = {"mode": "FAILFAST"}


def read_landed(
    spark: SparkSession,
    path: str,
    table: Table = FETCH_LOG,
    file_format: str = "parquet",
) -> DataFrame:
    """Read all landed rows from Parquet or JSON Lines files."""
    return spark.read.load(str(path), file_format, table.ddl, **_OPTIONS)


def read_new_files(
    state: TableFolder, reader_name: str, path: str, file_format: str = "parquet"
) -> tuple[DataFrame, Upserts]:
    """Return log rows from a reader's unprocessed files and the upsert that marks them processed.

    The upsert is empty if there are no new files. Files are filtered by modification time rather
    than by name, so a late-arriving file with an old timestamp causes newer files to be reread.
    Readers must tolerate duplicates.
    """
    files_df = state.spark.read.load(str(path), "binaryFile").selectExpr(
        f"'{reader_name}' AS reader",
        "path",
        "length",
        "unix_millis(modificationTime) AS modified",
    )
    log_df = read_landed(state.spark, path, file_format=file_format)
    if not state.is_current(PROCESSED_FILES):
        return log_df, {PROCESSED_FILES: files_df}
    new_files_df = materialize(
        files_df.join(
            state.read(PROCESSED_FILES), list(PROCESSED_FILES.key), "left_anti"
        )
    )
    min_modified_ms = new_files_df.agg(F.min("modified")).first()[0]
    if min_modified_ms is None:
        return FETCH_LOG.empty(state.spark), {}
    modified_filter = (
        f"_metadata.file_modification_time >= timestamp_millis({min_modified_ms})"
    )
    return log_df.where(modified_filter), {PROCESSED_FILES: new_files_df}


def stream_landed(
    spark: SparkSession,
    path: str,
    table: Table = FETCH_LOG,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a landing directory, oldest file first. A single file yields one micro-batch."""
    landing = Folder(spark, path)
    pattern = landing.path()
    if landing.is_file():
        # The file source only accepts directories and globs, so match the file with a glob.
        parent, name = pattern.rsplit("/", 1)
        pattern = parent + "/{" + re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", name) + "}"
    reader = spark.readStream.format(file_format).schema(table.ddl).options(**_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.load(pattern)
