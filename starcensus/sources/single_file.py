"""Concatenate Parquet part files into a single file.

A Parquet file consists of row groups and a footer that records their offsets, so part files can be
concatenated without decoding any rows. Each task copies one part to its assigned offset in the
output file, and the driver handles only the footers. This requires a mounted file system that
supports concurrent writes to the same file.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Row, SparkSession

_MAGIC = b"PAR1"
_LENGTH_BYTES = 4
_COPY_BYTES = 2**22


def concat_parquet_files(
    spark: SparkSession, parts: Sequence[str], target: str
) -> None:
    """Concatenate one or more parts with the same schema, in order, into the new file ``target``.

    All paths must be on a mount shared by the executors. Copy tasks are idempotent, so retries are
    safe. The footer is written last, so readers reject an incomplete file.
    """
    sizes, footers = zip(*map(_read_footer, parts))
    *start_offsets, footer_offset = accumulate(sizes, initial=len(_MAGIC))
    with open(target, "xb") as file:
        file.write(_MAGIC)
        file.truncate(footer_offset)
    _place_parts(spark, list(zip(parts, sizes, start_offsets)), target)
    footer = _merge_footers(spark, footers, start_offsets)
    with open(target, "r+b") as file:
        file.seek(footer_offset)
        file.write(footer + len(footer).to_bytes(_LENGTH_BYTES, "little") + _MAGIC)
        file.flush()
        os.fsync(file)


def _read_footer(path: str) -> tuple[int, bytes]:
    """Return the byte count between the leading magic bytes and the footer, and the footer."""
    with open(path, "rb") as file:
        footer_end = file.seek(-_LENGTH_BYTES - len(_MAGIC), os.SEEK_END)
        footer_length = int.from_bytes(file.read(_LENGTH_BYTES), "little")
        if file.read() != _MAGIC:
            raise ValueError(f"{path} is not a plain Parquet file")
        return file.seek(footer_end - footer_length) - len(_MAGIC), file.read(
            footer_length
        )


def _place_parts(
    spark: SparkSession, places: list[tuple[str, int, int]], target: str
) -> None:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def copy_part(task: Row) -> None:
        path, size, start_offset = places[task.id]
        with open(path, "rb") as part_file, open(target, "r+b") as target_file:
            part_file.seek(len(_MAGIC))
            target_file.seek(start_offset)
            for bytes_copied in range(0, size, _COPY_BYTES):
                target_file.write(part_file.read(min(_COPY_BYTES, size - bytes_copied)))
            target_file.flush()
            os.fsync(target_file)

    spark.range(len(places), numPartitions=len(places)).foreach(copy_part)


def _merge_footers(
    spark: SparkSession, footers: Sequence[bytes], starts: Sequence[int]
) -> bytes:
    java = spark._jvm.java
    parquet_util = spark._jvm.org.apache.parquet.format.Util
    row_groups, num_rows = java.util.ArrayList(), 0
    for footer, start_offset in zip(footers, starts):
        metadata = parquet_util.readFileMetaData(java.io.ByteArrayInputStream(footer))
        num_rows += metadata.getNum_rows()
        for row_group in metadata.getRow_groups().toArray():
            _shift_row_group_offsets(row_group, start_offset - len(_MAGIC))
            row_groups.add(row_group)
    buffer = java.io.ByteArrayOutputStream()
    parquet_util.writeFileMetaData(
        metadata.setRow_groups(row_groups).setNum_rows(num_rows), buffer
    )
    return bytes(buffer.toByteArray())


def _shift_row_group_offsets(row_group, delta: int) -> None:
    """Shift a row group's offsets by ``delta``. Drop its page indexes, which hold stale offsets."""
    row_group.setFile_offset(row_group.getFile_offset() + delta).unsetOrdinal()
    for chunk in row_group.getColumns().toArray():
        chunk.unsetOffset_index_offset()
        chunk.unsetOffset_index_length()
        chunk.unsetColumn_index_offset()
        chunk.unsetColumn_index_length()
        metadata = chunk.getMeta_data()
        metadata.setData_page_offset(metadata.getData_page_offset() + delta)
        if metadata.isSetDictionary_page_offset():
            metadata.setDictionary_page_offset(
                metadata.getDictionary_page_offset() + delta
            )
        if metadata.isSetBloom_filter_offset():
            metadata.setBloom_filter_offset(metadata.getBloom_filter_offset() + delta)
