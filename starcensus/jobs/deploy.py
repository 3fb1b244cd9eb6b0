"""Deploy job: serve a release under the fixed file names that a static site expects.

A release is fully built under ``data/releases/`` before any served file changes. Each file in
``data/`` is then replaced by renaming a staged file, so readers never see a partial write.

``data/repos.parquet`` holds the whole search index, sorted by stars descending, in a single file
that any Parquet reader can query. Multiple tasks write it in parallel. HDFS and object stores allow
only one writer per file, so there it is a manifest of the part files, which stay in their release.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from starcensus.jobs.publish import DOCUMENTS, LIST_DOCUMENTS, publish_site
from starcensus.jobs.search_index import (
    INDEX_NAME,
    index_parts,
    read_index,
    write_index,
)
from starcensus.schemas import SEARCH_INDEX, Table
from starcensus.sources.catalog import Catalog
from starcensus.sources.files import Folder
from starcensus.sources.single_file import concat_parquet_files

# Manifest of the index's part files, by stars descending. Paths are relative to the served folder.
INDEX_PARTS = Table(
    "index_parts",
    {"path": "string", "rows": "bigint", "max_stars": "int", "min_stars": "int"},
)

_SERVED_DIR = "data"
_RELEASES_DIR = "releases"


def deploy_site(
    spark: SparkSession, catalog_dir: str, site_dir: str, as_of: datetime
) -> Folder:
    """Build a release from the catalog, deploy it to the site's ``data/`` folder, and return it.

    A failed build leaves the served files unchanged. ``meta.json`` is replaced last, so its
    timestamp signals that the deployment is complete. Other site files are not modified.
    """
    served = get_served_folder(spark, site_dir)
    release = publish_site(spark, catalog_dir, served.path(_RELEASES_DIR), as_of)
    with served.temporary_subfolder() as path:
        staging = Folder(spark, path)
        if served.mounted_path():
            staged_paths = {INDEX_NAME: _write_single_file_index(release, staging)}
        else:
            staged_paths = {INDEX_NAME: _write_index_manifest(release, served, staging)}
        for name in reversed(DOCUMENTS):
            release.copy(name, staging.path(name))
            staged_paths[name] = staging.path(name)
        for name, staged_path in staged_paths.items():
            served.put_over(staged_path, name)
    return release


def serve_index(spark: SparkSession, catalog_dir: str, site_dir: str) -> Folder:
    """Replace only the site's search index, as a single file, and return the served folder.

    A failed run leaves the served file unchanged. The site must be on a mounted file system.
    """
    served = get_served_folder(spark, site_dir)
    repos = Catalog.existing(spark, catalog_dir).repos()
    if not served.mounted_path():
        raise ValueError(
            f"tasks cannot share a file in {site_dir}; mount it, or deploy the site"
        )
    with served.temporary_subfolder() as path:
        staging = Folder(spark, path)
        write_index(repos, staging)
        served.put_over(_write_single_file_index(staging, staging), INDEX_NAME)
    return served


def get_served_folder(spark: SparkSession, site_dir: str) -> Folder:
    return Folder(spark, Folder(spark, site_dir).path(_SERVED_DIR))


def read_served_index(served: Folder) -> DataFrame:
    """Read the full search index as a client would, from the single file or via the manifest."""
    if served.spark.read.parquet(served.pattern(INDEX_NAME)).columns != list(
        INDEX_PARTS.columns
    ):
        return read_index(served)
    paths = [part.path for part in served.read_table(INDEX_PARTS, INDEX_NAME).collect()]
    return (
        served.read_table(SEARCH_INDEX, *paths)
        if paths
        else SEARCH_INDEX.empty(served.spark)
    )


def read_index_in_file_order(served: Folder) -> DataFrame:
    """Read a single-file index and add each row's 1-based ``position`` in the file."""
    return read_index(served).withColumn("position", F.col("_metadata.row_index") + 1)


def read_served_values(served: Folder) -> DataFrame:
    """Return each served ``text`` and ``number``, by ``file`` and a ``path`` such as ``/0/stars``.

    The index is represented only by its row count, at the path ``/rows``.
    """
    value_dfs = [
        read_served_index(served).selectExpr(
            f"'{INDEX_NAME}' AS file",
            "'/rows' AS path",
            "string(NULL) AS text",
            "double(count(*)) AS number",
        )
    ]
    for name, ddl in DOCUMENTS.items():
        schema = DataType.fromDDL(ddl)
        schema = ArrayType(schema) if name in LIST_DOCUMENTS else schema
        content = F.from_json("value", schema, {"mode": "FAILFAST"})
        value_dfs.append(
            served.spark.read.text(served.pattern(name), wholetext=True)
            .select(F.explode(F.array(content)).alias("content"))
            .select(
                F.lit(name).alias("file"),
                F.inline(_flatten_leaves(F.col("content"), schema, F.lit(""))),
            )
        )
    return reduce(DataFrame.unionByName, value_dfs)


def compare_values(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join two ``read_served_values`` results, with nulls where one lacks a path."""
    return (
        old.toDF("file", "path", "old_text", "old_number")
        .join(
            new.toDF("file", "path", "new_text", "new_number"), ["file", "path"], "full"
        )
        .select("file", "path", "old_text", "new_text", "old_number", "new_number")
    )


def _write_single_file_index(release: Folder, staging: Folder) -> str:
    """Concatenate the index's part files into a single Parquet file and return its path."""
    name = f"joined-{INDEX_NAME}"
    paths = [release.mounted_path(part) for part in index_parts(release)]
    concat_parquet_files(staging.spark, paths, staging.mounted_path(name))
    return staging.path(name)


def _write_index_manifest(release: Folder, served: Folder, staging: Folder) -> str:
    """Write a Parquet manifest with one row per index part file and return its path."""
    index_folder = release.path(INDEX_NAME).removeprefix(f"{served.path()}/")
    path = F.concat(F.lit(f"{index_folder}/"), F.col("_metadata.file_name"))
    parts = (
        read_index(release)
        .select(path.alias("path"), "stars")
        .groupBy("path")
        .agg(F.count("*"), F.max("stars"), F.min("stars"))
        .toDF(*INDEX_PARTS.columns)
    )
    sorted_parts = parts.repartition(1).sortWithinPartitions(
        F.desc("max_stars"), "path"
    )
    sorted_parts.write.option("maxRecordsPerFile", 0).parquet(
        staging.path(INDEX_PARTS.name)
    )
    [name] = (
        name for name in staging.names(INDEX_PARTS.name) if name.endswith(".parquet")
    )
    return staging.path(f"{INDEX_PARTS.name}/{name}")


def _flatten_leaves(value: Column, dtype: DataType, path: Column) -> Column:
    """Flatten a nested value's strings and numbers into an array of ``(path, text, number)``."""

    def child_path(segment: Column) -> Column:
        return F.concat(path, F.lit("/"), segment.cast("string"))

    if isinstance(dtype, StructType):
        field_leaves = (
            _flatten_leaves(
                value[field.name], field.dataType, child_path(F.lit(field.name))
            )
            for field in dtype
        )
        leaves = F.concat(*field_leaves)
    elif isinstance(dtype, ArrayType):
        element_type = dtype.elementType
        leaves = F.flatten(
            F.transform(
                value, lambda x, i: _flatten_leaves(x, element_type, child_path(i))
            )
        )
    else:
        null = F.lit(None)
        text, number = (
            (null, value) if isinstance(dtype, NumericType) else (value, null)
        )
        leaf = F.struct(path, text, number).cast(
            "struct<path:string, text:string, number:double>"
        )
        leaves = F.array(leaf)
    return F.when(F.isnotnull(value), leaves).otherwise(F.array())
