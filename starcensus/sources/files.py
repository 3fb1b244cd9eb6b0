"""Small-file I/O and directory listing on any file system available to the Spark session."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from starcensus.schemas import Table

_PARTS_PER_WRITE = 4096


class Folder:
    """A directory on a Hadoop file system. Relative names are resolved against it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(hadoop_path)
        self._own: set[str] = set()

    def parent(self) -> Folder:
        return Folder(self.spark, self._root.getParent().toString())

    def path(self, name: str = ".") -> str:
        return self._at(name).toString()

    def pattern(self, name: str = ".") -> str:
        """Return the path with glob characters such as ``[`` and ``*`` escaped for Spark readers."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path(name))

    def mounted_path(self, name: str = ".") -> str | None:
        """Return the local OS path, or None if it is only accessible through a Hadoop client."""
        uri = self._at(name).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def read_table(self, table: Table, *names: str) -> DataFrame:
        """Read Parquet data that was written with the table's schema."""
        return self.spark.read.schema(table.ddl).parquet(*map(self.pattern, names))

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str = ".") -> bool:
        return self._fs.isFile(self._at(name))

    def names(self, name: str = ".") -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        )

    def size(self, name: str = ".") -> int:
        """Return the total size in bytes of all files in a subdirectory."""
        return (
            self._fs.getContentSummary(self._at(name)).getLength()
            if self.exists(name)
            else 0
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(
        self, name: str, text: str | Iterable[str], update: bool = False
    ) -> None:
        """Write a string or a stream of chunks. Fail if the file exists, unless ``update`` is set."""
        stream = self._fs.create(self._at(name), update)
        try:
            for chunks in batched(
                [text] if isinstance(text, str) else text, _PARTS_PER_WRITE
            ):
                stream.write("".join(chunks).encode())
        finally:
            stream.close()

    def put_in_place(self, staging_name: str, name: str) -> None:
        """Rename staged output to its final name, which must not already exist."""
        target = self._at(name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._at(staging_name), target
        ):
            raise FileExistsError(f"{self.path(name)} was written by another job")
        self._own.add(name)

    def put_over(self, staging_name: str, name: str) -> None:
        """Rename a staged file to its final name, overwriting any existing file."""
        source = self._at(staging_name)
        target = self._at(name)
        if self._fs.isDirectory(target):
            raise FileExistsError(f"{self.path(name)} is a folder")
        if not self._fs.rename(
            source, target
        ):  # Some file systems need an explicit OVERWRITE
            rename_enum = getattr(self._hadoop, "Options$Rename")
            options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                target.toUri(), self._fs.getConf()
            )
            context.rename(source, target, options)

    def copy(self, name: str, target_name: str) -> None:
        """Copy a file or small directory to a destination that does not already exist."""
        source = self._at(name)
        target = self._at(target_name)
        conf = self._fs.getConf()
        copy = self._hadoop.FileUtil.copy
        copy(self._fs, source, target.getFileSystem(conf), target, False, False, conf)

    def new_name(self, prefix: str) -> str:
        """Generate a unique name and register it as owned by this instance."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self._own.add(name)
        return name

    def is_own(self, name: str) -> bool:
        """Return whether this instance created the path or its parent directory."""
        return name in self._own or name.rpartition("/")[0] in self._own

    def remove_own(self, name: str) -> None:
        if not self.is_own(name):
            raise PermissionError(f"{self.path(name)} was not made by this run")
        self._fs.delete(self._at(name), True)
        self._own.discard(name)

    @contextmanager
    def undone_on_error(self) -> Iterator[None]:
        """Roll back on failure by deleting the paths registered as owned within the block."""
        previously_owned = set(self._own)
        try:
            yield
        except Exception:
            for name in self._own - previously_owned:
                self.remove_own(name)
            raise

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a temporary subdirectory and delete it on exit."""
        temp_dir = self._at(f"temporary-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)

    def _at(self, name: str):
        return self._new_path(self._root, name)
