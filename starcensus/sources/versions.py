"""Atomic, versioned output on plain files.

Results are written to a new subdirectory of ``data/``. They become visible only once a numbered
manifest in ``versions/`` references them, and the highest number is the current version. A failed
job therefore leaves the previous version intact, and readers are isolated from writers.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from starcensus.sources.files import Folder

# Static hosts cannot list manifests, so this file points to the current release's subdirectory.
POINTER_FILE = "current.json"


class VersionedFolder:
    """A snapshot of a versioned directory as of when it was opened. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)
        self.number = self._newest_number()
        self.manifest = {}
        if self.number:
            self.manifest = json.loads(self.folder.read_text(self.manifest_name))

    @property
    def manifest_name(self) -> str:
        return _manifest_name(self.number)

    def new_data_folder(self, label: str) -> str:
        """Return a unique relative path for the next version's data."""
        return self.folder.new_name(f"data/{self.number + 1:010d}-{label}")

    @staticmethod
    def number_of(data_dir: str) -> float:
        """Parse the version from a data directory name. Return infinity for unrecognized names."""
        prefix = data_dir.rpartition("/")[2].partition("-")[0]
        return int(prefix) if prefix.isdecimal() else math.inf

    def commit(self, manifest: dict) -> None:
        """Commit the next manifest. Fail if another job committed since this snapshot was opened."""
        if self._newest_number() > self.number:
            raise FileExistsError(f"{self.folder.path()} was written by another job")
        staging_name = f"versions/_draft-{uuid.uuid4().hex}"
        self.folder.write_text(staging_name, json.dumps(manifest, indent=2))
        self.folder.put_in_place(staging_name, _manifest_name(self.number + 1))
        self.number += 1
        self.manifest = manifest

    def _newest_number(self) -> int:
        for group in reversed(self.folder.names("versions")):
            if group.isdigit() and (
                manifests := self.folder.names(f"versions/{group}")
            ):
                return int(manifests[-1].removesuffix(".json"))
        return 0


def _manifest_name(version: int) -> str:
    """Return the relative path of a version's manifest.

    Manifests are grouped 1,000 per directory so finding the latest stays fast as history grows.
    """
    return f"versions/{version // 1000:07d}/{version:010d}.json"


@contextmanager
def new_release(spark: SparkSession, path: str) -> Iterator[Folder]:
    """Yield a new directory that becomes the current release of ``path`` if the block succeeds."""
    versions = VersionedFolder(spark, path)
    release_dir = versions.new_data_folder("release")
    yield Folder(spark, versions.folder.path(release_dir))
    versions.commit({"release": release_dir})
    versions.folder.write_text(POINTER_FILE, json.dumps(versions.manifest), update=True)


def current_release(spark: SparkSession, path: str) -> Folder:
    """Return the latest committed release of ``path``."""
    versions = VersionedFolder(spark, path)
    if "release" not in versions.manifest:
        raise FileNotFoundError(f"nothing has been published in {path}")
    return Folder(spark, versions.folder.path(versions.manifest["release"]))
