"""Folders that change all at once: every change is a new version, which readers see only when it is published.

Layout of a root folder::

    versions/<unique name>/...         files of one version, written by any number of Spark jobs
    published/00000007.<unique name>   empty marker: version 7 is the one with this name

Creating the marker is a single atomic step, so readers see the whole earlier version or the whole new one.
A run that stops half-way leaves files without a marker, which nobody reads; starting it again writes a new
version. Published versions are never changed, so a reader that began earlier finishes with what it began
with. Older versions stay until the owner of the folder removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class VersionedFolder:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, *parts: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join((self.root, *parts)))

    def _published(self) -> list[str]:
        markers = self._path("published")
        fs = markers.getFileSystem(self.spark._jsc.sc().hadoopConfiguration())
        return sorted(s.getPath().getName() for s in fs.listStatus(markers)) if fs.exists(markers) else []

    def latest(self) -> str | None:
        """Path of the version that readers see now, or None before the first."""
        published = self._published()
        return f"{self.root}/versions/{published[-1].partition('.')[2]}" if published else None

    def new(self) -> str:
        """Path for the files of a version to come."""
        return f"{self.root}/versions/{uuid.uuid4().hex}"

    def publish(self, version: str, after: str | None) -> None:
        """Make ``version`` the one that readers see, if ``after`` still is the latest.

        ``after`` is what ``latest`` gave when the version was begun. If another run published since, nothing
        changes and an error is raised, as the version lacks that run's changes. Runs that write to one folder
        should not overlap: two that publish in the same instant are not told apart.
        """
        if self.latest() != after:
            raise RuntimeError(f"{self.root} has changed since this version was begun; run again")
        marker = self._path("published", f"{len(self._published()) + 1:08d}.{version.rpartition('/')[2]}")
        marker.getFileSystem(self.spark._jsc.sc().hadoopConfiguration()).createNewFile(marker)
