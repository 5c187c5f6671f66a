"""Storing warehouse tables so that readers never see a partial layer.

A *layer* (bronze, silver, a quarantine ...) is a folder of versions:

    <root>/<layer>/<version>/<table>/part-*.parquet
    <root>/<layer>/_published/<number>      names the version with that number

A load writes every table of a new version first; only when all writes and
checks have succeeded does it publish the version, by creating the marker file
of the next number.  Creating one file that must not exist is atomic, so readers -
who always resolve the highest number - see either the complete old layer or
the complete new one, and of two loads that run at once the second to publish
fails.  Numbers always rise by one, so no clock decides which version is current.
A load that fails or stops leaves an unpublished version behind, which no
reader ever resolves; nothing is deleted, so older versions stay available
for audit and rollback until an operator expires them.
"""

from __future__ import annotations

import os
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from reelhouse.session import warehouse_dir

MARKERS = "_published"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_folder() -> str:
    """A folder name that nobody else uses."""
    return f"{time.strftime('%Y%m%d-%H%M%S')}-{uuid.uuid4().hex[:12]}"


class PublishConflict(RuntimeError):
    """Another load published the layer after this one had begun; nothing of this one is visible."""


class LayerStore:
    """Versioned, atomically published tables of one layer under ``root``."""

    def __init__(self, spark: SparkSession, root: str, layer: str):
        self.spark = spark
        self.root = root
        self.layer = layer
        self.base = os.path.join(root, layer)
        self._named: dict[int, str] = {}  # versions by number; a marker never changes once it is complete

    def table_path(self, version: str, table: str) -> str:
        return os.path.join(self.base, version, table)

    def write(self, version: str, table: str, df: DataFrame) -> str:
        """Write ``table`` into the unpublished ``version``; nothing becomes visible yet."""
        path = self.table_path(version, table)
        df.write.mode("overwrite").parquet(path)
        return path

    def begin(self) -> str:
        """The version that follows the current one, to be written and then published."""
        return f"{max(self._markers(), default=0) + 1:012d}-{uuid.uuid4().hex[:12]}"

    def publish(self, version: str) -> None:
        """Make ``version`` the current one, unless another has taken its number since it began."""
        self._name(int(version.split("-")[0]), version)

    def restore(self, version: str) -> None:
        """Make an earlier version current again, under the next number; no data is copied."""
        if version not in self.versions():
            raise LookupError(f"layer {self.base} has no published version {version}")
        self._name(max(self._markers()) + 1, version)

    def _name(self, number: int, version: str) -> None:
        fs, marker = _jvm_fs(self.spark, os.path.join(self.base, MARKERS, f"{number:012d}"))
        taken = f"{self.base} was published by another load meanwhile; run this one again"
        if number <= max(self._markers(), default=0):
            raise PublishConflict(taken)
        try:
            stream = fs.create(marker, False)
        except Py4JJavaError as error:
            if fs.exists(marker):
                raise PublishConflict(taken) from error
            raise
        stream.write(f"{version}\n".encode())
        stream.close()

    def _markers(self) -> list[int]:
        """All numbers taken so far."""
        fs, markers = _jvm_fs(self.spark, os.path.join(self.base, MARKERS))
        if not fs.exists(markers):
            return []
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(markers))

    def _version(self, number: int) -> str | None:
        """The version published as ``number``; None if that load stopped while it wrote the marker."""
        if number not in self._named:
            fs, marker = _jvm_fs(self.spark, os.path.join(self.base, MARKERS, f"{number:012d}"))
            stream = fs.open(marker)
            try:
                text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            if not text.endswith("\n"):
                return None
            self._named[number] = text.strip()
        return self._named[number]

    def numbered(self) -> dict[int, str]:
        """Every published version by its number, the current one last."""
        return {n: v for n in self._markers() if (v := self._version(n))}

    def versions(self, table: str | None = None) -> list[str]:
        """Published versions in order, the current one last; with ``table`` only those that wrote it."""
        return [v for v in self.numbered().values() if table is None or self._holds(v, table)]

    def _holds(self, version: str, table: str) -> bool:
        fs, path = _jvm_fs(self.spark, self.table_path(version, table))
        return bool(fs.exists(path))

    def current_version(self) -> str | None:
        return next(reversed(self.numbered().values()), None)

    def read(self, table: str, version: str | None = None) -> DataFrame:
        """``table`` of the given version, or of the newest one that wrote it: a
        version that holds some tables leaves the others as they were."""
        version = version or next((v for v in reversed(self.numbered().values()) if self._holds(v, table)), None)
        if version is None:
            raise FileNotFoundError(f"layer {self.base} has no published table {table}")
        return self.spark.read.parquet(self.table_path(version, table))

    def exists(self) -> bool:
        return self.current_version() is not None


def store(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write ``df`` as a new published version of the one-table layer ``name`` and read it back."""
    spark = df.sparkSession
    layer = LayerStore(spark, root or warehouse_dir(spark), name)
    version = layer.begin()
    layer.write(version, "data", df)
    layer.publish(version)
    return layer.read("data", version)
