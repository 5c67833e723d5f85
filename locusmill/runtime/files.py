"""Path utilities for any file system that Spark is configured to use."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 8 << 20
# Capability reported by Hadoop file systems that can concatenate files without copying them.
CONCAT_CAPABILITY = "fs.capability.paths.concat"


class StoredPath:
    """A file or folder accessed through the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.location = str(location).rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.location)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _java(self, class_name: str):
        return getattr(self._spark.sparkContext._jvm, class_name)

    def child(self, name: str) -> StoredPath:
        return StoredPath(self._spark, f"{self.location}/{name}")

    def parent(self) -> StoredPath:
        return StoredPath(
            self._spark, self._system.makeQualified(self._path).getParent().toString()
        )

    def qualified(self) -> str:
        """Return the absolute path with its scheme, as Spark reports it for input files."""
        return self._system.makeQualified(self._path).toString()

    def hidden_sibling(self, prefix: str = "staging") -> StoredPath:
        """Return a unique hidden sibling path, which Spark's readers skip."""
        return self.parent().child(f"_{prefix}-{uuid.uuid4().hex}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(
                f"{self.location} exists already, and outputs are never overwritten"
            )

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each non-hidden entry in this folder, sorted by name."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        entries = sorted(
            (status.getPath().getName(), status.getLen()) for status in statuses
        )
        return {name: size for name, size in entries if not name.startswith(("_", "."))}

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def join_files(self) -> StoredPath:
        """Concatenate this folder's files in name order into one file in the same folder, and return its path.

        Uses native concat where supported. Otherwise a task copies the files, so no data passes through the driver.
        """
        sizes = self.sizes()
        names = [name for name, size in sizes.items() if size] or list(sizes)[:1]
        first, *rest = map(self.child, names)
        if not rest:
            return first
        if self.qualified().startswith("file:") or not self._system.hasPathCapability(
            self._path, CONCAT_CAPABILITY
        ):
            return self.child(
                _concatenate_in_task(self._spark, self.qualified(), names)
            )
        sources = self._spark.sparkContext._gateway.new_array(
            self._java("org.apache.hadoop.fs.Path"), len(rest)
        )
        for index, part in enumerate(rest):
            sources[index] = part._path
        self._system.concat(first._path, sources)
        return first

    def discard(self) -> None:
        """Recursively delete this path. Use only on paths created by the current run."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)

    def rename(self, target: StoredPath) -> None:
        target.require_absent()
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.location} to {target.location}")


@contextmanager
def published(spark: SparkSession, location: str) -> Iterator[StoredPath]:
    """Yield a hidden staging path to write to, and rename it to ``location`` if the block succeeds."""
    target = StoredPath(spark, location)
    target.require_absent()
    staging = target.hidden_sibling()
    yield staging
    staging.rename(target)


@contextmanager
def published_as_one(spark: SparkSession, location: str) -> Iterator[StoredPath]:
    """Like :func:`published`, but yield a folder whose part files are concatenated in order into one file."""
    with published(spark, location) as staging:
        parts_dir = staging.hidden_sibling()
        yield parts_dir
        parts_dir.join_files().rename(staging)
        parts_dir.discard()


def open_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-readable path to a PyArrow file system and path for use on executors."""
    if ":/" not in path or path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _concatenate_in_task(spark: SparkSession, folder: str, names: Sequence[str]) -> str:
    """Concatenate files in a single task and return the new file's name. Each task attempt uses a unique name."""

    def concatenate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_file_system(folder)
        for _ in batches:
            output_name = f"_joined-{uuid.uuid4().hex}"
            with file_system.open_output_stream(
                f"{root}/{output_name}", compression=None
            ) as target:
                for name in names:
                    with file_system.open_input_stream(
                        f"{root}/{name}", compression=None
                    ) as source:
                        shutil.copyfileobj(source, target, COPY_BUFFER_BYTES)
            yield pa.record_batch({"name": [output_name]})

    (row,) = (
        spark.range(1, numPartitions=1).mapInArrow(concatenate, "name string").collect()
    )
    return row.name


def temporary_folder(spark: SparkSession, parent: str) -> StoredPath:
    """Return a unique temporary path under ``parent``. Its contents are deleted when the application exits."""
    folder = StoredPath(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
    folder._system.mkdirs(folder._path)
    folder._system.deleteOnExit(folder._path)
    return folder.child("data")
