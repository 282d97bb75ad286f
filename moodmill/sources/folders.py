"""Directory utilities for any Hadoop-compatible file system that Spark is configured to use."""

import re
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([][{}*?\\])", r"\\\1", path)


def prefix_exists(spark: SparkSession, prefix: str) -> bool:
    """Return whether any path in the parent directory of ``prefix`` starts with that prefix."""
    fs, pattern = _resolve(spark, f"{escape_glob(prefix)}*")
    return bool(fs.globStatus(pattern))


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any of the paths exists, so that a job fails fast."""
    existing_paths = [path for path in paths if exists(spark, path)]
    if existing_paths:
        raise FileExistsError(f"refusing to write over {', '.join(existing_paths)}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with the scheme of the file system that Spark would use for the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def create(spark: SparkSession, path: str) -> None:
    """Create the directory if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def children(spark: SparkSession, path: str, pattern: str) -> list[re.Match]:
    """Return regex matches for a directory's direct children, sorted by name, or an empty list if it is missing."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [match for name in names if (match := re.fullmatch(pattern, name))]


def file_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the file names in a directory, non-recursively. A missing directory yields nothing."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            if (status := statuses.next()).isFile():
                yield status.getPath().getName()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under a path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


class PublishedFolder:
    """Handle to a directory just created by ``publish``. Only these directories can be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def withdraw(self) -> None:
        """Recursively delete the published directory."""
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.delete(hadoop_path, True)


def publish(
    spark: SparkSession, parent: str, name: str, write_fn: Callable[[str], None]
) -> PublishedFolder:
    """Atomically publish the new directory ``parent/name``.

    ``write_fn`` populates a hidden staging directory under ``parent``, which readers ignore and which is renamed
    on completion. Like Spark's streaming checkpoints, this requires a file system with atomic renames.
    """
    target_path = f"{parent}/{name}"
    staging_path = f"{parent}/.draft-{uuid.uuid4().hex}"
    require_absent(spark, target_path)
    write_fn(staging_path)
    require_absent(spark, target_path)
    fs, hadoop_path = _resolve(spark, staging_path)
    if not fs.rename(hadoop_path, _resolve(spark, target_path)[1]):
        raise OSError(f"could not rename {staging_path} to {target_path}")
    return PublishedFolder(spark, target_path)
