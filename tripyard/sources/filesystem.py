"""Small file-system helpers over Hadoop's FileSystem API.

Listing a landing prefix and checking commit markers are metadata operations on
the driver, the same calls Spark's own file index makes. Any URI scheme Spark
is configured for (file, hdfs, s3a, gs, abfs) works.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def utc_time(seconds: float | None = None) -> datetime:
    """The time so many seconds after 1970, or now, in UTC and without a zone.

    Load and modification times are kept this way, so they compare alike wherever a job runs.
    """
    return (datetime.now(UTC) if seconds is None else datetime.fromtimestamp(seconds, UTC)).replace(tzinfo=None)


@dataclass(frozen=True)
class FileEntry:
    path: str
    name: str
    size: int
    modified: datetime
    is_dir: bool


def _fs(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _fs(spark, uri)
    return bool(fs.exists(path))


def any_match(spark: SparkSession, uri: str, pattern: str) -> bool:
    """Whether an entry directly under ``uri`` matches a glob pattern; takes one call however many there are."""
    fs, path = _fs(spark, f"{literal_path(uri)}/{pattern}")
    return bool(fs.globStatus(path))


def list_dir(spark: SparkSession, uri: str) -> list[FileEntry]:
    """Entries directly under ``uri``; empty when it does not exist."""
    fs, path = _fs(spark, uri)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        p = st.getPath()
        out.append(
            FileEntry(
                path=p.toString(),
                name=p.getName(),
                size=int(st.getLen()),
                modified=utc_time(st.getModificationTime() / 1000.0),
                is_dir=bool(st.isDirectory()),
            )
        )
    return out


def list_tree(spark: SparkSession, uri: str) -> list[FileEntry]:
    """Every file under ``uri``, nested folders included."""
    fs, path = _fs(spark, uri)
    if not fs.exists(path):
        return []
    out = []
    it = fs.listFiles(path, True)
    while it.hasNext():
        st = it.next()
        p = st.getPath()
        out.append(
            FileEntry(
                path=p.toString(),
                name=p.getName(),
                size=int(st.getLen()),
                modified=utc_time(st.getModificationTime() / 1000.0),
                is_dir=False,
            )
        )
    return out


def qualified(spark: SparkSession, uri: str) -> str:
    """The fully qualified form of ``uri`` (scheme and authority added)."""
    fs, path = _fs(spark, uri)
    return fs.makeQualified(path).toString()


def touch(spark: SparkSession, uri: str) -> None:
    """Create an empty file; fails if it exists."""
    fs, path = _fs(spark, uri)
    fs.create(path, False).close()


def delete_tree(spark: SparkSession, uri: str) -> None:
    """Delete a folder this process created; callers never pass paths they were given."""
    fs, path = _fs(spark, uri)
    fs.delete(path, True)


def literal_path(path: str) -> str:
    """``path`` with glob characters escaped, for readers that take patterns."""
    return "".join(f"\\{c}" if c in "\\{}[]*?" else c for c in path)


def mkdirs(spark: SparkSession, uri: str) -> None:
    fs, path = _fs(spark, uri)
    fs.mkdirs(path)


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that materialize tables for their callers write beneath it, so their
    output survives the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return root.rstrip("/")
