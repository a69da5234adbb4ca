"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read.

PySpark has no public API for these; this is the only module that calls the JVM directly.
"""

import hashlib
import re
from collections.abc import Iterable
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Matches a printed projection list of plain or aliased column references, one per line.
_PLAIN_COLUMNS = re.compile(r"(?:[^#(\n]+#\d+L?(?: AS [^#(\n]+#\d+L?)?(?:\n|\Z))*+")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, matching Spark's URL-decoded input paths."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"


def file_name(address: str) -> str:
    """Normalize a file URI reported by Spark to the format returned by ``qualify_path``."""
    parts = urlsplit(address)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


def fingerprint_files(spark: SparkSession, files: Iterable[str]) -> str:
    """Hash the names, sizes and modification times of the files without opening them."""
    digest = hashlib.sha256()
    for file in sorted(files):
        fs, hadoop_path = _get_fs_and_path(spark, file)
        status = fs.getFileStatus(hadoop_path)
        digest.update(
            f"{file} {status.getLen()} {status.getModificationTime()}\n".encode()
        )
    return digest.hexdigest()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run in the meantime")


def change_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Replace the suffix ``old`` with ``new`` on Spark's output files to reflect their format."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        path = status.getPath().toString()
        if path.endswith(old):
            fs.rename(
                status.getPath(),
                _get_fs_and_path(spark, path.removesuffix(old) + new)[1],
            )


class TemporaryFolder:
    """A new, uniquely named folder, deleted on application exit or earlier by ``remove``."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def input_bytes(df: DataFrame) -> int:
    """Return the size of a DataFrame's input files. Sources of unknown size count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def is_plain_scan(df: DataFrame, filtered: bool = False) -> bool:
    """Return whether ``df`` is a file scan that only selects or renames columns.

    Filters are also allowed if ``filtered`` is true.
    """
    plan = df._jdf.queryExecution().analyzed()
    while (node := plan.nodeName()) == "Project" or (filtered and node == "Filter"):
        if node == "Project" and not _PLAIN_COLUMNS.fullmatch(
            plan.projectList().mkString("\n")
        ):
            return False
        plan = plan.child()
    return node == "LogicalRelation"


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if turned off."""
    return spark._jconf.autoBroadcastJoinThreshold()
