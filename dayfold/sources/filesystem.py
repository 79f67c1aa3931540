"""Path and folder utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, such as ``hdfs://host/data`` or ``file:/data``."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def resolve_arrow_path(spark: SparkSession, location: str) -> tuple[FileSystem, str]:
    """Resolve ``location`` to an Arrow file system and path that Python workers can use."""
    uri = re.sub(r"^s3[an]:", "s3:", qualify_path(spark, location))
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def is_folder(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve(spark, location)
    return file_system.isDirectory(path)


def make_folder(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)
    return location


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``location`` as a literal path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def list_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return sorted glob matches relative to ``folder``, or an empty list if the folder does not exist."""
    root = qualify_path(spark, folder).rstrip("/")
    file_system, path = _resolve(spark, f"{escape_glob(root)}/{pattern}")
    return sorted(
        status.getPath().toString()[len(root) + 1 :]
        for status in file_system.globStatus(path) or ()
    )


class TempFolder:
    """A randomly named temporary folder under ``parent``. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent}/scratch_{uuid.uuid4().hex}"
        self._file_system, self._path = _resolve(spark, self.location)
        self._file_system.mkdirs(self._path)

    def close(self) -> None:
        self._file_system.delete(self._path, True)
