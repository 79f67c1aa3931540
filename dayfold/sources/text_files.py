"""List and read text files on executors using Arrow file systems.

Spark's built-in readers skip files whose names start with a dot or an underscore, and do not expose a file's first
line to every split. Ingestion must see every delivered file and needs the header to parse each record. The Python
tasks here only read bytes; splitting them into lines and fields is left to Spark.
"""

from __future__ import annotations

import io
import math
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, when

from dayfold.session import create_local_df
from dayfold.sources.filesystem import resolve_arrow_path

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 64 * 1024 * 1024

_BLOCK_BYTES = 1024 * 1024
_COMPRESSED_SUFFIX = r"\.(bz2|gz|lz4|zst)\z"


def list_files(spark: SparkSession, root: str, folders: Sequence[str]) -> DataFrame:
    """List ``file_path`` and ``file_size`` for files directly inside ``folders``. Paths are relative to ``root``."""
    file_system, base_path = resolve_arrow_path(spark, root)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            entries = file_system.get_file_info(FileSelector(f"{base_path}/{folder}"))
            if files := [
                {"file_path": f"{folder}/{e.base_name}", "file_size": e.size}
                for e in entries
                if e.is_file
            ]:
                yield pa.RecordBatch.from_pylist(files)

    folders_df = create_local_df(spark, zip(folders), "folder string")
    return folders_df.mapInArrow(list_folders, "file_path string, file_size bigint")


def read_blocks(
    files: DataFrame, root: str, split_bytes: int, num_partitions: int
) -> DataFrame:
    """Read the listed files as ``text`` blocks of complete lines, each with its file's ``first_line``.

    Files are read in splits regardless of size, and each line belongs to the split in which it starts. A
    compressed file is always a single split. ``lines_before`` is counted from the block's ``split_start``.
    """
    file_system, base_path = resolve_arrow_path(files.sparkSession, root)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, end in (
            split.values() for batch in batches for split in batch.to_pylist()
        ):
            try:
                for block in _read_split_blocks(
                    file_system, f"{base_path}/{path}", start, end or math.inf
                ):
                    yield pa.RecordBatch.from_pylist(
                        [{"file_path": path, "split_start": start, **block}]
                    )
            except OSError as error:
                raise OSError(f"{path} cannot be read: {error}") from None

    max_start = when(col("file_path").rlike(_COMPRESSED_SUFFIX), 0).otherwise(
        col("file_size") - 1
    )
    end = col("start") + split_bytes
    starts = files.where("file_size > 0").withColumn(
        "start", explode(sequence(lit(0), max_start, lit(split_bytes)))
    )
    splits = starts.select(
        "file_path", "start", when(end <= max_start, end).alias("end")
    )
    return (
        splits.repartition(num_partitions) if num_partitions > 1 else splits.coalesce(1)
    ).mapInArrow(
        read_splits,
        "file_path string, split_start bigint, lines_before bigint, line_count bigint, first_line binary, text binary",
    )


def _read_split_blocks(
    file_system: FileSystem, path: str, start: int, end: float
) -> Iterator[dict]:
    raw_stream = (
        file_system.open_input_file(path)
        if start
        else file_system.open_input_stream(path)
    )
    with io.BufferedReader(raw_stream, _BLOCK_BYTES) as file:
        first_line = file.readline()
        text, position, lines_before = first_line, len(first_line), 0
        if start:
            text, position = b"", file.seek(start - 1) + len(file.readline())
        while True:
            chunk = (
                file.read(min(_BLOCK_BYTES, end - position) - 1) + file.readline()
                if position < end
                else b""
            )
            if not (text := text + chunk):
                return
            line_count = text.count(b"\n") + (not text.endswith(b"\n"))
            yield {
                "lines_before": lines_before,
                "line_count": line_count,
                "first_line": first_line,
                "text": text,
            }
            text, position, lines_before = (
                b"",
                position + len(chunk),
                lines_before + line_count,
            )
