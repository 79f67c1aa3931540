"""Read and restore stage archives: tables with one row per line of every staged file.

The columns are ``file_path`` (relative to the stage folder), ``line_no`` (1-based), ``line_text`` and
``arrived_at``. A zero-byte file is stored as one row with line number 0. An archive can be queried directly
or restored to a folder to replay loads.
"""

from __future__ import annotations

import posixpath
import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count_if,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from dayfold.functions.amounts import sum_counts
from dayfold.operators.joins import broadcast_if_small
from dayfold.operators.partitioning import spread
from dayfold.sources.delimited import header_columns, contains_header
from dayfold.sources.filesystem import TempFolder, resolve_arrow_path
from dayfold.sources.stage import with_delivery

_PATH_TRAVERSAL_PATTERN = r"^/|(^|/)\.\.(/|\z)"

# At 1-2 KB per header, this limits the broadcast to a few tens of megabytes.
_MAX_BROADCAST_HEADERS = 20_000

_COPY_BUFFER_BYTES = 8 * 1024 * 1024


def count_archived_records(archive: DataFrame) -> DataFrame:
    """Count records per archived delivery, including ragged records. Returns ``feed, calc_dt, raw_rows``."""
    line_no = col("line_no")
    text = col("line_text")
    file_stats = archive.groupBy("file_path").agg(
        bool_or((line_no == 1) & contains_header(text)).alias("has_header"),
        count_if((line_no > 1) & (text != "")).alias("records"),
    )
    record_count = sum_counts(when(col("has_header"), col("records")))
    return (
        with_delivery(file_stats)
        .dropna()
        .groupBy("feed", "calc_dt")
        .agg(record_count.alias("raw_rows"))
    )


def archived_headers(archive: DataFrame) -> DataFrame:
    """Return ``file_path, feed, calc_dt, columns`` for each archived file that is in a day folder and has a header."""
    first_lines = with_delivery(archive.where(col("line_no") == 1))
    headers = first_lines.select(
        "file_path",
        "feed",
        "calc_dt",
        header_columns(col("line_text")).alias("columns"),
    )
    return headers.dropna().dropDuplicates(["file_path"])


def archived_lines(archive: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Return lines in the stage reader's format for the files in ``headers`` (default: all files with a header)."""
    headers = archived_headers(archive) if headers is None else headers
    lines = archive.select(
        "file_path", lit(0).cast("bigint").alias("split_start"), "line_no", "line_text"
    )
    return spread(lines).join(
        broadcast_if_small(headers, _MAX_BROADCAST_HEADERS), "file_path"
    )


def iter_arrival_batches(archive: DataFrame) -> Iterator[DataFrame]:
    """Yield batches of whole files in arrival order, grouped by the date of each file's latest ``arrived_at``."""
    arrivals = broadcast_if_small(
        archive.groupBy("file_path").agg(
            F.max("arrived_at").cast("date").alias("landed_on")
        )
    )
    for (arrival_date,) in sorted(arrivals.select("landed_on").distinct().collect()):
        yield archive.join(
            arrivals.where(col("landed_on") == arrival_date), "file_path", "left_semi"
        )


def restore_stage(archive: DataFrame, folder: str) -> None:
    """Write the archived files under ``folder``.

    A missing first line is written as an empty line so that a record is never mistaken for the header.
    """
    line = when(col("line_no") > 0, concat("line_text", lit("\n"))).otherwise("")
    _write_files(
        archive, folder, col("line_no"), line, lacks_first_line=col("line_no") > 1
    )


def write_lines(lines: DataFrame, folder: str, order: str) -> None:
    """Write each ``line_text`` to its ``file_path`` under ``folder``, sorted by ``order``.

    Scales to any file size: tasks sort and write part files in parallel, then one task per file concatenates them.
    Each attempt writes to a unique temporary path that is renamed only on completion, so task retries are safe.
    """
    file_system, root = resolve_arrow_path(lines.sparkSession, folder)

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path, partition_id), chunks in groupby(
            split_by_file(batches), key=lambda chunk: chunk[:2]
        ):
            part_path = f"{temp_root}/{uuid.uuid4().hex}"
            with file_system.open_output_stream(part_path) as output:
                for *_, content in chunks:
                    output.write(content)
            yield pa.RecordBatch.from_pylist(
                [{"file_path": path, "number": partition_id, "part": part_path}]
            )

    def concat_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, parts in groupby(rows, key=lambda row: row["file_path"]):
            temp_path = f"{temp_root}/{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as output:
                for row in parts:
                    with file_system.open_input_stream(row["part"]) as part_stream:
                        shutil.copyfileobj(part_stream, output, _COPY_BUFFER_BYTES)
            file_system.create_dir(posixpath.dirname(f"{root}/{path}"))
            file_system.move(temp_path, f"{root}/{path}")
        yield from ()

    split_by_file = _make_file_run_splitter("number")
    sorted_lines = (
        lines.repartitionByRange("file_path", order)
        .sortWithinPartitions("file_path", order)
        .select(
            _validated_file_path(),
            spark_partition_id().alias("number"),
            concat("line_text", lit("\n")).cast("binary").alias("content"),
        )
    )
    with closing(TempFolder(lines.sparkSession, folder)) as temp_folder:
        _, temp_root = resolve_arrow_path(lines.sparkSession, temp_folder.location)
        part_files = sorted_lines.mapInArrow(
            write_parts, "file_path string, number bigint, part string"
        )
        parts_by_file = part_files.repartition("file_path").sortWithinPartitions(
            "file_path", "number"
        )
        parts_by_file.mapInArrow(concat_parts, "file_path string").write.format(
            "noop"
        ).mode("append").save()


def _write_files(
    lines: DataFrame,
    folder: str,
    order: Column,
    content: Column,
    lacks_first_line: Column,
) -> None:
    """Write each file from a single task, since a file can have only one writer.

    Spark's built-in writers generate their own file names, so tasks write through Arrow file systems instead.
    Each file is written to a temporary path and renamed on completion, so task retries are safe.
    """
    file_system, root = resolve_arrow_path(lines.sparkSession, folder)
    split_by_file = _make_file_run_splitter("after_gap")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, chunks in groupby(split_by_file(batches), key=lambda chunk: chunk[0]):
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            file_system.create_dir(posixpath.dirname(f"{root}/{path}"))
            with file_system.open_output_stream(temp_path) as output:
                for _, after_gap, content in chunks:
                    if after_gap and output.tell() == 0:
                        output.write(b"\n")
                    output.write(content)
            file_system.move(temp_path, f"{root}/{path}")
        yield from ()

    lines.repartition("file_path").sortWithinPartitions("file_path", order).select(
        _validated_file_path(),
        lacks_first_line.alias("after_gap"),
        content.cast("binary").alias("content"),
    ).mapInArrow(write_files, "file_path string").write.format("noop").mode(
        "append"
    ).save()


def _make_file_run_splitter(
    marker_col: str,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]:
    """Build the splitter as a closure, which is pickled by value so executors do not need the library installed."""

    def split_by_file(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield the path, first ``marker_col`` value and bytes of each run of same-file lines in a batch."""
        for batch in batches:
            offsets = [0, *pc.run_end_encode(batch["file_path"]).run_ends.to_pylist()]
            chunks = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["content"].cast(pa.binary())),
                b"",
            )
            for start, content in zip(offsets, chunks):
                yield batch["file_path"][start].as_py(), batch[marker_col][
                    start
                ].as_py(), content.as_buffer()

    return split_by_file


def _validated_file_path() -> Column:
    error = raise_error(
        concat(lit("An archived path leaves the stage folder: "), "file_path")
    )
    return (
        when(col("file_path").rlike(_PATH_TRAVERSAL_PATTERN), error)
        .otherwise(col("file_path"))
        .alias("file_path")
    )
