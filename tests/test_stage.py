import gzip
import re
from dataclasses import replace
from pathlib import Path

import pytest

from dayfold.errors import StageNotFoundError
from dayfold.functions.column_types import parse_columns
from dayfold.operators.dedup import latest_rows
from dayfold.session import create_local_df
from dayfold.sources.archive import (
    archived_headers,
    archived_lines,
    restore_stage,
    write_lines,
)
from dayfold.sources.delimited import (
    inspect_files,
    parse_records_by_name,
    renumber_lines_by_file,
)
from dayfold.sources.filesystem import TempFolder
from dayfold.sources.stage import Stage, day_folder
from tests.helpers import MON, TUE, WED, row_multiset, executed_plan, write_stage_file

ARCHIVE_COLUMNS = "file_path string, line_no bigint, line_text string"


def test_manifest_derives_date_from_folder_and_feed_from_file_name(stage):
    expected_feeds = {
        "Asset_20250602.csv": "ASSET",
        "asset_19991231.0002.txt": "ASSET",
        "Asset_2025060120250602": "ASSET",
        "Asset_.csv": "ASSET",
        "Asset_Values.txt": "ASSET_VALUES",
        "_cars.csv": "_CARS",
        ".cars.csv": "",
        "Zone_2025.csv": "ZONE_2025",
        "Odd name+1%[é].csv": "ODD NAME+1%[É]",
    }
    for name in expected_feeds:
        write_stage_file(stage, MON, name)
    write_stage_file(stage, MON, "old/Asset.csv", "id")
    for ignored_path in (
        "notes.txt",
        "2025_06/notes.txt",
        "2025_02/2025_02_30/Asset.csv",
    ):
        Path(stage.folder, ignored_path).parent.mkdir(parents=True, exist_ok=True)
        Path(stage.folder, ignored_path).write_text("id")
    manifest_rows = row_multiset(
        stage.files().manifest(), "file_name", "feed", "calc_dt"
    )
    assert manifest_rows == row_multiset(
        [(name, feed, MON) for name, feed in expected_feeds.items()]
    )


def test_missing_day_returns_no_files_but_missing_stage_raises(stage):
    assert stage.files().manifest().isEmpty()
    write_stage_file(stage, MON, "a.csv", "id")
    assert stage.files(TUE, TUE).manifest().isEmpty()
    assert stage.files(TUE, TUE, ["A"]).lines().isEmpty()
    with pytest.raises(StageNotFoundError):
        replace(stage, folder=f"{stage.folder}x").files()


def test_inspect_files_classifies_file_structure(stage):
    # The malformed files are synthetic test data.
    write_stage_file(stage, MON, "valid.csv", "\ufeffId|Name|ID", "1|a|1", "", "1|a|1")
    write_stage_file(stage, MON, "ragged.csv", "id|name", "1", " ", '2|"a|b"', "3|")
    write_stage_file(stage, MON, "header.csv", "id|name")
    write_stage_file(stage, MON, "nothing.csv")
    write_stage_file(stage, MON, "mark.csv", "\ufeff", "1|a")
    files = stage.files()
    file_stats = inspect_files(files.manifest(), files.lines()).collect()
    assert {Path(row.file_path).stem: row[1:] for row in file_stats} == {
        "valid": (3, 2, 0, "VALID"),
        "ragged": (2, 4, 3, "RAGGED"),
        "header": (2, 0, 0, "HEADER_ONLY"),
        "nothing": (0, 0, 0, "QUARANTINED"),
        "mark": (0, 0, 0, "QUARANTINED"),
    }


@pytest.mark.parametrize("split_bytes", [1, 7, 200, 10**6])
def test_lines_are_independent_of_split_size(stage, split_bytes):
    records = [f"{i}|é{'x' * (i % 9)}" if i % 10 else "Id|Name" for i in range(1, 40)]
    write_stage_file(stage, MON, "plain.csv", "\ufeffId|Name", *records)
    write_stage_file(
        stage,
        MON,
        "_windows.csv",
        *(f"{line}\r" for line in ["Name|Id", *records, "", "a\rb|1"]),
    )
    folder = Path(stage.folder, day_folder(MON))
    (folder / "unended.csv").write_bytes(b"id\r\n1\r\n2\r")
    (folder / "packed.csv.gz").write_bytes(gzip.compress(b"id\n1\n"))
    expected_files = {
        "plain.csv": (["id", "name"], ["\ufeffId|Name", *records]),
        "_windows.csv": (["name", "id"], ["Name|Id", *records, "", "a\rb|1"]),
        "unended.csv": (["id"], ["id", "1", "2\r"]),
        "packed.csv.gz": (["id"], ["id", "1"]),
    }
    lines_df = replace(stage, split_bytes=split_bytes).files().lines()
    actual = row_multiset(
        renumber_lines_by_file(lines_df, lines_df),
        "substring_index(file_path, '/', -1)",
        "columns",
        "line_no",
        "line_text",
    )
    expected = [
        (name, header, *line)
        for name, (header, lines) in expected_files.items()
        for line in enumerate(lines, 1)
    ]
    assert actual == row_multiset(expected)


def test_multi_block_file_loads_without_line_shuffle_or_per_record_header_lookup(stage):
    write_stage_file(
        stage, MON, "big.csv", "filler|id", *(f"{'x' * 99}|{i}" for i in range(30_000))
    )
    column_types = parse_columns("id bigint, absent string")
    records_df = parse_records_by_name(
        replace(stage, split_bytes=2_500_000).files().lines(column_types), column_types
    )
    assert row_multiset(records_df) == row_multiset([(i, None) for i in range(30_000)])
    per_line_plan, per_block_plan = executed_plan(records_df).split(
        "Generate posexplode"
    )
    assert (
        not re.search("Exchange|Join|array_position", per_line_plan)
        and "array_position" in per_block_plan
    )


def test_feed_filter_does_not_open_files_from_other_feeds(stage):
    write_stage_file(stage, MON, "wanted.csv", "id", "1")
    # This synthetic file is not valid gzip, so opening it would fail.
    write_stage_file(stage, MON, "other.csv.gz", "not compressed")
    assert stage.files(feeds=["WANTED"]).lines().where("line_text != ''").count() == 2


def test_restore_stage_preserves_archived_bytes_and_lines(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    files = {
        "2025_06/2025_06_04/a b.csv": [
            "\ufeffid|name",
            *(f"{i}|é \\\"'" for i in range(40)),
            "",
            "x",
        ],
        "2025_06/2025_06_04/b.csv": ["id"],
        "2025_06/2025_06_04/empty.csv": [],
    }
    rows = [
        (path, *line)
        for path, lines in files.items()
        for line in list(enumerate(lines, 1)) or [(0, "")]
    ]
    archive_df = create_local_df(spark, reversed(rows), ARCHIVE_COLUMNS)
    folder = tmp_path / "my stage [1]"
    restore_stage(archive_df, str(folder))

    for path, lines in files.items():
        assert (folder / path).read_text() == "".join(f"{line}\n" for line in lines)
    restored_df = Stage(spark, str(folder)).files(WED).lines().where("line_text != ''")
    assert row_multiset(restored_df) == row_multiset(
        archived_lines(archive_df).where("line_text != ''"), *restored_df.columns
    )


def test_large_file_is_written_in_parts_and_concatenated_in_order(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    part_sizes, original_close = [], TempFolder.close

    def record_part_sizes_and_close(temp_folder: TempFolder) -> None:
        part_sizes.extend(
            part.stat().st_size for part in Path(temp_folder.location).iterdir()
        )
        original_close(temp_folder)

    monkeypatch.setattr(TempFolder, "close", record_part_sizes_and_close)
    files = {
        "day/large.csv": [f"{i}|é\r" for i in range(20_000)],
        "day/small.csv": ["id", "", "1"],
    }
    rows = [
        (path, 3 * i, line)
        for path, lines in files.items()
        for i, line in enumerate(lines)
    ]
    write_lines(
        create_local_df(spark, reversed(rows), ARCHIVE_COLUMNS),
        str(tmp_path),
        "line_no",
    )

    for path, lines in files.items():
        assert (tmp_path / path).read_bytes() == "".join(
            f"{line}\n" for line in lines
        ).encode()
    assert part_sizes and max(part_sizes) < sum(part_sizes) / 4
    assert [path.name for path in tmp_path.iterdir()] == ["day"]


def test_record_is_not_used_as_header_when_first_line_is_missing(spark, stage):
    restore_stage(
        create_local_df(
            spark, [("2025_06/2025_06_04/a.csv", 2, "1|x")], ARCHIVE_COLUMNS
        ),
        stage.folder,
    )
    assert set(row_multiset(stage.files().lines(), "columns")) == {(None,)}


def test_restore_stage_rejects_path_traversal(spark, tmp_path):
    # The path traversal entry is synthetic test data.
    archive_df = create_local_df(spark, [("../outside.csv", 1, "id")], ARCHIVE_COLUMNS)
    with pytest.raises(Exception, match="leaves the stage folder"):
        restore_stage(archive_df, str(tmp_path / "stage"))
    assert not (tmp_path / "outside.csv").exists()


def test_archived_headers_can_be_joined_back_to_source_archive(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rows = [
        (f"2025_06/2025_06_0{day}/a.csv", line_no, "id")
        for day in (3, 4)
        for line_no in (1, 2)
    ]
    create_local_df(spark, rows, ARCHIVE_COLUMNS).write.parquet(
        str(tmp_path / "archive")
    )
    archive_df = spark.read.parquet(str(tmp_path / "archive"))
    assert row_multiset(
        archived_lines(archive_df, latest_rows(archived_headers(archive_df), ["feed"])),
        "calc_dt",
    ) == {(WED,): 2}
