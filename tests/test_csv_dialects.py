"""Tests for CSV dialect detection, including round trips from Python's csv writer. All records are synthetic."""

import csv
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from marketscope.sources import archive_csv, csv_records
from marketscope.sources.csv_dialects import detect_dialects
from marketscope.sources.snapshot_csv import CsvStore
from tests.support import timestamp_at, records


def write(path: Path, rows: list[list], **dialect) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file, **dialect).writerows(rows)


def file_name():
    return F.substring_index("file", "/", -1)


@pytest.fixture
def small_splits(settings) -> None:
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )


def test_detection_prefers_consistent_delimiter_over_most_frequent(spark, tmp_path):
    files = {
        "decimal commas": "price;score\n" + "1,5;4,25\n" * 9,
        "long text": 'id|text\n1|"' + "a, b, c\n" * 50 + '"\n',
        "quoted header": '"a,b,c"\tprice, net\n' + "1\t2\n" * 9,
        "titled": "Export of Monday\n" + "a;b;c\n" * 9,
        "one column": "id\na;b\nc\nd\n",
    }
    for name, text in files.items():
        (tmp_path / name.replace(" ", "-")).write_text(text)
    dialects_df = detect_dialects(csv_records.read_lines(spark, str(tmp_path)))
    assert dict(records(dialects_df, file_name(), "dialect")) == {
        "decimal-commas": "semicolon",
        "long-text": "pipe",
        "quoted-header": "tab",
        "titled": "semicolon",
        "one-column": "comma",
    }


@pytest.mark.usefixtures("small_splits")
def test_single_line_records_are_not_shuffled_or_checkpointed(
    spark, tmp_path, monkeypatch
):
    rows = [
        ["a.b", "two\nlines" if number % 400 == 0 else 'one; "line"', number]
        for number in range(2000)
    ]
    write(
        tmp_path / "archive.csv", [["appId", "title", "ratings"], *rows], delimiter=";"
    )
    checkpointed_dfs = []
    original_checkpoint = csv_records.checkpoint
    monkeypatch.setattr(
        csv_records,
        "checkpoint",
        lambda df: checkpointed_dfs.append(original_checkpoint(df))
        or checkpointed_dfs[-1],
    )
    result_df = archive_csv.read_files(spark, str(tmp_path))
    assert records(result_df.where("outcome = 'loaded'"), "ratings", "title") == [
        (row[2], row[1]) for row in rows
    ]
    assert max(df.count() for df in checkpointed_dfs) < 60
    assert (
        "Exchange hashpartitioning"
        not in result_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.usefixtures("small_splits")
def test_csv_snapshot_is_read_in_parallel_with_per_file_headers(spark, tmp_path):
    rows = [
        [number, f"line one\nline {number}" if number % 3 else ""]
        for number in range(1500)
    ]
    write(
        tmp_path / "apps.csv/large",
        [["ratings", "description"], *rows],
        quoting=csv.QUOTE_ALL,
    )
    write(
        tmp_path / "apps.csv/other",
        [["description", "extra", "ratings"], [None, "x", -1]],
        delimiter="\t",
    )
    actual = records(
        CsvStore(spark, tmp_path).read("apps"),
        "ratings",
        "description",
        F.spark_partition_id(),
    )
    assert [list(row[:2]) for row in actual] == [[-1, None], *rows] and len(
        {row[2] for row in actual}
    ) > 10
    write(tmp_path / "apps.csv/broken", [["ratings", "description"], [1, 2, 3]])
    with pytest.raises(Exception, match="broken: wrong field count"):
        CsvStore(spark, tmp_path).read("apps").collect()
