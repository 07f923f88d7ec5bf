"""Test the table store, the shared scratch directory and the CSV formats."""

import csv
import io
import random
import shutil
from decimal import Decimal, InvalidOperation
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from marketscope.analysis import queries
from marketscope.sources import archive_csv, csv_records, scratch
from marketscope.sources.schemas import ARCHIVE_APPS_SCHEMA, TABLE_SCHEMAS
from marketscope.sources.snapshot_csv import CsvStore
from marketscope.sources.store import DerivedTable, Store
from tests.support import (
    timestamp_at,
    write_input_file,
    records,
    sample_data_dir,
    table,
)


def failing(spark):
    return spark.range(3).select(
        F.raise_error(F.lit("stopped")).cast("bigint").alias("id")
    )


def test_commit_is_atomic(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit(replace={"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="stopped"):
        store.commit(
            replace={"a": spark.range(5)},
            append={"b": failing(spark)},
            notes={"step": 2},
        )
    reopened = Store(spark, tmp_path)
    assert (
        reopened.read("a").count(),
        reopened.read("b").count(),
        reopened.note("step"),
    ) == (1, 1, None)


def test_reads_are_snapshot_isolated_from_replace_and_append(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit(replace={"a": spark.range(2)})
    snapshot_df = store.read("a")
    store.commit(replace={"a": snapshot_df.selectExpr("id + 10 AS id")})
    store.commit(append={"a": spark.range(1)})
    assert (records(snapshot_df), records(store.read("a"))) == (
        [(0,), (1,)],
        [(0,), (10,), (11,)],
    )


def test_superseded_returns_only_unreferenced_folders(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit(
        replace={"a": spark.range(1), "b": spark.range(1), "c": spark.range(1)}
    )
    replaced_folders = store.folders("a")
    referenced_folders = store.folders("b")
    store.commit(
        {"a": spark.range(2), "b": spark.range(2)},
        {"c": spark.range(2)},
        {"earlier": referenced_folders},
    )
    store.commit_routed(spark.range(1), F.lit("d"), {"d": ["id"]})
    assert store.superseded() == replaced_folders


def test_store_rejects_concurrent_writer_schema_mismatch_and_unknown_table(
    spark, tmp_path
):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit(replace={"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.commit(replace={"a": spark.range(2)})
    with pytest.raises(ValueError):
        first_writer.commit(append={"a": spark.range(1).toDF("other")})
    with pytest.raises(KeyError):
        first_writer.read("b")
    assert Store(spark, tmp_path).read("a").count() == 1


def test_store_can_be_copied_to_path_with_spaces(spark, tmp_path):
    Store(spark, tmp_path / "here").commit(replace={"a": spark.range(3)})
    copied_store = Store(
        spark, shutil.copytree(tmp_path / "here", tmp_path / "over there")
    )
    assert "over there" in copied_store.folders("a")[0]
    assert copied_store.read("a", copied_store.files("a")).count() == 3


def test_materialize_rebuilds_only_when_missing_stale_corrupt_or_forced(
    spark, tmp_path
):
    valid_table = DerivedTable(lambda: spark.range(1), "v1")
    failing_table = DerivedTable(lambda: failing(spark), "v1")
    with pytest.raises(Exception, match="stopped"):
        Store(spark, tmp_path).materialize({"a": valid_table, "b": failing_table})
    store = Store(spark, tmp_path)
    assert store.materialize({"a": valid_table, "b": valid_table}) == ["b"]
    assert store.materialize(
        {"a": valid_table._replace(inputs="v2"), "b": valid_table}
    ) == ["a"]
    assert store.materialize({"b": valid_table}, refresh=True) == ["b"]
    Path(urlsplit(store.files("b")[0]).path).write_bytes(b"cut off")
    assert store.materialize({"b": valid_table}) == ["b"]
    assert store.materialize({"b": valid_table}) == []


def test_fingerprint_changes_when_file_is_overwritten_with_same_size(spark, tmp_path):
    write_input_file(tmp_path, "big_tech_names", [{"brand": "aaaa"}])
    original_fingerprint, (file,) = Store(spark, tmp_path).fingerprint(
        "big_tech_names"
    ), tmp_path.glob("*/*.parquet")
    assert Store(spark, tmp_path).fingerprint("big_tech_names") == original_fingerprint
    file.write_bytes(file.read_bytes().replace(b"aaaa", b"bbbb"))
    assert Store(spark, tmp_path).fingerprint("big_tech_names") != original_fingerprint


def test_read_spread_repartitions_only_large_tables_with_few_files(spark, data_dirs):
    def count_partitions(data_dir: str, name: str) -> int:
        return (
            Store(spark, data_dir)
            .read_spread(name)
            .select(F.spark_partition_id())
            .distinct()
            .count()
        )

    assert count_partitions(sample_data_dir("sf0.1"), "archive_apps") >= min(
        spark.sparkContext.defaultParallelism, 8
    )
    assert count_partitions(data_dirs["sample"], "markets") == 1


def test_scratch_uses_checkpoint_dir_and_staging_cleans_up(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.get_scratch_folder(spark)
    with scratch.staging(spark) as stage:
        files = [
            Path(urlsplit(file).path) for file in stage(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


@pytest.mark.parametrize(
    ("master", "folder"),
    [
        ("yarn", "hdfs:///tables/scratch"),
        ("local-cluster[2,1,999]", "hdfs:///tables/scratch"),
        ("local[2]", "/here"),
    ],
)
def test_default_scratch_folder_is_never_local_on_a_cluster(
    monkeypatch, master, folder
):
    monkeypatch.setenv(scratch.LOCAL_SCRATCH_ENV_VAR, "/here")
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:///tables"}
    )
    assert scratch.get_scratch_folder(session) == folder


def test_cluster_without_shared_storage_is_rejected():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    session = SimpleNamespace(
        sparkContext=context,
        conf={"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"},
    )
    with pytest.raises(ValueError, match="all executors"):
        scratch.get_scratch_folder(session)


def test_snapshot_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "apps.csv").write_text("score,unknown,app_id\n4.5,x,a.b\n")
    assert records(
        CsvStore(spark, tmp_path).read("apps"), "app_id", "genre", "score"
    ) == [("a.b", None, 4.5)]
    with pytest.raises(ValueError, match="genre"):
        CsvStore(spark, tmp_path, required={"apps": ["app_id", "genre"]}).read("apps")


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Synthetic text, deliberately built from characters that CSV parsers treat specially.
    rng = random.Random(6)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\r",
        "\n",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "é🌱",
        "a",
        "NA",
    ]

    def random_text() -> str | None:
        return (
            "".join(rng.choices(tokens, k=rng.randrange(5)))
            if rng.random() < 0.9
            else None
        )

    rows = [
        {
            "app_id": random_text(),
            "title": random_text(),
            "recent_changes": random_text(),
            "screenshots": [random_text()],
            "ratings": i,
        }
        for i in range(5000)
    ]
    apps_df = table(
        spark,
        "apps",
        [
            *rows,
            {"ratings": -1, "scraped_at": timestamp_at(1e-9 * 278), "score": 0.1 + 0.2},
        ],
    )
    CsvStore(spark, tmp_path).commit(replace={"apps": apps_df})
    assert records(CsvStore(spark, tmp_path).read("apps")) == records(apps_df)


def test_reads_snapshot_exported_from_database(spark, tmp_path):
    header = ",".join(TABLE_SCHEMAS["app_country_stats"])
    row = '1,a.b,us,"1,000+",1000.0,4.5,,3,0,t,2026-04-13,2026-04-13 03:00:00+02'
    (tmp_path / "app_country_stats.csv").write_text(f"{header}\r\n{row}\r\n")
    expected = (
        1,
        "a.b",
        "us",
        "1,000+",
        1000,
        4.5,
        None,
        3,
        0.0,
        True,
        timestamp_at(0).date(),
        timestamp_at(1),
    )
    assert records(CsvStore(spark, tmp_path).read("app_country_stats")) == [expected]


def test_parse_records_matches_python_csv_and_decimal_parsers(spark):
    # Synthetic titles and numbers, deliberately built from characters that exercise parser edge cases.
    rng, source_rows = random.Random(9), []
    for _ in range(3000):
        title = "".join(
            rng.choices(
                ['"', ",", "\\", "\r", "\n", " ", "a", "🌱"], k=rng.randrange(6)
            )
        )
        ratings_text = "".join(
            rng.choices("0000111999.e-+ ", k=rng.choice([1, 2, 3, 4, 5, 20]))
        )
        source_rows.append(
            dict.fromkeys(ARCHIVE_APPS_SCHEMA, "")
            | {"app_id": "a.b", "title": title, "ratings": ratings_text}
        )

    def to_csv_record(fields: dict[str, str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields.values())
        return buffer.getvalue().removesuffix("\r\n")

    def parse_bigint(text: str) -> int | None:
        try:
            value = Decimal(text)
        except InvalidOperation:
            return None
        return (
            int(value)
            if -(2**63) <= value < 2**63 and value == value.to_integral_value()
            else None
        )

    rows = [
        {"record_id": record_id, "csv_text": to_csv_record(fields)}
        for record_id, fields in enumerate(source_rows)
    ]
    parsed_df = archive_csv.parse_records(table(spark, "archive_records", rows))
    expected = [
        (record_id, fields["title"] or None, parse_bigint(fields["ratings"]))
        for record_id, fields in enumerate(source_rows)
    ]
    assert (
        records(parsed_df.where("outcome = 'loaded'"), "record_id", "title", "ratings")
        == expected
    )


def test_multiline_csv_is_split_across_tasks_and_stray_quote_rejects_only_one_record(
    spark, tmp_path, settings
):
    # Synthetic titles, deliberately built from CSV special characters, plus three deliberately malformed records.
    rng, buffer = random.Random(3), io.StringIO()
    titles = [
        "".join(
            rng.choices(['"', ",", "\r\n", "\n", "\n", "word"], k=rng.randrange(1, 7))
        )
        for _ in range(600)
    ]
    titles[5], titles[6] = "a long text\n" * 500, "\n"
    malformed = {100: 'a.b,"open,1', 200: 'a.b,a"b,1', 300: 'a.b,"a"b,1'}
    for index, title in enumerate(titles):
        buffer.write(malformed[index] + "\r\n" if index in malformed else "")
        csv.writer(buffer).writerow(["a.b", title, index])
    (tmp_path / "archive.csv").write_text(
        "appId,title,ratings\r\n" + buffer.getvalue(), newline=""
    )
    # A quote on its own line is ambiguous: it could close one record or open the next.
    (tmp_path / "lone quotes.csv").write_text(
        'appId\n"first\n"\nplain\n"\nlast"\n"never closed\nafter\n'
    )

    settings(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    assert (
        csv_records.read_lines(spark, str(tmp_path / "archive.csv"))
        .select("split")
        .distinct()
        .count()
        > 5
    )
    parsed_df = scratch.checkpoint(archive_csv.read_files(spark, str(tmp_path)))
    assert records(parsed_df.where("app_id = 'a.b'"), "ratings", "title") == list(
        enumerate(titles)
    )
    assert records(parsed_df.where("app_id != 'a.b'"), "app_id") == [
        ("\nlast",),
        ("after",),
        ("first\n",),
        ("plain",),
    ]
    rejected = records(parsed_df.where("outcome = 'rejected'"), "csv_text", "reason")
    assert rejected == [
        (line, "malformed field")
        for line in sorted([*malformed.values(), '"never closed'])
    ]
