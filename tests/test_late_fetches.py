"""Tests that incremental collection runs match a single run however fetches are batched. Payloads are synthetic."""

import random
import shutil

import pytest
from marketscope.plans import collection
from marketscope.sources.schemas import COLLECTED_TABLES
from marketscope.sources.store import Store
from tests import awkward_data
from tests.support import timestamp_at, write_input_file, records
from tests.test_collection import queued, make_detail_fetch

ROWS = awkward_data.tables()
FETCH_TABLES = ("discovery_fetches", "detail_payloads")


def table_contents(store: Store) -> dict[str, list[str]]:
    return {
        name: sorted(map(repr, records(df.drop("id"))))
        for name, df in store.read_all(COLLECTED_TABLES).items()
    }


def search(fetch_id: int, hours: float, *app_ids: str, **fields) -> dict:
    task = {"source": "search", "country": "us", "keyword": "k"}
    return {
        **task,
        "fetch_id": fetch_id,
        "fetched_at": timestamp_at(hours),
        "app_ids": app_ids,
        **fields,
    }


def random_batch(fetches: list[dict], run_index: int) -> list[dict]:
    return random.Random(5).sample(fetches, len(fetches))[run_index::3]


def newest_first_batch(fetches: list[dict], run_index: int) -> list[dict]:
    """Return a run's batch, newest first to maximize late arrivals, with some duplicates from the previous batch."""
    ordered = sorted(fetches, key=lambda fetch: fetch["fetched_at"], reverse=True)
    batch_size = len(fetches) // 3 + 1
    return ordered[max(0, run_index * batch_size - 20) : (run_index + 1) * batch_size]


def backfill(spark, input_dir, output_dir) -> Store:
    for job in (
        collection.run_queue_merge,
        collection.run_app_upsert,
        collection.run_serial_append,
    ):
        store = job(spark, input_dir, output_dir)
    return store


def test_single_app_update_rewrites_one_bucket_per_table(spark, tmp_path):
    app_ids = [f"app.n{number}" for number in range(300)]
    write_input_file(tmp_path, "app_queue", map(queued, app_ids))
    write_input_file(
        tmp_path,
        "detail_payloads",
        [
            make_detail_fetch(fetch_id, app_id, 10)
            for fetch_id, app_id in enumerate(app_ids)
        ],
    )
    first_store = collection.run_extraction(spark, tmp_path, tmp_path / "out")
    write_input_file(
        tmp_path,
        "detail_payloads",
        [make_detail_fetch(999, app_ids[0], 1, title="earlier")],
    )
    second_store = collection.run_extraction(spark, tmp_path, tmp_path / "out")
    for table_name in ("app_queue", "apps", "deciding_visits"):
        before = set(first_store.folders(table_name))
        after = set(second_store.folders(table_name))
        assert (len(before), len(before - after), len(after - before)) == (16, 1, 1)
    assert records(second_store.read("apps").dropna(subset="title"), "app_id") == [
        (app_ids[0],)
    ]


def test_deferred_and_externally_queued_apps_are_processed_without_new_payloads(
    spark, tmp_path
):
    def run_and_get_done_ids(**job_options) -> list[str]:
        queue_df = collection.run_extraction(
            spark, tmp_path, tmp_path / "out", **job_options
        ).read("app_queue")
        return [
            app_id for app_id, in records(queue_df.where("status = 'done'"), "app_id")
        ]

    write_input_file(tmp_path, "app_queue", [queued("a.b", 9), queued("c.d", 1)])
    write_input_file(
        tmp_path,
        "detail_payloads",
        [
            make_detail_fetch(1, "a.b", 1),
            make_detail_fetch(2, "c.d", 1),
            make_detail_fetch(3, "e.f", 1),
        ],
    )
    assert run_and_get_done_ids(backlog_limit=1) == ["a.b"]
    assert run_and_get_done_ids(backlog_limit=1) == ["a.b", "c.d"]
    new_app_df = spark.sql(
        "SELECT 'e.f' AS app_id, 'pending' AS status, 1L AS source_count"
    )
    Store(spark, tmp_path / "out").commit(append={"app_queue": new_app_df})
    assert run_and_get_done_ids() == ["a.b", "c.d", "e.f"]


def test_backfilled_fetch_stays_counted_when_superseded_in_discovery(spark, tmp_path):
    write_input_file(tmp_path, "discovery_fetches", [search(2, 10, "a.b")])
    collection.run_discovery(spark, tmp_path, tmp_path / "out")
    collection.run_queue_merge(spark, tmp_path, tmp_path / "out")
    write_input_file(tmp_path, "discovery_fetches", [search(1, 5, "c.d")])
    queue_df = collection.run_discovery(spark, tmp_path, tmp_path / "out").read(
        "app_queue"
    )
    assert records(queue_df, "app_id", "source_count") == [("a.b", 1), ("c.d", 1)]
