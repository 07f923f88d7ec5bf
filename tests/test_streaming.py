"""Streaming results must match the SQL spec over all fetches, regardless of order, batching, restarts and replays."""

import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from marketscope.registry import load_sql_specifications
from marketscope.sources.store import Store
from marketscope.streaming import details, discovery, visits
from marketscope.streaming.runner import ChangeLog, TriggerConfig, commit_batch
from marketscope.streaming.seen import SeenFetchBitmap
from tests import awkward_data
from tests.support import (
    assert_results_equal,
    timestamp_at,
    create_df,
    write_input_file,
    records,
    run_sql,
)

ROWS = awkward_data.tables()
STREAMS = {
    "stream_discovery_signals": (
        discovery.start_signals,
        "discovery_fetches",
        discovery.new_signals,
    ),
    "stream_sighting_counts": (
        discovery.start_sighting_counts,
        "discovery_fetches",
        discovery.SIGHTING_COUNTS.read,
    ),
    "stream_task_status": (
        discovery.start_task_status,
        "discovery_fetches",
        lambda store: store.read(discovery.TASK_STATUS),
    ),
    "stream_app_details": (
        details.start_details,
        "detail_payloads",
        details.app_overview,
    ),
    "stream_visit_completeness": (
        visits.start_visits,
        "detail_payloads",
        visits.current_visits,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_out_of_order_batches_restart_and_replay(
    spark, tmp_path, monkeypatch, name
):
    start_stream, source_table, read_result = STREAMS[name]
    fetches = random.Random(8).sample(ROWS[source_table], len(ROWS[source_table]))
    write_input_file(tmp_path, "discovery_signals", ROWS["discovery_signals"])
    write_input_file(tmp_path, "markets", ROWS["markets"])

    def run_stream_and_verify() -> None:
        start_stream(
            spark,
            str(tmp_path),
            str(tmp_path / "out"),
            TriggerConfig(files_per_batch=1),
        ).awaitTermination()
        assert_results_equal(
            read_result(Store(spark, tmp_path / "out")),
            run_sql(tmp_path, load_sql_specifications()[name]),
        )

    for batch_index in (0, 1):
        write_input_file(tmp_path, source_table, fetches[batch_index::4])
    run_stream_and_verify()

    # Simulate a crash after the store commits a batch but before Spark checkpoints it, so the batch is replayed.
    original_commit = Store.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise InterruptedError

    for batch_index in (2, 3):
        write_input_file(tmp_path, source_table, fetches[batch_index::4])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "commit", commit_then_fail)
        run_stream_and_verify()
    run_stream_and_verify()


def test_seen_fetch_bitmap_is_exact_and_stores_64_ids_per_row(spark, tmp_path):
    store = Store(spark, tmp_path)
    seen_fetches = SeenFetchBitmap("seen")
    ids_df = spark.range(-640, 63_360).toDF("fetch_id")
    for batch_df in (
        ids_df.where("fetch_id % 7 != 0"),
        ids_df.where("fetch_id % 14 = 0"),
    ):
        commit_batch(
            store,
            {
                seen_fetches.log: seen_fetches.bitmap(
                    seen_fetches.unseen(store, batch_df)
                )
            },
        )
    assert records(seen_fetches.unseen(store, ids_df)) == [
        (n,) for n in range(-640, 63_360) if n % 14 == 7
    ]
    assert seen_fetches.log.read(store).count() == 1000
    boundary_ids_df = create_df(spark, "fetch_id bigint", [(-(2**63),), (2**63 - 1,)])
    commit_batch(
        store,
        {seen_fetches.log: seen_fetches.bitmap(boundary_ids_df.where("fetch_id > 0"))},
    )
    assert records(seen_fetches.unseen(store, boundary_ids_df)) == [(-(2**63),)]


def test_market_fetch_is_pending_until_baseline_arrives(spark, tmp_path):
    def process_batch(*fetches: tuple[int, int | None, str]) -> Store:
        common_fields = {"app_id": "a.b", "country": "us"}
        rows = [
            {
                **common_fields,
                "fetch_id": fetch_id,
                "fetched_at": timestamp_at(fetch_id),
                "baseline_id": baseline_id,
                "payload": payload,
            }
            for fetch_id, baseline_id, payload in fetches
        ]
        write_input_file(tmp_path, "detail_payloads", rows)
        details.start_details(
            spark, str(tmp_path), str(tmp_path / "out")
        ).awaitTermination()
        return Store(spark, tmp_path / "out")

    # Synthetic payloads.
    store = process_batch(
        (2, 1, '{"ratings": 2}'), (4, 3, '{"ratings": 4}'), (9, 8, "{}")
    )
    assert records(details.get_pending_fetches(store), "fetch_id") == [(2,), (4,), (9,)]
    assert details.current_country_stats(store).isEmpty()
    pending_folders = store.folders(details.EARLY_FIGURES.name)

    store = process_batch(
        (1, None, '{"minInstalls": 5}'),
        (3, None, '{"minInstalls": 100000}'),
        (5, None, "<html>"),
    )
    assert records(details.get_pending_fetches(store), "fetch_id") == [(9,)]
    assert (
        store.folders(details.EARLY_FIGURES.name)[:1] == pending_folders
    ), "waiting figures are not rewritten"
    assert records(details.current_country_stats(store), "ratings") == [(4,)]
    assert records(details.OUTCOMES.read(store), "fetch_id", "status") == [
        (1, "skipped_low_installs"),
        (3, "done"),
        (5, "failed"),
    ]


@pytest.mark.parametrize("name", ["stream_discovery_signals", "stream_task_status"])
def test_single_market_batch_reads_only_state_for_that_market(
    spark, tmp_path, monkeypatch, name
):
    start_stream, _, read_result = STREAMS[name]

    def process_batch(**fetch_id_by_country: int) -> None:
        search_fields = {"source": "search", "keyword": "k", "app_ids": ["a.b", "c.d"]}
        rows = [
            {
                **search_fields,
                "country": country,
                "fetch_id": n,
                "fetched_at": timestamp_at(-n),
            }
            for country, n in fetch_id_by_country.items()
        ]
        write_input_file(tmp_path, "discovery_fetches", rows)
        start_stream(spark, str(tmp_path), str(tmp_path / "out")).awaitTermination()

    write_input_file(
        tmp_path,
        "discovery_signals",
        [{"signal_key": f"a.b|search|{country}||k||1"} for country in ("us", "jp")],
    )
    process_batch(us=1, jp=2)
    scanned_rows = []
    original_read_files = Store._read_files

    def spy_on_read_files(store, table, *args):
        df = original_read_files(store, table, *args)
        if store.root.endswith("/out") and table != discovery.TASK_STATUS:
            scanned_rows.extend(records(df))
        return df

    with monkeypatch.context() as patch:
        patch.setattr(Store, "_read_files", spy_on_read_files)
        process_batch(us=3)
    assert "us" in repr(scanned_rows) and "jp" not in repr(scanned_rows)
    assert_results_equal(
        read_result(Store(spark, tmp_path / "out")),
        run_sql(tmp_path, load_sql_specifications()[name]),
    )


def test_interval_trigger_picks_up_new_files_while_running(spark, tmp_path):
    search_fields = {
        "source": "search",
        "country": "us",
        "app_ids": ["a.b"],
        "fetched_at": timestamp_at(0),
    }
    write_input_file(tmp_path, "discovery_fetches", [])
    query = discovery.start_sighting_counts(
        spark, str(tmp_path), str(tmp_path / "out"), TriggerConfig(interval="1 second")
    )
    try:
        for fetch_count in (1, 2):
            write_input_file(
                tmp_path,
                "discovery_fetches",
                [{**search_fields, "fetch_id": fetch_count}],
            )
            query.processAllAvailable()
            assert records(
                discovery.SIGHTING_COUNTS.read(Store(spark, tmp_path / "out")),
                "sighting_count",
            ) == [(fetch_count,)]
    finally:
        query.stop()


def test_change_log_compaction_preserves_rows(spark, tmp_path):
    store = Store(spark, tmp_path)
    change_log = ChangeLog("numbers", lambda df: df.distinct(), compact_after=2)
    for batch_index in range(5):
        commit_batch(store, {change_log: spark.range(batch_index, batch_index + 2)})
        assert len(store.folders("numbers")) <= 2
        assert records(change_log.read(store)) == [
            (number,) for number in range(batch_index + 2)
        ]
