"""Tests for the collection jobs against a sequential reference crawler, and for their restart behaviour.

All payloads are synthetic.
"""

import json
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Column
from pyspark.sql import functions as F
from marketscope.ingest.planning import load_markets
from marketscope.plans import collection
from marketscope.sources.schemas import COLLECTED_TABLES, TASK_FIELDS
from marketscope.sources.store import Store
from tests import awkward_data
from tests.support import (
    timestamp_at,
    write_input_file,
    records,
    sample_data_dir,
    table,
)

ROWS = awkward_data.tables()


def deduplicate_and_sort_fetches(fetches: list[dict]) -> list[dict]:
    return sorted(
        {fetch["fetch_id"]: fetch for fetch in fetches}.values(),
        key=lambda f: (f["fetched_at"], f["fetch_id"]),
    )


def make_key(*parts) -> str:
    return "|".join(str(part or "") for part in parts)


def ranked_apps(
    fetch: dict, chart_length: int, search_length: int
) -> list[tuple[int, str]]:
    def is_valid_app_id(text: str | None) -> bool:
        segments = (text or "").split(".")
        return len(segments) > 1 and all(
            re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", segment) for segment in segments
        )

    if fetch["source"] == "search":
        return [
            (rank, app_id)
            for rank, app_id in enumerate((fetch["app_ids"] or [])[:search_length], 1)
            if is_valid_app_id(app_id)
        ]
    text = (
        " ".join(filter(None, fetch["pages"] or []))
        if fetch["source"] == "chart_page"
        else ""
    )
    candidate_ids = re.findall(
        r"(?:details\?id=|\\u003d)(\w+(?:\.\w+)*)", text, re.ASCII
    )
    return list(enumerate(dict.fromkeys(filter(is_valid_app_id, candidate_ids)), 1))[
        :chart_length
    ]


def parse_document(fetch: dict) -> dict | None:
    try:
        document = json.loads(fetch["payload"] or "")
    except ValueError:
        return None
    return document if isinstance(document, dict) and fetch["error"] is None else None


def snapshot(store: Store) -> dict[str, str]:
    return {
        name: repr(records(df)) for name, df in store.read_all(COLLECTED_TABLES).items()
    }


def is_appended(table_name: str) -> Column:
    return F.col("id") > max(row["id"] for row in ROWS[table_name])


def make_detail_fetch(
    fetch_id: int, app_id: str, hours: float, baseline_id: int | None = None, **payload
) -> dict:
    fetch = {
        "fetch_id": fetch_id,
        "app_id": app_id,
        "country": "us",
        "fetched_at": timestamp_at(hours),
        "baseline_id": baseline_id,
    }
    return {**fetch, "payload": json.dumps({"minInstalls": 100_000, **payload})}


def queued(app_id: str, sightings: int = 1) -> dict:
    return {"app_id": app_id, "status": "pending", "source_count": sightings}


@pytest.mark.usefixtures("spread_out")
def test_discovery_matches_sequential_reference(spark, data_dirs, tmp_path):
    done_tasks = {
        task["task_key"] for task in ROWS["discovery_tasks"] if task["status"] == "done"
    }
    source_counts = {app["app_id"]: app["source_count"] for app in ROWS["app_queue"]}
    existing_keys = {signal["signal_key"] for signal in ROWS["discovery_signals"]}
    new_signals = {}
    for fetch in deduplicate_and_sort_fetches(ROWS["discovery_fetches"]):
        task_key = make_key(*map(fetch.get, TASK_FIELDS))
        if task_key in done_tasks:
            continue
        for rank, app_id in ranked_apps(fetch, 7, 5):
            source_counts[app_id] = source_counts.get(app_id, 0) + 1
            if make_key(app_id, task_key, rank) not in existing_keys:
                new_signals.setdefault(
                    make_key(app_id, task_key, rank), fetch["fetched_at"]
                )
        if fetch["error"] is None:
            done_tasks.add(task_key)

    store = collection.run_discovery(
        spark, data_dirs["awkward"], tmp_path, chart_length=7, search_length=5
    )
    signals_df = store.read("discovery_signals")
    assert records(store.read("app_queue"), "app_id", "source_count") == sorted(
        source_counts.items()
    )
    appended_df = signals_df.where(is_appended("discovery_signals"))
    assert records(appended_df, "signal_key", "discovered_at") == sorted(
        new_signals.items()
    )
    assert signals_df.where(~is_appended("discovery_signals")).count() == len(
        ROWS["discovery_signals"]
    )
    assert {
        key
        for key, in records(
            store.read("discovery_tasks").where("status = 'done'"), "task_key"
        )
    } == done_tasks


@pytest.mark.usefixtures("spread_out")
def test_extraction_matches_sequential_reference(spark, data_dirs, tmp_path):
    backlog = {
        app["app_id"]
        for app in ROWS["app_queue"]
        if app["status"] in ("pending", "failed")
    }
    apps = {app["app_id"]: (app["title"], app["genre"]) for app in ROWS["apps"]}
    valid_fetches = [
        (fetch, parse_document(fetch))
        for fetch in deduplicate_and_sort_fetches(ROWS["detail_payloads"])
        if parse_document(fetch) is not None
    ]
    saved_baseline_ids, new_stats = set(), {}
    for fetch, document in valid_fetches:
        if fetch["baseline_id"] is None and fetch["app_id"] in backlog:
            backlog.remove(fetch["app_id"])
            if document.get("minInstalls") in (1_000_000, 5_000_000):
                saved_baseline_ids.add(fetch["fetch_id"])
                _, genre = apps.get(fetch["app_id"], (None, document.get("genre")))
                apps[fetch["app_id"]] = (document.get("title"), genre)
    existing_keys = {
        (row["app_id"], row["country"], row["scrape_date"])
        for row in ROWS["app_country_stats"]
    }
    for fetch, document in valid_fetches:
        stats_key = (fetch["app_id"], fetch["country"], fetch["fetched_at"].date())
        if (
            fetch["baseline_id"] in saved_baseline_ids
            and stats_key not in existing_keys
        ):
            new_stats.setdefault(stats_key, document.get("ratings"))

    store = collection.run_extraction(
        spark, data_dirs["awkward"], tmp_path, install_floor=500_000
    )
    appended_df = store.read("app_country_stats").where(
        is_appended("app_country_stats")
    )
    assert new_stats and len(apps) > len(ROWS["apps"])
    assert records(store.read("apps"), "app_id", "title", "genre") == [
        (key, *apps[key]) for key in sorted(apps)
    ]
    assert records(appended_df, "app_id", "country", "scrape_date", "ratings") == [
        (*stats_key, new_stats[stats_key]) for stats_key in sorted(new_stats)
    ]


@pytest.mark.parametrize(
    "job",
    [
        collection.run_discovery,
        collection.run_extraction,
        collection.run_signal_merge,
        collection.run_queue_merge,
        collection.run_app_upsert,
        collection.run_country_append,
        collection.run_genre_refresh,
        collection.run_cycle,
    ],
)
def test_job_is_atomic_and_idempotent(spark, data_dirs, tmp_path, monkeypatch, job):
    input_dir = data_dirs["awkward"]
    original = snapshot(Store(spark, input_dir))
    expected = snapshot(job(spark, input_dir, tmp_path / "clean"))
    assert expected != original

    def raise_interrupted(*_):
        raise InterruptedError

    Store(spark, tmp_path / "stopped").start_from(Store(spark, input_dir))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "_publish", raise_interrupted)
        job(spark, input_dir, tmp_path / "stopped")
    assert snapshot(Store(spark, tmp_path / "stopped")) == original
    assert snapshot(job(spark, input_dir, tmp_path / "stopped")) == expected

    written_paths = sorted((tmp_path / "stopped").rglob("*"))
    for parser in (
        "ingest.details.parse_payloads",
        "plans.collection.parse_fetches",
        "ingest.sightings.parse_fetches",
    ):
        monkeypatch.setattr(f"marketscope.{parser}", raise_interrupted)
    assert snapshot(job(spark, input_dir, tmp_path / "stopped")) == expected
    assert sorted((tmp_path / "stopped").rglob("*")) == written_paths


def test_discovery_after_queue_merge_does_not_drop_signals_or_double_count(
    spark, tmp_path
):
    input_dir = sample_data_dir("sf0.001")
    discovery_only = snapshot(
        collection.run_discovery(spark, input_dir, tmp_path / "alone")
    )
    after_merge = snapshot(
        collection.run_queue_merge(spark, input_dir, tmp_path / "both")
    )
    assert snapshot(
        collection.run_discovery(spark, input_dir, tmp_path / "both")
    ) == discovery_only | {"app_queue": after_merge["app_queue"]}


def test_discovery_tasks_match_between_incremental_and_single_runs(spark, tmp_path):
    def make_fetches(first_id: int, hours: int, *errors: str | None) -> list[dict]:
        base_fetch = {
            "source": "search",
            "country": "us",
            "fetched_at": timestamp_at(hours),
            "app_ids": [f"at.h{hours}"],
        }
        return [
            {**base_fetch, "fetch_id": first_id + n, "keyword": f"k{n}", "error": error}
            for n, error in enumerate(errors)
        ]

    for batch in (
        make_fetches(0, 10, "newer", "newer", None, None),
        make_fetches(4, 5, "older", None, "older", None),
    ):
        write_input_file(tmp_path, "discovery_fetches", batch + batch[:1])
        incremental_df = collection.run_discovery(
            spark, tmp_path, tmp_path / "resumed"
        ).read("discovery_tasks")
    assert records(
        incremental_df, "keyword", "status", "last_error", "completed_at"
    ) == [
        ("k0", "failed", "newer", timestamp_at(10)),
        ("k1", "done", None, timestamp_at(5)),
        ("k2", "done", None, timestamp_at(10)),
        ("k3", "done", None, timestamp_at(5)),
    ]
    assert records(incremental_df) == records(
        collection.run_discovery(spark, tmp_path, tmp_path / "once").read(
            "discovery_tasks"
        )
    )


def test_payloads_are_deferred_until_app_is_queued_and_late_failure_does_not_overwrite_state(
    spark, tmp_path
):
    def write_and_run_cycle(payloads: list[dict], *app_ids: str) -> Store:
        write_input_file(tmp_path, "detail_payloads", payloads)
        base_fetch = {
            "source": "search",
            "country": "us",
            "keyword": str(app_ids),
            "fetched_at": timestamp_at(0),
        }
        write_input_file(
            tmp_path,
            "discovery_fetches",
            [{**base_fetch, "fetch_id": len(app_ids), "app_ids": app_ids}],
        )
        return collection.run_cycle(spark, tmp_path, tmp_path / "out")

    write_and_run_cycle(
        [
            make_detail_fetch(2, "a.b", 2, 1, ratings=7),
            {**make_detail_fetch(3, "c.d", 10), "error": "newer"},
        ],
        "c.d",
    )
    assert (
        write_and_run_cycle(
            [
                make_detail_fetch(1, "a.b", 1),
                {**make_detail_fetch(4, "c.d", 5), "error": "older"},
            ]
        )
        .read("apps")
        .isEmpty()
    )
    store = write_and_run_cycle([], "a.b", "c.d")
    assert records(store.read("app_queue"), "app_id", "status", "last_error") == [
        ("a.b", "done", None),
        ("c.d", "failed", "newer"),
    ]
    assert records(store.read("app_country_stats"), "app_id", "ratings") == [("a.b", 7)]
    assert records(store.read("top_apps"), "app_id") == [("a.b",)]


def test_backfills_join_fetches_across_runs_and_keep_latest_listing(spark, tmp_path):
    first_batch = [
        make_detail_fetch(1, "a.b", 30, title="newer"),
        make_detail_fetch(3, "a.b", 2, 2, ratings=3),
    ]
    for batch in (
        first_batch,
        [
            make_detail_fetch(2, "a.b", 1, title="older"),
            make_detail_fetch(4, "a.b", 31, 1, ratings=4),
        ],
    ):
        write_input_file(tmp_path, "detail_payloads", batch)
        collection.run_app_upsert(spark, tmp_path, tmp_path / "out")
        store = collection.run_country_append(spark, tmp_path, tmp_path / "out")
    assert records(store.read("apps"), "title") == [("newer",)]
    assert records(store.read("app_country_stats"), "ratings") == [(3,), (4,)]
    assert records(
        store.read_slices("app_country_stats", [timestamp_at(31).date()]), "ratings"
    ) == [(4,)]


def test_initial_run_requires_only_fetches_and_can_run_in_place(spark, tmp_path):
    base_fetch = {
        "source": "search",
        "country": "us",
        "keyword": "k",
        "app_ids": ["a.b", "1a.b", "a.b", "c.d"],
    }
    write_input_file(
        tmp_path,
        "discovery_fetches",
        [
            {
                **base_fetch,
                "fetch_id": 1,
                "fetched_at": timestamp_at(1),
                "error": "cut short",
            }
        ],
    )
    collection.run_discovery(spark, tmp_path, tmp_path)
    write_input_file(
        tmp_path,
        "discovery_fetches",
        [{**base_fetch, "fetch_id": n, "fetched_at": timestamp_at(n)} for n in (3, 2)],
    )
    store = collection.run_discovery(spark, tmp_path, tmp_path)
    assert records(store.read("discovery_signals"), "app_id", "chart_rank") == [
        ("a.b", 1),
        ("a.b", 3),
        ("c.d", 4),
    ]
    assert records(
        store.read("app_queue"),
        "app_id",
        "source_count",
        "first_discovered_at",
        "last_discovered_at",
    ) == [
        ("a.b", 4, timestamp_at(1), timestamp_at(2)),
        ("c.d", 2, timestamp_at(1), timestamp_at(2)),
    ]
    assert records(
        store.read("discovery_tasks"), "task_key", "status", "app_count", "last_error"
    ) == [("search|us||k|", "done", 3, None)]
    assert store.read("apps").isEmpty()


def test_missing_input_dir_raises_without_initializing_output(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        collection.run_discovery(spark, tmp_path / "typo", tmp_path / "out")
    assert not Store(spark, tmp_path / "out").has("app_queue")


def test_market_fetch_arriving_one_run_after_its_baseline_is_ingested(spark, tmp_path):
    write_input_file(tmp_path, "app_queue", [queued("a.b")])
    write_input_file(tmp_path, "detail_payloads", [make_detail_fetch(1, "a.b", 23)])
    collection.run_extraction(spark, tmp_path, tmp_path / "out")
    write_input_file(
        tmp_path,
        "detail_payloads",
        [
            make_detail_fetch(n, "a.b", hours, 1, ratings=n)
            for n, hours in [(2, 23.6), (3, 23.5), (4, 24)]
        ],
    )
    stats_df = collection.run_extraction(spark, tmp_path, tmp_path / "out").read(
        "app_country_stats"
    )
    assert records(stats_df, "scrape_date", "ratings") == [
        (timestamp_at(0).date(), 3),
        (timestamp_at(24).date(), 4),
    ]


def test_backlog_limit_prioritizes_apps_by_source_count(spark, tmp_path):
    write_input_file(
        tmp_path, "app_queue", [queued("rare.app", 1), queued("famous.app", 9)]
    )
    write_input_file(
        tmp_path,
        "detail_payloads",
        [make_detail_fetch(1, "rare.app", 1), make_detail_fetch(2, "famous.app", 2)],
    )
    store = collection.run_extraction(
        spark, tmp_path, tmp_path / "out", backlog_limit=1
    )
    assert records(store.read("app_queue"), "app_id", "status") == [
        ("famous.app", "done"),
        ("rare.app", "pending"),
    ]


def test_genre_stats_are_refreshed_after_each_batch(spark, tmp_path):
    write_input_file(tmp_path, "big_tech_names", [{"brand": "olvra"}])
    columns = ("genre", "app_count", "new_apps", "refreshed_apps", "avg_score")
    write_input_file(
        tmp_path,
        "detail_payloads",
        [make_detail_fetch(1, "a.b", 1, genre="Tools", price=1, score=4)],
    )
    store = collection.run_genre_refresh(spark, tmp_path, tmp_path / "out")
    assert records(store.read("live_genre_stats_indie"), *columns) == [
        ("Tools", 1, 1, 0, 4.0)
    ]
    write_input_file(
        tmp_path,
        "detail_payloads",
        [make_detail_fetch(2, "a.b", 2, genre="Word", price=2, score=None)],
    )
    store = collection.run_genre_refresh(spark, tmp_path, tmp_path / "out")
    assert records(store.read("live_genre_stats_indie"), *columns) == [
        ("Tools", 1, 0, 1, None)
    ]
    assert records(store.read("apps"), "price", "score", "scraped_at") == [
        (1.0, None, timestamp_at(2))
    ]


def test_unusable_fetches_are_quarantined_with_reason(spark, data_dirs, tmp_path):
    unusable = [
        fetch
        for fetch in deduplicate_and_sort_fetches(ROWS["detail_payloads"])
        if parse_document(fetch) is None
    ]
    expected = sorted(
        (fetch["fetch_id"], "bad payload" if fetch["error"] is None else fetch["error"])
        for fetch in unusable
    )
    store = collection.run_normalization(spark, data_dirs["awkward"], tmp_path)
    assert records(store.read("unusable_fetches"), "fetch_id", "reason") == expected


def test_audit_reports_offending_keys(spark, data_dirs, tmp_path):
    saved_ids = {app["app_id"] for app in ROWS["apps"]}
    missing_keys = sorted(
        (app["app_id"],)
        for app in ROWS["app_queue"]
        if app["status"] == "done" and app["app_id"] not in saved_ids
    )
    violations_df = collection.run_audit(spark, data_dirs["awkward"], tmp_path).read(
        "offending_keys"
    )
    assert (
        missing_keys
        and records(violations_df.where("check_name = 'done_not_saved'"), "key")
        == missing_keys
    )


def test_load_markets_does_not_truncate_large_input(spark):
    markets_df = table(
        spark, "markets", [{"country": f"region-{number}"} for number in range(700)]
    )
    assert len(load_markets(markets_df)) == 700
