"""Tests for listing history, momentum and the backlog forecast against hand-computed results. Payloads are synthetic."""

from datetime import date

from marketscope.analysis import history
from marketscope.analysis.catalog import build_live_catalog
from marketscope.ingest.forecast import forecast_backlog
from tests.support import timestamp_at, records, table
from tests.test_collection import queued, make_detail_fetch


def test_listing_history_starts_new_period_on_revert_but_not_on_unchanged_values(spark):
    saved_app = {
        "app_id": "a.b",
        "title": "One",
        "min_installs": 100_000,
        "price": float("nan"),
        "scraped_at": timestamp_at(1),
    }
    payloads = [
        make_detail_fetch(5, "a.b", 1, title="One"),
        make_detail_fetch(5, "a.b", 1, title="One"),
        make_detail_fetch(4, "a.b", 2, title="Two", price=2),
        {**make_detail_fetch(3, "a.b", 3, title="Failed"), "error": ""},
        make_detail_fetch(2, "a.b", 4, title="One", price="free"),
        make_detail_fetch(6, "a.b", 5, 2, title="A market's"),
        make_detail_fetch(7, "c.d", 9, minInstalls=None),
    ]
    periods_df = history.build_listing_history(
        table(spark, "apps", [saved_app]), table(spark, "detail_payloads", payloads)
    )
    columns = (
        "app_id",
        "period_no",
        "valid_from",
        "valid_to",
        "title",
        "observation_count",
        "changed_columns",
    )
    assert records(periods_df, *columns) == [
        ("a.b", 1, timestamp_at(1), timestamp_at(2), "One", 2, []),
        ("a.b", 2, timestamp_at(2), timestamp_at(4), "Two", 1, ["title", "price"]),
        ("a.b", 3, timestamp_at(4), None, "One", 1, ["title", "price"]),
        ("c.d", 1, timestamp_at(9), None, None, 1, []),
    ]


def test_momentum_uses_first_and_last_day_with_ratings(spark):
    daily_ratings = [
        ("a.b", 1, 10),
        ("a.b", 5, 99),
        ("a.b", 5, 30),
        ("a.b", 9, 50),
        ("a.b", 9, 0),
        ("c.d", 1, 8),
        ("c.d", 2, 6),
    ]
    stats = [
        {
            "id": n,
            "app_id": app_id,
            "country": "us",
            "scrape_date": date(2026, 4, day),
            "ratings": ratings,
            "score": n,
        }
        for n, (app_id, day, ratings) in enumerate([*daily_ratings, ("e.f", 1, 5)])
    ]
    catalog_df = build_live_catalog(
        table(spark, "apps", [{"app_id": "c.d", "title": "Saved"}])
    )
    momentum_df = history.compute_momentum(
        table(spark, "app_country_stats", stats), catalog_df
    )
    assert records(
        momentum_df,
        "rank",
        "title",
        "day_count",
        "ratings_per_day",
        "daily_growth",
        "score_change",
    ) == [(1, None, 2, 5.0, 0.5, None), (2, "Saved", 2, -2.0, -0.25, 1.0)]


def test_forecast_derives_throughput_from_visits_started_to_date(spark):
    throttled_fetch = {**make_detail_fetch(1, "a.b", 1), "error": "HTTP 429"}
    payloads = [
        throttled_fetch,
        throttled_fetch,
        make_detail_fetch(2, "a.b", 42),
        make_detail_fetch(3, "a.b", 54, 2),
        make_detail_fetch(4, "c.d", 60),
    ]
    queue_df = table(spark, "app_queue", map(queued, ["a.b", "c.d", "e.f"]))
    assert records(
        forecast_backlog(table(spark, "detail_payloads", payloads), queue_df, 10)
    ) == [
        (date(2026, 4, 13), 1, 1, 1, 3, 30, None, None, None, None),
        (date(2026, 4, 14), 1, 0, 0, 2, 20, 43_200.0, 1.0, 1.2, 1.5),
        (date(2026, 4, 15), 2, 0, 0, 1, 10, 43_200.0, 0.5, 0.6, 0.75),
    ]
