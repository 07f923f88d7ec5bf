"""Test queries on small synthetic inputs against hand-computed results, covering ties, nulls and boundary values."""

import json
import math
import random
from datetime import date

import pytest

from marketscope.analysis import rivals
from marketscope.plans import exploration
from marketscope.registry import QUERIES, load_sql_specifications
from marketscope.sources.store import Store
from tests.support import (
    assert_results_equal,
    timestamp_at,
    write_input_file,
    records,
    run_sql,
)

SECONDS_PER_DAY = 86_400
LATEST_EPOCH_SECONDS = int(timestamp_at(0).timestamp())


def rows(columns: str, *values: tuple, **shared) -> list[dict]:
    """Build row dicts with the given columns, generating a sequential ``app_id`` unless one is provided."""
    return [
        {"app_id": f"app.n{n}", **shared, **dict(zip(columns.split(), row))}
        for n, row in enumerate(values)
    ]


@pytest.fixture
def query(spark, tmp_path):
    """Run a query over the given tables, defaulting to empty catalogs and a single big tech brand."""

    def run_query(query_name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        for table_name, table_rows in {
            "archive_apps": [],
            "apps": [],
            "big_tech_names": [{"brand": "olvra"}],
            **tables,
        }.items():
            write_input_file(tmp_path, table_name, table_rows)
        result_rows = records(QUERIES[query_name](spark, str(tmp_path)), *columns)
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in result_rows
        ]

    return run_query


def test_crawl_coverage(query):
    terms = rows(
        "term_id kind term",
        (1, "common", "a"),
        (2, "common", "a"),
        (3, "common", "b"),
        (4, "core", "c"),
        (5, "common", "d"),
    )
    tasks = rows(
        "task_key status app_count",
        ("search|us||a|", "done", 7),
        ("search|us||c free|", "done", 0),
        ("search|us||b|", "failed", 3),
        ("search|zz||a|", "done", 9),
    )
    actual = query(
        "crawl_coverage",
        crawl_terms=terms,
        discovery_tasks=tasks,
        markets=[{"country": "us", "modifiers": None}],
    )
    assert actual == [("search", "us", 4, 2, 1, 1, 7, 50.0)]


def test_baseline_outcomes(query):
    payloads = [json.dumps({"minInstalls": value}) for value in (100_000, 99_999, None)]
    fetches = rows(
        "fetch_id payload error",
        *[(fetch_id, payload, None) for fetch_id, payload in enumerate(payloads)],
        (3, payloads[0], ""),
        (4, None, None),
    )
    assert query(
        "baseline_outcomes",
        "fetch_id",
        "status",
        "min_installs",
        "last_error",
        detail_payloads=fetches * 2,
    ) == [
        (0, "done", 100_000, None),
        (1, "skipped_low_installs", 99_999, None),
        (2, "skipped_low_installs", 0, None),
        (3, "failed", None, ""),
        (4, "failed", None, "bad payload"),
    ]


def test_cleaning_funnel(query):
    archive = rows(
        "min_installs score title developer",
        (1000, 4.0, "t", "Olvrações"),
        (1000, 4.0, None, None),
        (999, 4.0, "t", "x"),
        (1, 4.0, "t", "x"),
        (5000, 0.0, "t", "x"),
        genre="Tools",
    )
    assert query("cleaning_funnel", archive_apps=archive) == [
        ("archive", "loose", 5, 3, 1, 2, 60.0),
        ("archive", "strict", 5, 2, 1, 1, 40.0),
    ]


def test_big_tech_totals(query):
    apps = rows(
        "developer min_installs",
        ("Olvra LLC", 100),
        ("olvra2", 100),
        (None, 200),
        ("OLVRA", None),
    )
    assert query(
        "big_tech_totals",
        apps=apps,
        archive_apps=rows("developer min_installs", ("Olvra", 0)),
    ) == [("archive", 1, 1, 100.0, 0.0, 0), ("live", 4, 2, 50.0, 25.0, 2)]


def test_opportunity_matrix(query):
    archive = rows(
        "genre",
        *[("Enough",)] * 3000,
        *[("Too few",)] * 2999,
        developer="x",
        min_installs=10,
    )
    apps = rows(
        "developer min_installs",
        ("Olvra", 600),
        *[("x", 100)] * 4,
        ("x", None),
        genre="Tools",
    )
    assert query("opportunity_matrix", archive_apps=archive, apps=apps) == [
        ("archive", "all", "Enough", 3000, 10.0, 0.1),
        ("archive", "indie", "Enough", 3000, 10.0, 0.1),
        ("live", "all", "Tools", 6, 100.0, 80.0),
        ("live", "indie", "Tools", 5, 100.0, 75.0),
    ]


def test_largest_genres(query):
    actual = query(
        "largest_genres",
        apps=rows("genre", *[(f"g{n:02}",) for n in [*range(21), 20]], *[(None,)] * 3),
    )
    assert actual == [
        ("live", 1, "g20", 2),
        *[("live", n + 2, f"g{n:02}", 1) for n in range(19)],
    ]


def test_genre_presence(query):
    archive = rows("genre", ("Tools",), ("Tools",), ("tools",), (None,))
    apps = rows("genre", ("Tools",), ("",))
    assert query("genre_presence", archive_apps=archive, apps=apps) == [
        ("", 0, 1),
        ("Tools", 2, 1),
        ("tools", 1, 0),
    ]


def test_content_rating_mix(query):
    apps = rows("content_rating", ("Teen",), ("Teen",), ("Everyone",), ("",), (None,))
    assert query("content_rating_mix", apps=apps) == [
        ("", 1, 25.0),
        ("Everyone", 1, 25.0),
        ("Teen", 2, 50.0),
    ]


def test_revenue_models(query):
    flags = [
        (False, True, True, True),
        (True, True, False, True),
        (True, None, True, None),
        (None, True, True, True),
    ]
    apps = rows(
        "genre free contains_ads ad_supported in_app_purchases",
        *[("z", *row) for row in flags],
        *"abcdefghij",
    )
    actual = query(
        "revenue_models",
        "genre",
        "app_id",
        "model_by_contains_ads",
        "model_by_ad_supported",
        apps=apps,
    )
    assert "".join(row[0] for row in actual) == "abcdefghizzzz"
    assert [row[2:] for row in actual[-4:]] == [
        ("Paid Premium", "Paid Premium"),
        ("Hybrid (Ads + IAP)", "IAP Only"),
        ("Purely Free", "Ad-Supported Only"),
        (None, None),
    ]


def test_most_published_developers(query):
    archive = rows(
        "developer score min_installs reviews",
        ("b", 4.0, 10, 1),
        ("b", 0.0, 30, None),
        ("a", None, None, None),
        ("a", 0.0, 5, 2),
        *[(None,)] * 3,
    )
    assert query("most_published_developers", archive_apps=archive) == [
        (1, "a", 2, None, 5.0, 2),
        (2, "b", 2, 4.0, 20.0, 1),
    ]


def test_installs_by_age(query):
    archive = rows(
        "released_year min_installs",
        (2008, 10),
        (2008, 10),
        (2008, 40),
        (2024, None),
        (2007, 1),
        (2025, 1),
        (None, 1),
    )
    assert query("installs_by_age", archive_apps=archive) == [
        (0, 1, None),
        (16, 3, 20.0),
    ]


def test_update_ages(query):
    apps = rows(
        "updated",
        *[
            (LATEST_EPOCH_SECONDS - age_seconds,)
            for age_seconds in (
                0,
                0,
                30 * SECONDS_PER_DAY - 1,
                30 * SECONDS_PER_DAY,
                1801 * SECONDS_PER_DAY,
            )
        ],
        (LATEST_EPOCH_SECONDS * 1000,),
        (None,),
    )
    assert [
        row[1:]
        for row in query(
            "update_ages",
            "app_id",
            "updated_year",
            "days_stale",
            "months_stale",
            apps=apps,
        )
    ] == [
        *[(2026, 0, 0.0)] * 2,
        (2026, 29, 0.966666667),
        (2026, 30, 1.0),
        (2021, 1801, 60.0),
        *[(None, None, None)] * 2,
    ]


def test_update_recency(query):
    apps = rows(
        "updated",
        *[
            (LATEST_EPOCH_SECONDS - days * SECONDS_PER_DAY,)
            for days in (0, 30, 30, 31, 365, 731)
        ],
        (None,),
    )
    assert query(
        "update_recency",
        "bucket_order",
        "app_count",
        "pct",
        "fresh_pct",
        "stale_pct",
        apps=apps,
    ) == [
        (bucket_order, count, count * 20.0, 60.0, 20.0)
        for bucket_order, count in enumerate([2, 1, 0, 1, 0, 1], start=1)
    ]


def test_original_idea_research(query):
    def make_genre_rows(
        genre: str | None, count: int, score: float, installs: int
    ) -> list[dict]:
        return rows("", *[()] * count, genre=genre, score=score, min_installs=installs)

    archive = [
        *make_genre_rows("B", 200, 5.0, 1000),
        *make_genre_rows("A", 200, 5.0, 1000),
        *make_genre_rows("C", 200, 3.0, 5000),
    ]
    archive += [
        *make_genre_rows("Too few", 199, 1.0, 10**6),
        *make_genre_rows(None, 200, 1.0, 10**6),
    ]
    apps = [
        *make_genre_rows("C", 5, 4.0, 1000),
        *make_genre_rows("Only live", 5, 4.0, 5000),
        *make_genre_rows("A", 4, 4.0, 10**6),
    ]
    # C scores 1.0 on demand, 0.5 on quality gap and 0.2 on relative growth; weighted, that is 0.35 + 0.20 + 0.05.
    assert query(
        "original_idea_research",
        "rank",
        "genre",
        "final_score",
        archive_apps=archive,
        apps=apps,
    ) == [(1, "C", 0.6), (2, "A", 0.0), (3, "B", 0.0)]


def test_clone_improve_research(query):
    archive = rows(
        "title min_installs score date_updated",
        ("Tied", 100_000, 2.0, None),
        ("Also tied", 100_000, 2.0, None),
        ("Both", 500_000, 3.0, "2015-01-01"),
        ("720 days", 500_000, 3.5, "2022-01-11"),
        ("719 days", 500_000, 3.5, "2022-01-12"),
        ("One star", 100_000, 1.0, None),
        (None, 500_000, 2.0, None),
        genre="Tools",
    )
    poor_rating_reason = "High installs + poor rating"
    abandoned_reason = "Abandoned (2+ years no update)"
    assert query(
        "clone_improve_research", "rank", "title", "reason", archive_apps=archive
    ) == [
        (1, "Tied", poor_rating_reason),
        (2, "Also tied", poor_rating_reason),
        (3, "Both", poor_rating_reason),
        (4, "720 days", abandoned_reason),
    ]


def test_direct_clone_research(query):
    archive = rows(
        "genre score free developer",
        ("Finance", 4.2, 1, None),
        ("Weather", 4.2, 1, "x"),
        ("Shopping", 4.5, 1, "x"),
        ("Tools", 4.19, 1, "x"),
        ("Tools", 5.0, None, "x"),
        ("Tools", 5.0, 1, "Olvrações"),
        ("Word", 5.0, 1, "x"),
        title="t",
        min_installs=1_000_000,
    )
    assert query(
        "direct_clone_research", "rank", "genre", "effort", archive_apps=archive
    ) == [(1, "Shopping", "HIGH"), (2, "Finance", "MEDIUM"), (3, "Weather", "LOW")]


def test_app_genre_standing(query):
    apps = rows(
        "genre score min_installs",
        ("A", 0.0, 10),
        ("A", 3.0, 10),
        ("A", 5.0, 50),
        ("A", None, 0),
        ("B", 1.0, None),
        (None, 1.0, 1),
    )
    assert [
        row[1:]
        for row in query(
            "app_genre_standing",
            "app_id",
            "score_percentile",
            "installs_percentile",
            apps=apps,
        )
    ] == [(None, 50.0), (25.0, 50.0), (75.0, 87.5), (None, 12.5), (50.0, None)]


def test_market_price_spread(query):
    friday, sunday, monday = (date(2026, 4, day) for day in (10, 12, 13))
    stats = rows(
        "id country price",
        (1, "us", 2.0),
        (2, "jp", 9.0),
        (3, "jp", 600.0),
        (4, "de", 1.0),
        (5, "br", 5.0),
        (6, "br", 0.0),
        app_id="a.b",
        free=False,
        scrape_date=sunday,
    )
    rates = rows(
        "rate_id country rate_date units_per_usd",
        (1, "us", sunday, 1.0),
        (2, "jp", friday, 150.0),
        (3, "jp", sunday, 0.0),
        (4, "de", monday, 0.9),
        (5, "jp", friday, 100.0),
    )
    output_columns = (
        "country",
        "rate_date",
        "usd_price",
        "market_count",
        "median_usd",
        "spread_ratio",
        "us_ratio",
    )
    assert query(
        "market_price_spread",
        *output_columns,
        app_country_stats=stats,
        exchange_rates=rates,
    ) == [
        ("de", None, None, 2, 4.0, 3.0, None),
        ("jp", friday, 6.0, 2, 4.0, 3.0, 3.0),
        ("us", sunday, 2.0, 2, 4.0, 3.0, 1.0),
    ]


def test_storefront_study_accepts_csv_snapshot_with_column_subset(spark, tmp_path):
    (tmp_path / "apps.csv").write_text("genre,app_id\nTools,a.b\n")
    stats_rows = [
        "5,us,a.b,1",
        "1,de,a.b,2",
        "4,de,a.b,3",
        "3,jp,a.b,4",
        "4,us,c.d,5",
        "0,de,c.d,6",
    ]
    csv_lines = [f"{line},2026-04-13\n" for line in stats_rows]
    (tmp_path / "app_country_stats.csv").write_text(
        "score,country,app_id,id,scrape_date\n" + "".join(csv_lines)
    )
    store = exploration.run_storefront_study(
        spark, tmp_path, tmp_path / "out", csv=True
    )
    expected_gaps = [("de", 0.0), ("jp", -1.5), ("us", 1.5)]
    assert (
        records(store.read("app_gaps"), "country", "gap")
        == records(store.read("genre_gaps"), "country", "avg_gap")
        == expected_gaps
    )


@pytest.mark.parametrize("long_list", [0, 8])
def test_closest_rivals_match_sql_when_long_lists_skip_self_join(
    spark, data_dirs, long_list
):
    actual_df = rivals.find_closest_rivals(
        Store(spark, data_dirs["awkward"]).read("discovery_signals"),
        long_list=long_list,
    )
    assert_results_equal(
        actual_df,
        run_sql(
            data_dirs["awkward"], load_sql_specifications()["app_competitors"]
        ).select(actual_df.columns),
    )


def test_rank_history_is_seeded_from_signals_and_skips_failed_crawls(query):
    task_fields = {"source": "search", "country": "us", "keyword": "k"}
    crawls = [
        (3, timestamp_at(1), ["c.d", "a.b", "a.b"]),
        (2, timestamp_at(2), ["e.f"], "timeout"),
        (1, timestamp_at(3), ["a.b"]),
    ]
    assert query(
        "keyword_rank_history",
        *("fetch_id", "app_id", "chart_rank", "previous_rank", "rank_change"),
        discovery_fetches=rows(
            "fetch_id fetched_at app_ids error", *crawls, **task_fields
        ),
        discovery_signals=rows(
            "app_id chart_rank", ("a.b", 9), ("a.b", 5), ("c.d", None), **task_fields
        ),
    ) == [
        (1, "a.b", 1, 2, 1),
        (1, "c.d", None, 1, None),
        (3, "a.b", 2, 5, 3),
        (3, "c.d", 1, None, None),
    ]


def test_kernel_density_of_two_scores_at_grid_endpoints(query):
    archive = rows("score reviews", (2.0, 10), (4.0, 10), (0.0, None))
    actual = query(
        "metric_densities",
        "metric",
        "point",
        "x",
        "density",
        "curve_count",
        archive_apps=archive,
    )
    bandwidth = math.sqrt(2) * 2**-0.2
    density = (1 + math.exp(-2 / bandwidth**2)) / (
        2 * bandwidth * math.sqrt(2 * math.pi)
    )
    expected_values = pytest.approx(density), pytest.approx(density * 2 * 2 / 50)
    assert len(actual) == 200 and [actual[0], actual[-1]] == [
        ("score", 0, 2.0, *expected_values),
        ("score", 199, 4.0, *expected_values),
    ]


def test_developer_points_count_unrated_apps_but_exclude_them_from_average(query):
    archive = rows(
        "developer score min_installs",
        ("A", 4.0, 10),
        ("A", 0.0, 5),
        ("a", None, None),
        (None, 5.0, 1),
    )
    assert query("developer_quality_points", archive_apps=archive) == [
        ("A", 2, 4.0, 15),
        ("a", 1, None, 0),
    ]


def test_engagement_points_require_installs_and_review_or_rating_count(query):
    archive = rows(
        "min_installs reviews ratings genre",
        (99, 9, -1),
        (0, None, 0, "Word"),
        (5, -1, None),
        (None, 1, 1),
    )
    output_columns = ("genre", "log_installs", "log_reviews", "log_ratings")
    assert query(
        "engagement_install_points", *output_columns, archive_apps=archive
    ) == [("Unknown", 2.0, 1.0, None), ("Word", 0.0, None, 0.0)]


def test_price_points_include_only_paid_apps_with_positive_price(query):
    archive = rows(
        "free price min_installs",
        (0, 400.0, 0),
        (0, 1.0, 999),
        (2, 1.0, 9),
        (0, 0.0, 9),
        (0, math.nan, 9),
    )
    assert query(
        "price_install_points", "price", "log_installs", archive_apps=archive
    ) == [(1.0, 3.0), (400.0, 0.0)]


@pytest.mark.parametrize("few_lists", [3, 6])
def test_closest_rivals_are_exact_with_bounded_candidates_for_many_long_list_combinations(
    spark, tmp_path, monkeypatch, few_lists
):
    rng = random.Random(1)
    candidate_dfs = []
    original_find_candidates = rivals._met_on_long_lists
    monkeypatch.setattr(
        rivals,
        "_met_on_long_lists",
        lambda *args: candidate_dfs.append(original_find_candidates(*args))
        or candidate_dfs[-1],
    )
    app_keyword_pairs = [
        (f"app.n{n}", f"k{keyword}")
        for n in range(800)
        for keyword in rng.sample(range(16), 1 + n % 4)
    ]
    write_input_file(
        tmp_path,
        "discovery_signals",
        rows("app_id keyword", *app_keyword_pairs, source="search"),
    )
    for catalog in ("apps", "archive_apps"):
        write_input_file(tmp_path, catalog, [])
    actual_df = rivals.find_closest_rivals(
        Store(spark, tmp_path).read("discovery_signals"),
        long_list=115,
        few_lists=few_lists,
    )
    assert_results_equal(
        actual_df,
        run_sql(tmp_path, load_sql_specifications()["app_competitors"]).select(
            actual_df.columns
        ),
    )
    assert few_lists < 4 or 0 < candidate_dfs[0].count() <= 11 * sum(
        2 ** (1 + n % 4) - 1 for n in range(800)
    )
