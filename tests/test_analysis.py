"""Tests for analysis rules against hand-computed results, and for accuracy bounds of queries with no SQL equivalent."""

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from marketscope.analysis import big_tech, market, queries, screens
from marketscope.analysis.catalog import build_archive_catalog, build_live_catalog
from marketscope.plans import estimates
from tests import awkward_data
from tests.support import create_df, records, run_sql, sample_data_dir, table


def live(spark, *rows: dict):
    return build_live_catalog(
        table(
            spark,
            "apps",
            [{"app_id": f"app.n{n}", **row} for n, row in enumerate(rows)],
        )
    )


def archive(spark, *rows: dict):
    return build_archive_catalog(
        table(
            spark,
            "archive_apps",
            [{"app_id": f"app.n{n}", **row} for n, row in enumerate(rows)],
        )
    )


def brands(spark, names=awkward_data.BRANDS):
    return big_tech.BrandMatcher(
        create_df(spark, "brand string", [(name,) for name in names])
    )


@pytest.mark.parametrize("further_brands", [0, 2000])
def test_brands_match_as_words_and_as_substrings(spark, further_brands):
    expected = {
        **dict.fromkeys(
            [
                "Olvra LLC",
                "OLVRA",
                "the Q Corp.",
                "dormo.vo",
                "C++ [Lab]",
                "Olvrações olvra",
            ],
            (True, True),
        ),
        **dict.fromkeys(
            ["Olvrações", "my_olvra", "olvra2", "éolvra", "Iraq Corporation"],
            (False, True),
        ),
        **dict.fromkeys(
            ["dormoxvo", "q  corp", "ólvra", "olv", "", None], (False, False)
        ),
    }
    developers_df = create_df(
        spark, "developer string", [(name,) for name in [*expected, "OLVRA"]]
    )
    matched = records(
        brands(
            spark,
            [*awkward_data.BRANDS, *map("brand {}".format, range(further_brands))],
        ).match(developers_df)
    )
    assert len(matched) == len(expected) + 1
    assert {name: (word, substring) for name, word, substring in matched} == expected


def test_null_developer_is_indie_only_in_live_catalog(spark):
    catalog_df = archive(spark, {}).unionByName(live(spark, {}))
    assert records(
        big_tech.flag_big_tech(catalog_df, brands(spark)), "snapshot", "is_indie"
    ) == [("archive", False), ("live", True)]
    assert records(
        big_tech.flag_big_tech_substring(catalog_df, brands(spark)), "is_indie"
    ) == [(True,), (True,)]


def test_genre_stats_match_hand_computed_values(spark):
    installs_and_scores = [
        (100, 0.0),
        (50, 0.0),
        (50, 4.5),
        (50, None),
        (None, float("nan")),
    ]
    catalog_df = live(
        spark,
        *[
            {"genre": "A", "min_installs": n, "score": s}
            for n, s in installs_and_scores
        ],
        {"genre": "B", "min_installs": 0},
    )
    columns = ("genre", "app_count", "median_installs", "avg_score", "cr3_share")
    assert records(market.genre_stats(catalog_df), *columns) == [
        ("A", 5, 50.0, 1.5, 0.8),
        ("B", 1, 0.0, None, 0.0),
    ]
    assert records(
        market.genre_stats(catalog_df, rated_only=True), "genre", "avg_score"
    )[0] == ("A", 4.5)


def test_genre_leader_preserves_nulls_and_is_not_replaced_by_weaker_app(spark):
    leader = {"genre": "A", "title": "Leader", "min_installs": 50_000, "score": 4.5}
    apps_df = live(
        spark, leader, {**leader, "min_installs": 10_000, "score": 2.0, "reviews": 5}
    )
    leaders_df = screens.find_genre_leaders(
        big_tech.flag_big_tech_substring(apps_df, brands(spark))
    )
    assert records(leaders_df, "app_id", "reviews", "is_weak", "weak_rank") == [
        ("app.n0", None, False, None)
    ]


def test_title_keywords_fall_back_only_for_genres_without_qualifying_apps(spark):
    qualifying_fields = {"free": 1, "min_installs": 1_000_000, "score": 4.5}
    apps_df = archive(
        spark,
        {**qualifying_fields, "genre": "Tools", "title": "Go 2"},
        {
            **qualifying_fields,
            "genre": "Tools",
            "title": "Giant Torch",
            "developer": "Olvra",
        },
        {
            **qualifying_fields,
            "genre": "Finance",
            "title": "Free Giant giant Bank",
            "developer": "Olvra",
        },
    )
    keywords_df = screens.title_keywords(
        big_tech.flag_big_tech_substring(apps_df, brands(spark))
    )
    assert records(keywords_df) == [
        ("Finance", 1, "giant", 2),
        ("Finance", 2, "bank", 1),
    ]


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_genre_sketches_are_within_error_bounds(spark, data_dirs, data):
    exact = run_sql(
        data_dirs[data],
        """SELECT genre, count(*) AS apps, count(DISTINCT developer_id) AS developers,
                  list(min_installs ORDER BY min_installs) FILTER (min_installs IS NOT NULL) AS installs,
                  list(reviews ORDER BY reviews) FILTER (reviews IS NOT NULL) AS reviews
           FROM archive_apps WHERE genre IS NOT NULL GROUP BY genre""",
    )
    estimated = {
        row.genre: row
        for row in queries.approx_genre_profile(spark, data_dirs[data]).collect()
    }
    assert len(estimated) == exact.num_rows
    for expected in exact.to_pylist():
        row = estimated[expected["genre"]]
        assert row.app_count == expected["apps"]
        assert row.developer_estimate == pytest.approx(
            expected["developers"], rel=0.05, abs=2
        )
        for estimate, column, p in zip(
            row[3:],
            ["installs", "reviews", "reviews", "reviews"],
            [0.5, 0.5, 0.9, 0.99],
        ):
            values = expected[column] or []
            rank_tolerance = 0.005 * len(values) + 1
            assert estimate in (values or [None])
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank - rank_tolerance
                <= p * len(values)
                <= max_rank + rank_tolerance
            )


def test_sample_matches_distribution_of_eligible_apps(spark):
    data_dir = sample_data_dir("sf0.1")
    eligible = run_sql(
        data_dir,
        """SELECT app_id, title, genre, min_installs, score FROM archive_apps
           WHERE genre IS NOT NULL AND title IS NOT NULL AND score > 0 AND min_installs >= 10000""",
    )
    population = [tuple(row.values()) for row in eligible.to_pylist()]
    sample = records(queries.sample_apps(spark, data_dir))
    assert len(sample) == 10_000 < len(population)
    assert Counter(sample) <= Counter(population)
    for column in (2, 3):
        sample_counts = Counter(row[column] for row in sample)
        for value, count in Counter(row[column] for row in population).items():
            assert sample_counts[value] / len(sample) == pytest.approx(
                count / len(population), abs=0.025
            )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_regression_matches_numpy_least_squares(spark, data_dirs, data):
    rows = run_sql(
        data_dirs[data],
        """SELECT log10(min_installs + 1) AS target, log10(reviews + 1) AS log_reviews, score,
                  2024 - released_year AS app_age, len_screenshots, price,
                  offers_iap = 1 AS offers_iap, contains_ads = 1 AS contains_ads, 1 AS intercept
           FROM archive_apps WHERE score > 0 AND min_installs >= 0 AND reviews >= 0""",
    )
    features = rows.to_pandas().dropna().astype(float)
    target = features.pop("target").to_numpy()
    coefficients, residual, *_ = np.linalg.lstsq(features.to_numpy(), target)
    r_squared = pytest.approx(1 - residual[0] / (target.var() * len(target)))
    expected = [
        (term, pytest.approx(value), len(target), r_squared)
        for term, value in sorted(zip(features, coefficients))
    ]
    assert (
        records(queries.install_drivers_regression(spark, data_dirs[data])) == expected
    )


def test_regression_on_empty_input_returns_all_terms_with_null_coefficients(
    spark, data_dirs
):
    fit = records(queries.install_drivers_regression(spark, data_dirs["empty"]))
    assert [row[1:] for row in fit] == [(None, 0, None)] * 8


def area_under_curve(scores, labels) -> float:
    pairwise_signs = np.sign(np.subtract.outer(scores[labels], scores[~labels]))
    return float((pairwise_signs.mean() + 1) / 2)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_hit_model_generalizes_to_unseen_apps(spark, tmp_path, scale):
    store = estimates.run_hit_model(spark, sample_data_dir(scale), tmp_path)
    reviews = run_sql(
        sample_data_dir(scale), "SELECT app_id, reviews FROM apps"
    ).to_pandas()
    scored = store.read("hit_scores").toPandas().merge(reviews)
    assert len(scored) == len(reviews) and scored.hit_probability.between(0, 1).all()

    labelled = scored.dropna(subset="is_hit")
    reported_auc = store.read("hit_model_quality").first().auc
    assert reported_auc == pytest.approx(
        area_under_curve(
            labelled.hit_probability.to_numpy(), labelled.is_hit.to_numpy(bool)
        )
    )

    complete_rows = labelled.dropna()
    labels = complete_rows.is_hit.to_numpy(bool)
    baseline_auc = area_under_curve(complete_rows.reviews.to_numpy(), labels)
    assert (
        area_under_curve(complete_rows.hit_probability.to_numpy(), labels)
        >= baseline_auc - 0.03
    )
    assert 0.5 <= complete_rows.hit_probability.mean() / labels.mean() <= 2


def test_saved_hit_model_trained_on_empty_input_is_reused_for_scoring(
    spark, data_dirs, tmp_path
):
    initial_store = estimates.run_hit_model(spark, data_dirs["empty"], tmp_path)
    assert initial_store.read("hit_scores").isEmpty()
    rescored_store = estimates.run_hit_model(
        spark, data_dirs["awkward"], tmp_path, reuse_model=True
    )
    assert records(
        rescored_store.read("hit_scores").groupBy("hit_probability").count()
    ) == [(0.5, 400)]
