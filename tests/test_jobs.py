"""Tests for the secondary outputs of the report, research, study and sketch jobs, and their reuse of stored results."""

import shutil

import pytest
from marketscope.plans import dashboards, estimates, report, research
from marketscope.plans.transforms import MANIFEST
from marketscope.registry import QUERIES, load_sql_specifications
from marketscope.sources.store import Store
from tests import awkward_data
from tests.support import (
    assert_results_equal,
    write_input_file,
    records,
    run_sql,
    sample_data_dir,
)

SQL = load_sql_specifications()


def assert_tables_match_sql(store: Store, data_dir: str, **queries: str) -> None:
    """Assert that each table matches its reference SQL, given as a query name and an optional ``WHERE`` clause."""
    for table_name, query in queries.items():
        query, _, where_clause = query.partition(" ")
        assert_results_equal(
            store.read(table_name),
            run_sql(data_dir, f"SELECT * FROM ({SQL[query]}) {where_clause}"),
        )


def table_locations(store: Store) -> dict[str, list[str]]:
    return {name: store.folders(name) for name in store.written() if name != MANIFEST}


def test_clone_improve_job_writes_screen_tables(spark, data_dirs, tmp_path):
    assert_tables_match_sql(
        research.run_clone_improve(spark, data_dirs["sample"], tmp_path),
        data_dirs["sample"],
        clone_candidates="clone_candidates",
        stale_apps="stale_apps",
        screens_by_genre="screens_by_genre WHERE screen <> 'gold'",
        genre_leaders="weak_genre_leaders",
        unhappy_demand="unhappy_demand",
    )


def test_direct_clone_job_writes_summary_tables(spark, data_dirs, tmp_path):
    store = research.run_direct_clone(spark, data_dirs["sample"], tmp_path)
    assert_tables_match_sql(
        store,
        data_dirs["sample"],
        big_tech_benchmark="big_tech_benchmark",
        candidates_by_effort="build_effort_summary",
        validated_genres="validated_genres",
        title_keywords="title_keywords",
    )
    gold_screen_sql = f"SELECT * EXCLUDE (screen, avg_months) FROM ({SQL['screens_by_genre']}) WHERE screen = 'gold'"
    assert_results_equal(
        store.read("candidates_by_genre"), run_sql(data_dirs["sample"], gold_screen_sql)
    )


@pytest.mark.parametrize("name", ["approx_keyword_reach"])
def test_jobs_without_reference_sql_handle_empty_tables(spark, data_dirs, name):
    assert QUERIES[name](spark, data_dirs["empty"]).count() > 0


def test_rerun_overwrites_dashboard(spark, data_dirs, tmp_path):
    dashboards.run_country_dashboard(spark, data_dirs["sample"], tmp_path)
    store = dashboards.run_country_dashboard(spark, data_dirs["awkward"], tmp_path)
    assert records(store.read("kpi"), "total_rows", "countries", "top_country") == [
        (1500, 4, "us")
    ]
    assert records(store.read("top_by_score"), "country_name") == [
        ("Japan",),
        ("United States",),
        ("de",),
        ("zz",),
    ]


def assert_reach_is_close(store: Store, data_dir) -> None:
    exact = run_sql(
        data_dir,
        """SELECT level, name, count(*) AS signals, count(DISTINCT app_id) AS apps
           FROM (SELECT *, '' AS "all" FROM discovery_signals WHERE source = 'search')
           UNPIVOT (name FOR level IN (keyword, country, "all")) GROUP BY ALL ORDER BY ALL""",
    )
    expected = [
        (
            row["level"],
            row["name"],
            row["signals"],
            pytest.approx(row["apps"], rel=0.05, abs=2),
        )
        for row in exact.to_pylist()
    ]
    assert records(store.read("reach")) == expected


def test_reach_estimate_is_within_error_bounds(spark, tmp_path):
    assert_reach_is_close(
        estimates.run_keyword_reach(spark, sample_data_dir("sf0.1"), tmp_path),
        sample_data_dir("sf0.1"),
    )


def test_reach_is_incremental_and_rebuilds_when_source_table_changes(
    spark, data_dirs, tmp_path
):
    signals = awkward_data.tables()["discovery_signals"]
    for batch in (signals[:1000], signals[1000:], None):
        if batch:
            write_input_file(tmp_path, "discovery_signals", batch)
        store = estimates.run_keyword_reach(spark, tmp_path, tmp_path / "out")
        assert_reach_is_close(store, tmp_path)
        if batch:
            latest_df = store.read(
                "daily_reach", store.folders("daily_reach")[-1:]
            ).where("level = 'all'")
            assert records(latest_df.groupBy().sum("signal_count")) == [
                (sum(row["source"] == "search" for row in batch),)
            ]
    assert not any(
        "part-0000" in commit.read_text()
        for commit in tmp_path.glob("out/_commits/*.json")
    )
    assert_reach_is_close(
        estimates.run_keyword_reach(spark, data_dirs["sample"], tmp_path / "out"),
        data_dirs["sample"],
    )
