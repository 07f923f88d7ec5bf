"""Test custom report sections, incremental rebuilds and row counts recorded at write time."""

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from marketscope.analysis.tags import tags_by_market
from marketscope.plans import report
from marketscope.plans.transforms import MANIFEST, Transform, refresh_stale_tables
from marketscope.sources.store import SLICE, Store
from tests.support import assert_results_equal, write_input_file, records, table

TAGS = report.Section(
    "tags",
    {
        "by_market": Transform(["apps", "app_country_stats"], tags_by_market),
        "named": Transform(
            ["tags_by_market", "markets"],
            lambda tags_df, markets_df: tags_df.join(markets_df, "country"),
        ),
    },
)


def get_rebuilt_tables(store: Store) -> set[str]:
    return {
        name for name, in records(store.read(MANIFEST).where("rebuilt"), "table_name")
    }


def test_new_country_stats_rebuild_only_downstream_tables_in_extended_report(
    spark, data_dirs, tmp_path
):
    data_dir = shutil.copytree(data_dirs["awkward"], tmp_path / "data")
    first_run = report.run_report(spark, data_dir, tmp_path / "report", sections=[TAGS])
    assert get_rebuilt_tables(first_run) == set(first_run.written()) - {MANIFEST}

    new_stats = {
        "country": "us",
        "scrape_date": date(2026, 5, 1),
        "min_installs": 7,
        "score": 1.0,
    }
    write_input_file(
        data_dir,
        "app_country_stats",
        [
            {**new_stats, "id": 9000 + n, "app_id": f"com.example.app{n}"}
            for n in range(50)
        ],
    )
    second_run = report.run_report(
        spark, data_dir, tmp_path / "report", sections=[f"{__name__}:TAGS"]
    )
    assert get_rebuilt_tables(second_run) == {
        "live_country_stats",
        "geography_countries",
        "tags_by_market",
        "tags_named",
    }
    assert {
        name
        for name in get_rebuilt_tables(first_run)
        if first_run.folders(name) != second_run.folders(name)
    } == get_rebuilt_tables(second_run)
    source = Store(spark, data_dir)
    assert_results_equal(
        second_run.read("tags_by_market"),
        tags_by_market(source.read("apps"), source.read("app_country_stats")),
    )
    for name, row_count in records(
        second_run.read(MANIFEST), "table_name", "row_count"
    ):
        assert row_count == second_run.read(name).count()


def test_version_change_rebuilds_table_and_downstream_tables(
    spark, data_dirs, tmp_path
):
    def run_refresh(version: str) -> set[str]:
        transforms = {
            "last": Transform(["middle"], lambda middle_df: middle_df),
            "middle": Transform(
                ["first"],
                lambda first_df: first_df.withColumn("version", F.lit(version)),
                version,
            ),
            "first": Transform(
                ["markets"], lambda markets_df: markets_df.select("country")
            ),
        }
        refresh_stale_tables(
            Store(spark, data_dirs["awkward"]),
            store := Store(spark, tmp_path),
            transforms,
        )
        assert records(store.read("last").select("version").distinct()) == [(version,)]
        return get_rebuilt_tables(store)

    assert [run_refresh("a"), run_refresh("a"), run_refresh("b")] == [
        {"first", "middle", "last"},
        set(),
        {"middle", "last"},
    ]


@pytest.mark.parametrize(
    ("name", "inputs", "complaint"),
    [
        ("own", ["typo"], "provides typo"),
        ("own", ["own_apps"], "cycle"),
        ("live", ["apps"], "live_apps are taken"),
    ],
)
def test_invalid_section_is_rejected_before_any_write(
    spark, data_dirs, tmp_path, name, inputs, complaint
):
    section = report.Section(name, {"apps": Transform(inputs, lambda df: df)})
    with pytest.raises(ValueError, match=complaint):
        report.run_report(spark, data_dirs["awkward"], tmp_path, sections=[section])
    assert Store(spark, tmp_path).written() == []


def test_tags_by_market_counts_each_app_once_per_tag_using_latest_stats(spark):
    tags_by_app = {"a.b": ["Puzzle", "Puzzle", None], "c.d": ["Puzzle", "Word"]}
    apps = [
        {"app_id": app_id, "categories": [{"name": name} for name in names]}
        for app_id, names in tags_by_app.items()
    ]
    stat_values = [
        ("a.b", 2, 100, 4),
        ("a.b", 1, 999, 1),
        ("c.d", 1, 999, 1),
        ("c.d", 1, 50, 0),
        ("e.f", 1, 1, 1),
    ]
    stats = [
        dict(
            id=n,
            app_id=app_id,
            country="us",
            scrape_date=date(2026, 4, day),
            min_installs=min_installs,
            score=score,
        )
        for n, (app_id, day, min_installs, score) in enumerate(stat_values)
    ]
    assert records(
        tags_by_market(
            table(spark, "apps", apps), table(spark, "app_country_stats", stats)
        )
    ) == [("Puzzle", "us", 2, 75.0, 4.0), ("Word", "us", 1, 50.0, None)]


def test_row_counts_are_available_without_rereading_tables(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path)
    store.commit(
        {
            "plain": spark.range(5),
            "none": spark.range(5).where("false"),
            "grows": spark.range(2),
        }
    )
    store.commit(append={"grows": spark.range(4).withColumn(SLICE, F.col("id") % 2)})
    routes = dict.fromkeys(["low", "high", "no"], ["id"])
    store.commit_routed(spark.range(9), F.expr("if(id < 2, 'low', 'high')"), routes)
    monkeypatch.delattr(Store, "read")
    row_counts = {
        name: Store(spark, tmp_path).row_count(name) for name in store.written()
    }
    assert row_counts == {
        "plain": 5,
        "none": 0,
        "grows": 6,
        "low": 2,
        "high": 7,
        "no": 0,
    }
