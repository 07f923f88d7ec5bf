"""Test the physical plan properties that queries need to scale to large, skewed inputs."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from marketscope.operators import joins
from marketscope.registry import QUERIES
from marketscope.sources.scratch import staging
from tests.support import assert_results_equal

READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("analysis", "ingest")
]


def plan_of(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final plan after adaptive query execution (AQE)."""
    df.collect()
    return plan_of(df)


def nodes(plan) -> list:
    children = plan.children()
    return [children.apply(index) for index in range(children.size())]


def reaches_unreduced_rows(plan) -> bool:
    """Return whether a table scan feeds this node without an aggregate or a limit in between."""
    if re.search("Aggregate|TakeOrdered|Limit", plan.nodeName()):
        return False
    return plan.nodeName().startswith("Scan parquet") or any(
        map(reaches_unreduced_rows, nodes(plan))
    )


def find_row_level_windows(plan) -> list[str]:
    windows = (
        [plan.simpleString(5)]
        if plan.nodeName() == "Window" and reaches_unreduced_rows(plan)
        else []
    )
    return windows + [
        window for child in nodes(plan) for window in find_row_level_windows(child)
    ]


@pytest.fixture
def steps_of(spark, data_dirs, monkeypatch):
    """Return a function that lists a query's result and every DataFrame it checkpoints."""
    checkpointed_dfs = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    return lambda name: [QUERIES[name](spark, data_dirs["sample"]), *checkpointed_dfs]


@pytest.fixture
def plans_of_job(steps_of, settings, monkeypatch):
    """Return a function that lists the plan of every DataFrame a job returns, checkpoints or writes."""
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(plan_of(writer._df))
        or original_write(writer, path),
    )
    return lambda name: [*map(plan_of, steps_of(name)), *plans]


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_python_udfs_cross_joins_or_row_level_windows(steps_of, name):
    for step in steps_of(name):
        assert not re.search(
            "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan_of(step)
        )
        assert find_row_level_windows(step._jdf.queryExecution().sparkPlan()) == []


def test_screen_filters_are_pushed_down_to_scan(spark, data_dirs, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = plan_of(QUERIES["build_effort_summary"](spark, data_dirs["sample"]))
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*)\]", plan)
    assert re.search(
        r"Filter .*>= 1000000.*RLIKE", plan
    ), "names should be matched after the cheap tests"
    assert all(
        predicate in pushed_filters
        for predicate in (
            "GreaterThanOrEqual(min_installs,1000000)",
            "In(genre",
            "EqualTo(free,1)",
        )
    )


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("genre_stats", 1),
        ("metric_quantiles", 1),
        ("box_statistics", 1),
        ("paid_price_histogram", 1),
        ("correlation_matrix", 1),
        ("lorenz_curves", 1),
        ("developer_concentration", 1),
        ("screens_by_genre", 1),
        ("title_keywords", 1),
        ("success_profile", 1),
        ("clone_candidates", 1),
        ("snapshot_comparison", 2),
        ("metric_histograms", 2),
        ("developer_type_comparison", 2),
        ("publisher_groups", 2),
    ],
)
def test_archive_scan_count(steps_of, settings, name, scans):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    assert (
        sum(
            len(re.findall(r"FileScan .*archive_apps", get_final_plan(step)))
            for step in steps_of(name)
        )
        == scans
    )


@pytest.mark.parametrize(
    ("name", "most_scans"),
    [
        ("apps_dashboard", 2),
        ("country_dashboard", 2),
        ("discovery_dashboard", 1),
        ("original_idea_research", 2),
        ("clone_improve_research", 2),
        ("direct_clone_research", 1),
        ("market_report", 3),
    ],
)
def test_job_scan_count_per_input_is_bounded(plans_of_job, name, most_scans):
    plans = "".join(plans_of_job(name))
    scan_counts = Counter(
        re.findall(r"FileScan parquet .*sf0\.01/(\w+)\.parquet", plans)
    )
    assert 0 < max(scan_counts.values()) <= most_scans, scan_counts
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plans
    )


def test_sample_shuffles_only_row_hashes_and_selected_rows(steps_of):
    result_plan, count_plan, _ = map(plan_of, steps_of("sample_apps"))
    assert re.search(r"Exchange hashpartitioning\(_high#\w+, _low#\w+, \d", count_plan)
    assert re.search(
        r"Exchange hashpartitioning.*BroadcastHashJoin [^\n]*LeftSemi.*FileScan",
        result_plan,
        re.DOTALL,
    )


def test_deduplication_shuffles_only_duplicate_payloads(plans_of_job):
    (parse_plan,) = (
        plan
        for plan in plans_of_job("normalize_detail_payloads")
        if "from_json" in plan
    )
    unique_branch, _, duplicate_branch = parse_plan.partition("SortAggregate")
    assert (
        "LeftAnti" in unique_branch
        and "Exchange hashpartitioning" not in unique_branch
        and "LeftSemi" in duplicate_branch
    )


def test_filtering_listings_does_not_repeat_json_parsing(spark, data_dirs):
    done_df = QUERIES["baseline_outcomes"](spark, data_dirs["sample"]).where(
        "status = 'done'"
    )
    assert sum("from_json" in node for node in plan_of(done_df).splitlines()) == 1


def test_top_k_per_group_applies_limit_before_shuffle(spark, data_dirs):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(QUERIES["top_developers"](spark, data_dirs["sample"])),
    )


def test_skew_safe_lookup_triggers_aqe_skew_join_unlike_plain_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, id, 0) AS key"
    )
    key_counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" in get_final_plan(
        joins.skew_safe_lookup(skewed_df, key_counts_df, ["key"])
    )
    assert "skew=true" not in get_final_plan(skewed_df.join(key_counts_df, "key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_lookup_splits_hot_keys_without_aqe(spark, settings, how):
    settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )

    def max_partition_share(df: DataFrame) -> float:
        partition_sizes = Counter(df.select(F.spark_partition_id()).collect())
        return max(partition_sizes.values()) / partition_sizes.total()

    # Two hot keys: null, which has a match in the lookup table, and -1, which does not.
    skewed_df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS key"
    )
    lookup_df = spark.range(0, 6000, 2).selectExpr(
        "nullif(id, 0) AS key", "id * 2 AS value"
    )
    plain_df = joins.skew_safe_lookup(skewed_df, lookup_df, ["key"], how)
    spread_df = joins.spread_lookup(skewed_df, lookup_df, ["key"], ["id"], how)
    assert_results_equal(spread_df, plain_df)
    assert max_partition_share(spread_df) < 0.2 and max_partition_share(plain_df) > 0.3


def test_small_upsert_does_not_shuffle_target_table(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    with staging(spark) as stage:
        target_df = stage(
            spark.range(100_000).select(
                F.col("id").alias("key"),
                F.md5(F.col("id").cast("string")).alias("wide"),
            )
        )
        updates_df = stage(
            spark.range(99_998, 100_002, numPartitions=1).selectExpr(
                "id AS key", "'new' AS wide"
            )
        )
        merged_df = joins.upsert(
            target_df, updates_df, "key", joins.overwrite_columns("wide")
        )
        assert all(
            re.search(rf"BroadcastHashJoin .* {join_type}", plan_of(merged_df))
            for join_type in ("LeftOuter", "LeftSemi")
        )
        assert (merged_df.count(), merged_df.where("wide = 'new'").count()) == (
            100_002,
            4,
        )
