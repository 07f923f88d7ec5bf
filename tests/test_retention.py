"""Test that compaction shrinks replay logs but keeps the rows late-arriving fetches need. All data is synthetic."""

import shutil

from marketscope.ingest import retention
from tests.support import timestamp_at, create_df, records


def test_compact_delta_log_drops_rows_with_zero_net_weight(spark):
    log_df = create_df(
        spark,
        "app_id string, weight int",
        [("a", 1), ("a", -1), ("b", 1), ("b", 1), (None, 1)],
    )
    assert set(records(retention.compact_delta_log(log_df))) == {("b", 2), (None, 1)}
    assert retention.compact_delta_log(log_df.limit(0)).isEmpty()


def test_prune_attempts_keeps_attempts_through_first_success(spark):
    done_rows = [
        ("done", 1, timestamp_at(1), "x"),
        ("done", 2, timestamp_at(2), None),
        ("done", 3, timestamp_at(2), None),
        ("done", 4, timestamp_at(3), "x"),
    ]
    failing_rows = [
        ("failing", 5, timestamp_at(1), "x"),
        ("failing", 6, timestamp_at(9), ""),
    ]
    attempts_df = create_df(
        spark,
        "task_key string, fetch_id bigint, fetched_at timestamp, error string",
        done_rows + failing_rows,
    )
    assert records(retention.prune_attempts(attempts_df), "fetch_id") == [
        (1,),
        (2,),
        (5,),
        (6,),
    ]


def test_prune_market_stats_drops_only_rejected_or_superseded_baselines(spark):
    visit_rows = [
        ("replaced", 2, "done", 2),
        ("refused", 4, "failed", None),
        ("postponed", 6, "done", 5),
    ]
    visits_df = create_df(
        spark,
        "app_id string, fetch_id bigint, status string, saved_visit bigint",
        visit_rows,
    )
    visits_df = visits_df.selectExpr(
        "app_id", "struct(fetch_id, status) AS baseline", "saved_visit"
    )
    decision_rows = [
        ("replaced", 1),
        ("replaced", 1),
        ("replaced", 2),
        ("replaced", None),
        ("postponed", 5),
    ]
    decisions_df = create_df(
        spark, "app_id string, deciding_fetch bigint", decision_rows
    )
    app_ids = [
        "replaced",
        "replaced",
        "replaced",
        "refused",
        "postponed",
        "postponed",
        "unknown",
    ]
    stats_rows = [
        (app_id, baseline_id, 100 + baseline_id)
        for baseline_id, app_id in enumerate(app_ids, 1)
    ]
    stats_df = create_df(
        spark, "app_id string, baseline_id bigint, fetch_id bigint", stats_rows
    )
    assert records(
        retention.prune_market_stats(stats_df, visits_df, decisions_df), "baseline_id"
    ) == [(2,), (3,), (5,), (6,), (7,)]
