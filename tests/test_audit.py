"""Tests that the integrity audit finds the same orphaned rows with a broadcast join and a salted join."""

import pytest

from marketscope.ingest import health
from marketscope.registry import QUERIES, load_sql_specifications
from tests.support import assert_results_equal, run_sql


@pytest.mark.parametrize("broadcast_bytes", [-1, 1024 * 1024])
def test_audit_matches_sql_with_broadcast_and_salted_joins(
    spark, data_dirs, spread_out, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(health, "_BROADCAST_BYTES", broadcast_bytes)
    query_name = "store_integrity_audit"
    data_dir = data_dirs["awkward"]
    assert_results_equal(
        QUERIES[query_name](spark, data_dir),
        run_sql(data_dir, load_sql_specifications()[query_name]),
    )
