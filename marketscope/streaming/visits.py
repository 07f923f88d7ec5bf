"""Streaming job that joins baselines to their market fetches and tracks the completeness of each visit.

The stream-stream join has no watermark, since either side can arrive arbitrarily late. Its state therefore retains the
stats of every successful market fetch and should use the RocksDB state store. The join emits only matches, so every
fetch is also sent through a separate branch that bypasses it, which exposes missing baselines and markets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketscope.ingest import details
from marketscope.ingest.payloads import parse_payloads
from marketscope.ingest.planning import load_markets
from marketscope.operators.changes import paired, revised
from marketscope.sources.keyed import Bucketed, Stage
from marketscope.sources.scratch import staging
from marketscope.sources.store import Store
from marketscope.streaming.runner import (
    ChangeLog,
    TriggerConfig,
    read_file_stream,
    commit_batch,
    start,
)

VISITS = "visits"
# Market stats of accepted visits, deduplicated to the earliest row per app, market and day.
PAIRED_FIGURES = ChangeLog("paired_figures", details.earliest_figures)

_VISIT_COLUMNS = {
    "visit_key": "string",
    "visit_id": "bigint",
    "app_id": "string",
    "outcome": "string",
    "good_markets": "bigint",
    "failed_markets": "bigint",
    "missing_markets": "array<string>",
    "started_at": "timestamp",
    "ended_at": "timestamp",
}
# Each accepted baseline is replicated across this many salts so that its market fetches do not skew one partition.
_NUM_SALTS = 4


def _visits_table(store: Store, stage: Stage) -> Bucketed:
    return Bucketed(
        store,
        stage,
        VISITS,
        ["visit_key"],
        _VISIT_COLUMNS,
        {"good": "array<string>", "tried": "array<string>"},
    )


def extract_visit_facts(payloads: DataFrame, install_floor: int) -> DataFrame:
    """Return one row per fetch, with the ``outcome`` of a baseline or the country that a market fetch ``tried``."""
    outcome_expr = f"""CASE WHEN baseline_id IS NOT NULL THEN NULL WHEN failure IS NOT NULL THEN 'failed'
                       WHEN nvl(listing.min_installs, 0) >= {install_floor} THEN 'accepted' ELSE 'skipped' END"""
    return parse_payloads(payloads, ["min_installs"]).selectExpr(
        "coalesce(baseline_id, fetch_id) AS visit_id",
        "app_id",
        "fetched_at",
        f"{outcome_expr} AS outcome",
        "if(baseline_id IS NOT NULL, country, NULL) AS tried",
        "if(baseline_id IS NOT NULL AND failure IS NULL, country, NULL) AS good",
    )


def join_figures_to_baselines(payloads: DataFrame, install_floor: int) -> DataFrame:
    """Return the successful market fetches of accepted baselines. A stream emits each once both sides have arrived."""
    accepted = details.filter_accepted_baselines(
        details.classify_baselines(payloads, install_floor, ["min_installs"])
    )
    salted_baselines = accepted.selectExpr(
        "fetch_id AS baseline_id", f"explode(sequence(0, {_NUM_SALTS - 1})) AS salt"
    )
    salted_stats = details.parse_market_stats(payloads).withColumn(
        "salt", F.pmod(F.hash("fetch_id"), _NUM_SALTS)
    )
    return salted_stats.join(salted_baselines, ["baseline_id", "salt"]).drop(
        "baseline_id", "salt"
    )


def compute_visit_changes(
    existing: DataFrame, updates: DataFrame, markets: Sequence[str]
) -> DataFrame:
    """Compute the changes that upsert a micro-batch's visit summaries into the stored visits. The merge is idempotent."""
    joined = (
        paired(existing, updates, ["visit_key"])
        .where("new IS NOT NULL")
        .selectExpr(
            "*",
            "coalesce(new.outcome, old.outcome, 'lost') AS verdict",
            *[
                f"array_sort(array_union(nvl(old.{c}, array()), new.{c})) AS all_{c}"
                for c in ("good", "tried")
            ],
        )
    )
    update_exprs = {
        "outcome": "verdict",
        "good_markets": "size(all_good)",
        "failed_markets": "size(all_tried) - size(all_good)",
        "missing_markets": "if(verdict = 'accepted', array_except(markets, all_good), array())",
        "started_at": "least(old.started_at, new.started_at)",
        "ended_at": "greatest(old.ended_at, new.ended_at)",
        "good": "all_good",
        "tried": "all_tried",
    }
    return revised(
        joined.withColumn("markets", F.lit(sorted(markets)).cast("array<string>")),
        update_exprs,
    )


def record_visits(store: Store, batch_df: DataFrame, markets: Sequence[str]) -> None:
    """Commit one micro-batch of visit facts and joined market stats, upserting the affected visits."""
    with staging(store.spark) as stage:
        batch_df, visits_table = stage(batch_df), _visits_table(store, stage)
        updates = (
            batch_df.dropna(subset="visit_id")
            .groupBy("visit_id", "app_id")
            .agg(
                F.concat_ws("|", "visit_id", "app_id").alias("visit_key"),
                F.max("outcome").alias("outcome"),
                F.min("fetched_at").alias("started_at"),
                F.max("fetched_at").alias("ended_at"),
                *[F.collect_set(name).alias(name) for name in ("good", "tried")],
            )
        )
        updates, stats = stage(updates), batch_df.dropna(subset="figure").select(
            "figure.*"
        )
        changes = stage(
            compute_visit_changes(visits_table.matching(updates), updates, markets)
        )
        commit_batch(
            store,
            {PAIRED_FIGURES: PAIRED_FIGURES.fold(stats)},
            **{VISITS: lambda: visits_table.patch(changes)},
        )


def start_visits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    *,
    install_floor: int = details.INSTALL_FLOOR,
) -> StreamingQuery:
    """Start the stream that tracks each visit's outcome and its successful, failed and missing markets.

    The market stats of accepted visits are stored too. A visit's outcome is ``lost`` until its baseline arrives. Only
    accepted visits can have missing markets.
    """
    store = Store(spark, output_dir)
    payloads = read_file_stream(spark, input_dir, "detail_payloads", pace)
    markets = [
        market.country
        for market in load_markets(Store(spark, input_dir).read("markets"))
    ]
    stats = join_figures_to_baselines(payloads, install_floor)
    store.declare(
        {VISITS: store.read(VISITS, [], _VISIT_COLUMNS), PAIRED_FIGURES.name: stats}
    )
    events = extract_visit_facts(payloads, install_floor).unionByName(
        stats.select(F.struct("*").alias("figure")), allowMissingColumns=True
    )
    return start(
        events,
        store,
        VISITS,
        lambda batch_df: record_visits(store, batch_df, markets),
        pace,
    )


def current_visits(store: Store) -> DataFrame:
    """Return every visit for which the stream has processed at least one fetch."""
    return store.read(VISITS).drop("visit_key")
