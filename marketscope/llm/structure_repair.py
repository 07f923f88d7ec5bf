"""Detect structural faults in conversations and apply minimum-cost repairs, with an audit trail of every edit.

Spark reduces each conversation to its signature. Only distinct signatures are sent to Python, sorted by suffix and
range-partitioned so that those with a common suffix share one ``RepairAutomaton``. The repairs are then joined back
and applied to the texts in the JVM.

A conversation with more than ``part_turns`` turns is split into parts. Each part is solved for every pair of entry and
exit states of the grammar, and those costs alone determine the states at the part boundaries. The result does not
depend on the part size.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from marketscope.llm.ordering import with_running_total
from marketscope.llm.repair_automaton import (
    ENDED,
    OTHER,
    START,
    STATES,
    UNUSABLE,
    RepairAutomaton,
    RepairCosts,
    select_best_transitions,
)
from marketscope.llm.tables import (
    Stage,
    broadcast_if_small,
    keep,
    limit_arrow_batch_size,
)
from marketscope.operators.joins import skew_safe_lookup, spread_lookup
from marketscope.sources.scratch import staging

FAULTS = ("blank", "duplicate", "truncated")
METRIC_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_TURN_ORDER = ["turn", "role", "text"]
_PART_KEY = ["conv_id", "part"]
_TRANSITION_KEY = ["signature", "enter", "leave"]
_REPAIR_TYPE = pa.struct(
    {
        "cost": pa.int64(),
        "audit": pa.string(),
        "steps": pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()})),
    }
)
_WHITE_SPACE = " \t\n\v\f\r"
# A task resets its automaton at this size. Signatures are sorted, so a reset rebuilds only one signature's nodes.
_MAX_AUTOMATON_NODES = 200_000


def _broadcast_or_salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    salt_by: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join rows to a materialized lookup table, broadcasting it if it is small and salting skewed keys otherwise."""
    hinted = broadcast_if_small(lookup_df)
    return spread_lookup(
        rows, hinted, keys, salt_by if hinted is lookup_df else [], how
    )


def _classify_fault(text: Column, is_duplicate: Column) -> Column:
    trimmed = F.rtrim(text, F.lit(_WHITE_SPACE))
    is_complete = trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
    return (
        F.when(trimmed == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~is_complete, "truncated")
    )


def _group_short_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate each short conversation into one part, with its ``turns`` sorted and labelled with their ``fault``."""

    def dedup_key(turn: Column) -> Column:
        return F.struct(turn["text"].alias("text"), turn["role"].alias("role"))

    def with_fault(turn: Column, index: Column) -> Column:
        return turn.withField(
            "fault",
            _classify_fault(
                turn["text"], F.array_position("said", dedup_key(turn)) <= index
            ),
        )

    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")
    )
    return conversations.withColumn("said", F.transform("turns", dedup_key)).select(
        "conv_id",
        F.lit(0).alias("part"),
        F.lit(True).alias("is_last"),
        F.transform("turns", with_fault).alias("turns"),
    )


def _split_long_conversations(
    turns: DataFrame, part_turns: int, stage: Stage
) -> DataFrame:
    """Split long conversations into parts, each with its preceding turn in ``before``.

    Input rows must have their conversation's turn ``count``.
    """
    with_row_ids = stage(turns.withColumn("copy", F.monotonically_increasing_id()))
    numbered = with_running_total(
        with_row_ids, F.lit(1), [*_TURN_ORDER, "copy"], "number", stage, by=["conv_id"]
    )
    rows = stage(numbered.withColumn("digest", F.sha2("text", 256)))
    dedup_key = ["conv_id", "role", "digest"]
    first_occurrences = rows.groupBy(dedup_key).agg(F.min("number").alias("first"))
    fault = _classify_fault(F.col("text"), F.col("first") < F.col("number")).alias(
        "fault"
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("number", F.struct(*_TURN_ORDER, fault).alias("turn")))
    )["turn"]
    part = F.expr(f"int((number - 1) div {part_turns})")
    parts = (
        spread_lookup(rows, first_occurrences, dedup_key, ["number"])
        .groupBy("conv_id", part.alias("part"))
        .agg(
            F.max(F.col("number") == F.col("count")).alias("is_last"),
            sorted_turns.alias("turns"),
        )
    )
    boundary_turns = rows.where(F.col("number") % part_turns == 0)
    previous_turns = boundary_turns.select(
        "conv_id", (part + 1).alias("part"), F.struct("turn", "role").alias("before")
    )
    return skew_safe_lookup(parts, previous_turns, _PART_KEY, "left")


def _build_signature() -> Column:
    def encode_turn(turn: Column) -> Column:
        initial = F.substring(turn["role"], 1, 1)
        fault = turn["fault"]
        role = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
        return (
            F.when(fault.isNull(), role)
            .when(fault == "truncated", F.upper(role))
            .otherwise(UNUSABLE)
        )

    return F.array_join(F.transform("turns", encode_turn), "")


def _enumerate_transitions(parts: DataFrame) -> DataFrame:
    """Explode each part into one row per candidate pair of ``enter`` and ``leave`` states."""
    entry_states = F.when(F.col("part") == 0, F.lit([START])).otherwise(
        F.lit(list(STATES))
    )
    exit_states = F.when(F.col("is_last"), F.lit([ENDED])).otherwise(
        F.lit(list(STATES))
    )
    return parts.withColumn("enter", F.explode(entry_states)).withColumn(
        "leave", F.explode(exit_states)
    )


def _solve_transitions(
    transitions: DataFrame, costs: RepairCosts, stage: Stage
) -> DataFrame:
    """Compute the ``repair`` for each distinct transition, dropping transitions that have none."""

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = RepairAutomaton(costs)
        for batch in batches:
            repairs = []
            for transition in batch.to_pylist():
                automaton = (
                    automaton
                    if len(automaton) < _MAX_AUTOMATON_NODES
                    else RepairAutomaton(costs)
                )
                repairs.append(automaton.repair(**transition))
            yield batch.append_column("repair", pa.array(repairs, _REPAIR_TYPE))

    distinct = stage(transitions.select(_TRANSITION_KEY).distinct())
    schema = distinct.withColumn(
        "repair", F.lit(None).cast(from_arrow_type(_REPAIR_TYPE))
    ).schema
    return stage(
        distinct.orderBy("leave", F.reverse("signature"))
        .mapInArrow(solve_batches, schema)
        .dropna(subset="repair")
    )


def _resolve_boundary_states(parts: DataFrame, solutions: DataFrame) -> DataFrame:
    """Add the ``enter`` and ``leave`` states of the optimal repair to each part of a long conversation."""

    def select_best_path(candidates: pa.Table) -> pa.Table:
        ordered = candidates.sort_by([("part", "descending"), ("rank", "ascending")])
        transitions = list(
            zip(
                *ordered.select(["part", "enter", "leave", "cost"]).to_pydict().values()
            )
        )
        selected = set(select_best_transitions(transitions))
        return ordered.filter(
            [transition[:3] in selected for transition in transitions]
        ).drop_columns(["cost", "rank"])

    with_costs = _broadcast_or_salted_join(
        _enumerate_transitions(parts.drop("turns")),
        solutions,
        _TRANSITION_KEY,
        _PART_KEY,
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy(_PART_KEY).orderBy("repair.audit"))
        .alias("rank")
    )
    candidates = with_costs.select(*_PART_KEY, "enter", "leave", "repair.cost", rank)
    return skew_safe_lookup(
        parts,
        candidates.groupBy("conv_id").applyInArrow(
            select_best_path, candidates.drop("cost", "rank").schema
        ),
        _PART_KEY,
    )


def _diagnostic_columns() -> list[Column]:
    """Build columns that count a part's gaps, faults and illegal role pairs from its ``turns`` and ``before``."""

    def compare_with_previous(turn: Column, index: Column) -> Column:
        def get_previous(field: str) -> Column:
            return F.when(index == 0, F.col("before")[field]).otherwise(
                F.get("turns", index - 1)[field]
            )

        initials = F.concat(
            F.substring(get_previous("role"), 1, 1), F.substring(turn["role"], 1, 1)
        )
        return F.struct(
            F.greatest(
                F.try_subtract(turn["turn"], get_previous("turn")) - 1, F.lit(0)
            ).alias("gap"),
            (~initials.isin("su", "ua", "au")).alias("illegal"),
        )

    def count_matches(values: Column, target: str | bool) -> Column:
        return F.size(F.filter(values, lambda value: value == target)).cast("long")

    pairs = F.transform("turns", compare_with_previous)
    return [
        F.aggregate(pairs["gap"], F.lit(0).cast("long"), F.try_add).alias("gaps"),
        *[count_matches(F.col("turns.fault"), fault).alias(fault) for fault in FAULTS],
        count_matches(pairs["illegal"], True).alias("illegal"),
    ]


def _build_message(step: Column) -> Column:
    source_turn = F.get("turns", step["row"])
    role = F.coalesce(step["role"], source_turn["role"])
    text = F.coalesce(source_turn["text"], F.lit(""))
    return F.struct(
        source_turn["turn"].alias("turn"), role.alias("role"), text.alias("text")
    )


def repair_conversations(
    turns: DataFrame, costs: RepairCosts = RepairCosts(), part_turns: int = 1024
) -> DataFrame:
    """Diagnose and repair the conversations in a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each turn is labelled with the first fault that applies: ``blank``, ``duplicate`` of an earlier role and text, or
    ``truncated`` if it does not end in one of ``.!?``. ``gaps`` counts missing turn numbers, and ``illegal`` counts
    adjacent turns whose role initials are not su, ua or au. A repaired conversation is either empty or an optional
    system turn followed by user-assistant exchanges. The repair may Keep, Rerole or Delete a turn and Insert an empty
    one, and must delete blank and duplicate turns. ``audit`` holds the initials of the edit sequence with the minimum
    ``cost``; ties are broken by ASCII order.

    Returns these metrics and the repaired ``messages`` per ``conv_id`` and ``part``, along with ``is_last``. Only very
    long conversations have multiple parts; sum their metrics and concatenate their audits and messages to get the
    result for the whole conversation.

    Turns are ordered by number, nulls first, then by role and text. A null role or text is replaced with a single
    space, and rows with a null ``conv_id`` form one conversation. A repeated row counts as a duplicate. Texts are
    never truncated, empty input gives an empty result, and other columns are ignored.
    """
    RepairAutomaton(costs)  # Validate the costs before any Spark job starts.
    limit_arrow_batch_size(turns.sparkSession)
    turns = turns.select("conv_id", F.col("turn").cast("long"), "role", "text").fillna(
        " ", ["role", "text"]
    )
    with staging(turns.sparkSession) as stage:
        long_conversations = stage(
            turns.groupBy("conv_id").count().where(F.col("count") > part_turns)
        )
        if has_long_conversations := not long_conversations.isEmpty():
            short_df, long_df = (
                _broadcast_or_salted_join(
                    turns, long_conversations, ["conv_id"], _TURN_ORDER, how
                )
                for how in ("left_anti", "inner")
            )
            parts = _group_short_conversations(short_df).unionByName(
                _split_long_conversations(long_df, part_turns, stage),
                allowMissingColumns=True,
            )
        else:
            parts = _group_short_conversations(turns).withColumn(
                "before", F.lit(None).cast("struct<turn: bigint, role: string>")
            )
        parts = stage(parts.withColumn("signature", _build_signature()))
        solutions = _solve_transitions(_enumerate_transitions(parts), costs, stage)
        is_single_part = F.expr("part = 0 AND is_last")
        resolved_parts = _enumerate_transitions(parts.where(is_single_part))
        if has_long_conversations:
            resolved_parts = resolved_parts.unionByName(
                stage(_resolve_boundary_states(parts.where(~is_single_part), solutions))
            )
        messages = F.transform("repair.steps", _build_message).alias("messages")
        repaired = _broadcast_or_salted_join(
            resolved_parts, solutions, _TRANSITION_KEY, _PART_KEY
        )
        columns = [
            *_PART_KEY,
            "is_last",
            *_diagnostic_columns(),
            "repair.cost",
            "repair.audit",
            messages,
        ]
        return keep(repaired.select(columns), "repairs")


def build_repair_reports(repaired: DataFrame) -> DataFrame:
    """Summarize ``repair_conversations`` output as one row per conversation: metrics, audit and ``repaired_sha256``.

    The digest covers the messages formatted as ``role:text`` lines. Partial digests cannot be merged, so the parts of
    a very long conversation are streamed in order through a single task, which buffers only their audit.
    """
    lines = F.transform(
        "messages", lambda message: F.concat_ws(":", message["role"], message["text"])
    )
    parts = repaired.withColumn("text", F.array_join(lines, "\n")).drop("messages")
    is_single_part = F.expr("part = 0 AND is_last")
    digest = F.sha2("text", 256).alias("repaired_sha256")
    single_part_reports = parts.where(is_single_part).select(
        "conv_id", *METRIC_COLUMNS, "audit", digest
    )
    arrow_schema = to_arrow_schema(single_part_reports.schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_parts in groupby(rows, lambda row: row["conv_id"]):
            totals, hasher, separator = (
                dict.fromkeys(METRIC_COLUMNS, 0) | {"audit": ""},
                hashlib.sha256(),
                b"",
            )
            for part in conv_parts:
                totals = {name: total + part[name] for name, total in totals.items()}
                if part["text"]:
                    hasher.update(separator + part["text"].encode())
                    separator = b"\n"
            report = {
                "conv_id": conv_id,
                **totals,
                "repaired_sha256": hasher.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([report], arrow_schema)

    sorted_parts = (
        parts.where(~is_single_part)
        .repartition("conv_id")
        .sortWithinPartitions(_PART_KEY)
    )
    return single_part_reports.union(
        sorted_parts.mapInArrow(merge_parts, single_part_reports.schema)
    )
