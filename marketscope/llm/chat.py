"""Render conversations as training text after a minimum-cost repair of their roles. Turn text is never dropped.

Only the roles are sent to Python; Spark merges and renders the texts. A conversation with more than ``part_turns``
turns is split into parts. Each part computes its state-to-state transfer costs, these small matrices determine the
states at the part boundaries, and the parts are then repaired independently. The result is the same as repairing the
whole conversation at once.
"""

from collections.abc import Mapping
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from marketscope.llm.ordering import with_running_total
from marketscope.llm.role_repair import START, ChatRules, RoleRepairer
from marketscope.llm.tables import keep
from marketscope.operators.joins import skew_safe_lookup
from marketscope.sources.scratch import staging

# Common role aliases, mapped to their canonical names.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "function": "tool",
}

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "precedence", "role", "text"]
_MESSAGE_TYPE = pa.struct(
    {
        "role": pa.string(),
        "first": pa.int32(),
        "count": pa.int32(),
        "continues": pa.bool_(),
    }
)
_REPAIR_METRIC_FIELDS = {
    "repair_cost": pa.float64(),
    "n_merged": pa.int32(),
    "n_relabelled": pa.int32(),
    "n_inserted": pa.int32(),
}
_REPAIR_RESULT_TYPE = pa.struct(
    {"messages": pa.list_(_MESSAGE_TYPE), **_REPAIR_METRIC_FIELDS}
)
_TRANSFER_MATRICES_TYPE = pa.list_(pa.list_(pa.list_(pa.float64())))


class ChatTemplate(NamedTuple):
    """Message format: ``opener``, role, newline, content, ``closer``, newline. Defaults to ChatML."""

    opener: str = "<|im_start|>"
    closer: str = "<|im_end|>"
    between_turns: str = "\n\n"


def _clean_turns(
    turns: DataFrame,
    rules: ChatRules,
    template: ChatTemplate,
    aliases: Mapping[str, str],
) -> DataFrame:
    role = input_role = F.lower(F.trim("role"))
    for alias, canonical_role in aliases.items():
        role = F.when(input_role == alias, canonical_role).otherwise(role)
    text = F.coalesce("text", F.lit(""))
    for marker in (template.opener, template.closer):
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
    normalized = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    precedence = F.array_position(F.lit(list(rules.follows)), F.col("role"))
    return normalized.withColumns(
        {"unnumbered": F.col("turn").isNull(), "precedence": precedence}
    )


def _collect_sorted_turns(turns: DataFrame, *keys: Column | str) -> DataFrame:
    return turns.groupBy(*keys).agg(
        F.sort_array(F.collect_set(F.struct(*_TURN_SORT_COLUMNS))).alias("turns")
    )


def _split_long_conversations(
    turns: DataFrame, repairer: RoleRepairer, part_turns: int
) -> DataFrame:
    """Split long conversations into parts, each with the ``enter`` and ``leave`` states of the optimal repair."""

    @F.arrow_udf(from_arrow_type(_TRANSFER_MATRICES_TYPE))
    def compute_transfer_costs(roles: pa.Array) -> pa.Array:
        return pa.array(
            map(repairer.transfer_costs, roles.to_pylist()), _TRANSFER_MATRICES_TYPE
        )

    def select_boundary_states(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        entry_states = repairer.join_states(parts["costs"].to_pylist())
        exit_states = pa.array([*entry_states[1:], None], pa.string())
        return (
            parts.drop_columns("costs")
            .append_column("enter", [entry_states])
            .append_column("leave", exit_states)
        )

    with staging(turns.sparkSession) as stage:
        numbered = with_running_total(
            stage(turns.distinct()),
            F.lit(1),
            _TURN_SORT_COLUMNS,
            "number",
            stage,
            by=["conv_id"],
        )
        part = F.expr(f"(number - 1) div {part_turns}").cast("int").alias("part")
        parts = stage(_collect_sorted_turns(numbered, "conv_id", part))
        costs = parts.select(
            "conv_id", "part", compute_transfer_costs("turns.role").alias("costs")
        )
        state_schema = (
            parts.select("conv_id", "part")
            .schema.add("enter", "string")
            .add("leave", "string")
        )
        boundary_states = costs.groupBy("conv_id").applyInArrow(
            select_boundary_states, state_schema
        )
        return keep(
            skew_safe_lookup(parts, boundary_states, ["conv_id", "part"]),
            "long-conversations",
        )


def _repair_parts(
    parts: DataFrame, repairer: RoleRepairer, template: ChatTemplate
) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_REPAIR_RESULT_TYPE))
    def repair_roles(
        roles: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        cached_repair = cache(repairer.repair)
        return pa.array(
            map(
                cached_repair,
                map(tuple, roles.to_pylist()),
                entry_states.to_pylist(),
                exit_states.to_pylist(),
            ),
            _REPAIR_RESULT_TYPE,
        )

    def build_message(step: Column) -> Column:
        texts = F.slice("turns", step["first"] + 1, step["count"])["text"]
        return F.struct(
            step["role"].alias("role"),
            F.array_join(F.array_remove(texts, ""), template.between_turns).alias(
                "content"
            ),
            (step["count"] == 0).alias("inserted"),
            step["continues"].alias("continues"),
        )

    repaired = parts.withColumn("repair", repair_roles("turns.role", "enter", "leave"))
    output_columns = {
        "messages": F.transform("repair.messages", build_message),
        "n_turns": F.size("turns"),
    }
    return repaired.withColumns(output_columns).drop("turns")


def _flag_text_across_boundaries(parts: DataFrame) -> DataFrame:
    """Add ``after_text`` to materialized parts: whether the message left open by earlier parts already has content."""
    last_message = F.element_at("messages", -1)
    has_text = F.when(last_message["content"] != "", True).when(
        ~last_message["continues"], False
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    text_flags = parts.select("conv_id", "part", has_text.alias("has_text"))
    boundary_flags = text_flags.select(
        "conv_id",
        "part",
        F.last("has_text", ignorenulls=True).over(preceding_window).alias("after_text"),
    )
    return skew_safe_lookup(parts, boundary_flags, ["conv_id", "part"])


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    # Defer each closer until the next message or the end of the conversation, as the next part may continue the message.
    closer = F.lit(template.closer + "\n")

    def render_message(message: Column, index: Column) -> Column:
        previous_closer = F.when((index > 0) | (F.col("part") > 0), closer)
        header = F.concat_ws(
            "", previous_closer, F.lit(template.opener), message["role"], F.lit("\n")
        )
        separator = F.when(
            F.col("after_text") & (message["content"] != ""), template.between_turns
        ).otherwise("")
        return F.concat(
            F.when(message["continues"], separator).otherwise(header),
            message["content"],
        )

    text = F.concat_ws(
        "",
        F.transform("messages", render_message),
        F.when(F.col("leave").isNull(), closer),
    )
    metric_columns = [f"repair.{name}" for name in _REPAIR_METRIC_FIELDS]
    return parts.select(
        "conv_id", "part", text.alias("text"), "messages", "n_turns", *metric_columns
    )


def format_chats(
    turns: DataFrame,
    rules: ChatRules = ChatRules(),
    template: ChatTemplate = ChatTemplate(),
    aliases: Mapping[str, str] = ROLE_ALIASES,
    part_turns: int = 4096,
) -> DataFrame:
    """Repair and render the conversations in a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per ``conv_id`` and ``part`` with the rendered ``text``, its ``messages``, and the repair counts
    and cost. A conversation has only part 0 unless it exceeds ``part_turns``, in which case concatenating its parts
    gives the full text. Inserted messages are flagged so that a trainer can mask them out of the loss.

    Turns are sorted by number (nulls last), then by role in rule order, then by text. Duplicate rows are removed.
    Roles are trimmed and lowercased; the repair assigns a role where it is null or unknown. Null text is treated as
    empty, and rows with a null ``conv_id`` form one conversation. Template markers inside a text are escaped with a
    space to prevent message injection. Other columns are ignored, and empty input gives empty output.
    """
    repairer, turns = RoleRepairer(rules), _clean_turns(turns, rules, template, aliases)
    long_conv_ids = keep(
        turns.groupBy("conv_id")
        .count()
        .where(F.col("count") > part_turns)
        .drop("count"),
        "long-ids",
    )

    def repair_short_conversations(short_turns: DataFrame) -> DataFrame:
        boundary_columns = {
            "part": F.lit(0),
            "enter": F.lit(START),
            "leave": F.lit(None).cast("string"),
        }
        repaired = _repair_parts(
            _collect_sorted_turns(short_turns, "conv_id").withColumns(boundary_columns),
            repairer,
            template,
        )
        return repaired.withColumn("after_text", F.lit(False))

    if long_conv_ids.isEmpty():
        return _render_parts(repair_short_conversations(turns), template)
    long_turns, short_turns = (
        skew_safe_lookup(turns, long_conv_ids, ["conv_id"], how)
        for how in ("left_semi", "left_anti")
    )
    repaired_parts = keep(
        _repair_parts(
            _split_long_conversations(long_turns, repairer, part_turns),
            repairer,
            template,
        ),
        "repaired-parts",
    )
    return _render_parts(
        repair_short_conversations(short_turns).unionByName(
            _flag_text_across_boundaries(repaired_parts)
        ),
        template,
    )
