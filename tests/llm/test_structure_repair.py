"""Test conversation repair against an exhaustive search over edit sequences. All turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from marketscope.llm.repair_automaton import RepairAutomaton, RepairCosts
from marketscope.llm.structure_repair import (
    FAULTS,
    repair_conversations,
    build_repair_reports,
)
from tests.support import create_df, records

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force_repair(
    turns: list[tuple], costs: RepairCosts = RepairCosts()
) -> tuple[int, str, list[str]]:
    """Return the cost, audit string and lines of the cheapest valid repair of (role, text, fault) turns.

    Ties are broken by the lexicographic order of the audit string.
    """
    queue, visited = [(0, "", 0, "", [])], set()
    while True:
        cost, audit, position, initials, lines = heapq.heappop(queue)
        if (position, initials) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((position, initials))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, lines
        edits = [("I", costs.insert, role, "") for role in ("user", "assistant")]
        if position < len(turns):
            role, text, fault = turns[position]
            heapq.heappush(
                queue, (cost + costs.delete, audit + "D", position + 1, initials, lines)
            )
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                edits += [
                    ("K", penalty, role, text),
                    *(
                        ("R", costs.rerole + penalty, new_role, text)
                        for _, _, new_role, _ in edits
                    ),
                ]
        for edit, edit_cost, role, text in edits:
            next_state = initials + (role or "?")[0], [*lines, f"{role}:{text}"]
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + edit, position + (edit != "I"), *next_state),
            )


def reference_report(conv_id: int | None, rows: list[tuple]) -> tuple:
    """Build the expected repair report from a conversation's (turn, role, text) rows."""
    rows = [
        (turn, *(" " if value is None else value for value in message))
        for turn, *message in rows
    ]
    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        )
    )
    turns = []
    for _, role, text in rows:
        stripped = text.encode().strip()
        fault_flags = (
            not stripped,
            any(turn[:2] == (role, text) for turn in turns),
            stripped[-1:] not in b".!?",
        )
        turns.append(
            (
                role,
                text,
                next(
                    (name for name, has_fault in zip(FAULTS, fault_flags) if has_fault),
                    None,
                ),
            )
        )
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, lines = brute_force_repair(turns)
    fault_counts = [sum(turn[2] == name for turn in turns) for name in FAULTS]
    return (
        conv_id,
        gaps,
        *fault_counts,
        illegal_transitions,
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(2, 2, 2, 0), RepairCosts(9, 7, 1, 1)]
)
def test_repair_minimizes_cost_then_audit_for_all_short_signatures(costs):
    automaton = RepairAutomaton(costs)
    faults = {"x": "blank", **dict.fromkeys("SUAO", "truncated")}
    for signature in (
        "".join(letters)
        for size in range(5)
        for letters in product("suaoUAx", repeat=size)
    ):
        turns = [(letter.lower(), "", faults.get(letter)) for letter in signature]
        assert (
            automaton.repair(signature)[:2] == brute_force_repair(turns, costs)[:2]
        ), signature


def test_automaton_stores_one_node_per_distinct_suffix():
    automaton = RepairAutomaton()
    signatures = ["uaua", "suaua", "ua", "uuaua", "uaua", "uaxua"]
    for signature in signatures:
        automaton.repair(signature)
    assert (
        len(automaton)
        == len(
            {signature[i:] for signature in signatures for i in range(len(signature))}
        )
        == 9
    )


def test_repairs_example_conversation(spark):
    messages = [
        ("system", "Brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hey. "),
        ("user", "And"),
        ("tool", ""),
    ]
    turns = create_df(
        spark,
        TURNS_SCHEMA,
        [(1, 2 * i, *message) for i, message in enumerate(messages)],
    )
    (row,) = repair_conversations(turns).collect()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (
        5,
        1,
        1,
        1,
        4,
    )
    assert (row.cost, row.audit) == (7, "KKDRDD")
    assert list(map(tuple, row.messages)) == [
        (0, "system", "Brief."),
        (2, "user", "Hi!"),
        (6, "assistant", "Hey. "),
    ]
    (row,) = repair_conversations(
        turns.limit(2), RepairCosts(insert=1, delete=9, rerole=9)
    ).collect()
    assert (row.audit, tuple(row.messages[-1])) == ("KKI", (None, "assistant", ""))


def edge_case_conversations() -> dict[int | None, list[tuple]]:
    rng = random.Random(4)
    roles = ["user", "assistant"] * 6 + ["system", "agent", "User", "tool", "", None]

    def random_turn(index: int) -> tuple:
        texts = [f"Turn {index}."] * 12 + [
            "Same!",
            "Same!",
            "So? \n\v",
            "cut o",
            "é.\xa0",
            "",
            " \t",
            None,
        ]
        return (
            rng.choice([index] * 12 + [index // 2, 3 * index, None]),
            rng.choice(roles),
            rng.choice(texts),
        )

    conversations = {
        conv_id: list(map(random_turn, range(rng.randint(1, 11))))
        for conv_id in [None, *range(150)]
    }
    conversations[200] = list(map(random_turn, range(90)))
    conversations[201] = [(1, "user", "Again.")] * 40
    conversations[202] = [(None, None, None)] * 9
    conversations[203] = [
        (0, "user", "long " * 100_000 + "?"),
        (1, "assistant", "Yes."),
    ]
    return conversations


@pytest.mark.parametrize(("part_turns", "small"), [(1024, True), (1, True), (4, False)])
def test_reports_match_brute_force_for_any_part_size(spark, request, part_turns, small):
    if not small:
        request.getfixturevalue("nothing_is_small")
    conversations = edge_case_conversations()
    turns = create_df(
        spark,
        TURNS_SCHEMA,
        [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows],
    ).repartition(3)
    conflicting_columns_df = turns.withColumns(
        dict.fromkeys(["part", "turns", "count", "signature", "a.b"], F.lit("extra"))
    )
    repaired_df = repair_conversations(conflicting_columns_df, part_turns=part_turns)
    assert Counter(records(build_repair_reports(repaired_df))) == Counter(
        reference_report(*item) for item in conversations.items()
    )
    assert max(
        len(audit.replace("I", "")) for audit, in records(repaired_df, "audit")
    ) == min(part_turns, 90)


def test_empty_input_returns_no_reports_and_zero_insert_cost_raises(spark):
    assert (
        build_repair_reports(
            repair_conversations(create_df(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        repair_conversations(create_df(spark, TURNS_SCHEMA, []), RepairCosts(insert=0))
