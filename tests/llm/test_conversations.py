"""Test conversation repair. All chat turns in this module are synthetic."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import pairwise, product
from random import Random

import pytest

from stockval.llm import jobs
from stockval.llm.auction import Arc, find_shortest_path, collapse_layers
from stockval.llm.conversations import EditCosts, repair_conversations, repair_report
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows, table

pytestmark = pytest.mark.side_by_side

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "system", "tool", "agent", "", None]
TEXTS = [
    "Yes.",
    "No!",
    "Why? \n",
    "and then",
    "so. but",
    " ",
    None,
    *(f"{n}." for n in range(20)),
]


def brute_force_repair(rows, defects, costs):
    """Return the cheapest valid repair as (cost, audit, turns) over all reachable role sequences."""

    def extend_candidates(candidates, *edits):
        best = {}
        for (roles, (cost, audit, turns)), (
            edit_codes,
            edit_cost,
            new_turns,
        ) in product(candidates.items(), edits):
            roles += "".join(role[:1] or "?" for role, _ in new_turns)
            candidate = (cost + edit_cost, audit + edit_codes, turns + new_turns)
            if re.fullmatch("s?(ua)*u?", roles):
                best[roles] = min(candidate, best.get(roles, candidate))
        return best

    speakers = ("user", "assistant")
    insertions = [
        ("I" * count, count * costs.insert, [(role, "") for role in roles])
        for count in range(4)
        for roles in product(speakers, repeat=count)
    ]
    candidates = {"": (0, "", [])}
    for (role, text), defect in zip(rows, defects):
        edits, penalty = [("D", costs.delete, [])], costs.truncated * (
            defect == "truncated"
        )
        if defect not in ("blank", "duplicate"):
            edits.append(("K", penalty, [(role, text)]))
            edits += [
                ("R", penalty + costs.rerole, [(new_role, text)])
                for new_role in speakers
            ]
        pairs = product(insertions, edits)
        candidates = extend_candidates(
            candidates, *([a + b for a, b in zip(*pair)] for pair in pairs)
        )
    candidates = extend_candidates(candidates, *insertions)
    return min(
        candidate
        for roles, candidate in candidates.items()
        if re.fullmatch("(s?(ua)+)?", roles)
    )


def expected_report(rows, costs=EditCosts()):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    for conv_id, conv_rows in conversations.items():
        messages, defects = [row[2:] for row in sorted(conv_rows)], []
        for index, (role, text) in enumerate(messages):
            last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            defect_flags = {
                "blank": not last_char,
                "duplicate": (role, text) in messages[:index],
                "truncated": last_char not in ".!?",
            }
            defects.append(next(filter(defect_flags.get, defect_flags), None))
        turns = {turn for is_numbered, turn, *_ in conv_rows if is_numbered}
        cost, audit, repaired = brute_force_repair(messages, defects, costs)
        yield (
            conv_id,
            max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *map(defects.count, ("blank", "duplicate", "truncated")),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in pairwise(messages)
            ),
            cost,
            audit,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        )


def random_rows(rng, lengths):
    return [
        (conv_id, *map(rng.choice, ([None, *range(-1, 2 * length)], ROLES, TEXTS)))
        for conv_id, length in enumerate(lengths)
        for _ in range(length)
    ]


def test_auction_finds_lexicographically_first_shortest_path():
    rng, states = Random(0), range(3)

    def generate_arcs():
        exit_states = rng.sample(states, 2)
        return [
            Arc(state, rng.randrange(4), label)
            for state, label in zip(exit_states, "ab")
        ]

    for length in [1, 2, 5, 17, 40] * 20:
        layers, best = [[generate_arcs() for _ in states] for _ in range(length)], {
            0: (0, "")
        }
        for layer in layers:
            paths = [
                (cost + arc.cost, labels + arc.label, arc.exit)
                for state, (cost, labels) in best.items()
                for arc in layer[state]
            ]
            best = {
                state: (cost, labels)
                for cost, labels, state in sorted(paths, reverse=True)
            }
        for goal, (_, labels) in best.items():
            assert (
                "".join(arc.label for arc in find_shortest_path(layers, 0, goal))
                == labels
            )
        sorted_goals = sorted(best, key=lambda goal: best[goal][1])
        assert collapse_layers(layers)[0] == [
            Arc(goal, best[goal][0]) for goal in sorted_goals
        ]
    with pytest.raises(ValueError, match="no path"):
        find_shortest_path([[[Arc(0, 1)], []]], 0, 1)


def test_repairs_example_conversation(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hello!"),
        (2, "user", "Any news?"),
        (2, "user", "Any news?"),
        (5, "user", "None today."),
        (6, "user", "\t"),
    ]
    (repair,) = repair_conversations(
        table(spark, [(7, *row) for row in turns], TURN_SCHEMA)
    ).collect()
    assert repair[:-1] == (7, 0, 1, 2, 1, 1, 0, 4, 14, "KIKKDRD")
    assert repair.turns == [
        (0, "system", "Be brief.", "K"),
        (None, "user", "", "I"),
        (1, "assistant", "Hello!", "K"),
        (2, "user", "Any news?", "K"),
        (5, "assistant", "None today.", "R"),
    ]


@pytest.mark.parametrize(
    "part_rows, costs",
    [(256, EditCosts()), (3, EditCosts()), (5, EditCosts(2, 7, 1, 0))],
)
def test_edge_cases_match_brute_force_for_any_part_size(spark, part_rows, costs):
    rows = random_rows(Random(part_rows), [*range(1, 10)] * 25 + [40])
    rows += [(-1, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS * 2)]
    rows += [(None, 0, "user", "Lost."), *[(-2, None, None, None)] * 7]
    conversations = table(spark, rows, TURN_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS part", "3 AS `a.b`"
    )
    repairs = repair_conversations(conversations, costs=costs, part_rows=part_rows)
    assert_same_rows(collect_rows(repair_report(repairs)), expected_report(rows, costs))


def test_matches_brute_force_on_sample_conversations(spark, sample_dir):
    rows = [
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    ]
    report = repair_report(jobs.conversation_repair(spark, sample_dir))
    assert_same_rows(collect_rows(report), expected_report(rows))


def test_large_conversation_is_split_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(30_000).selectExpr(
        "'chat' AS conv_id", "least(id, 19999) AS turn"
    )
    df = df.selectExpr(
        "*", "IF(turn % 2 = 0, 'user', 'assistant') role", "turn || '.' text"
    )
    repairs = repair_conversations(df)
    assert repairs.selectExpr("count(*)", "max(size(turns))").first() == (118, 256)
    report = repair_report(repairs).first()
    assert report[:7] == ("chat", 0, 0, 10_000, 0, 10_000, 40_000)
    assert report.audit == "K" * 20_000 + "D" * 10_000


def test_empty_input_and_invalid_edit_costs(spark):
    assert (
        repair_report(repair_conversations(table(spark, [], TURN_SCHEMA))).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)
