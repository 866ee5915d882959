"""The tree of conversation beginnings against a plain version.

All turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from corvid.llm.prefix_tree import MessageQueue, prefix_tree

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string, a string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = sum(leaves for leaves, _ in below) or 1, own + sum(saved for _, saved in below)
    return {(min(found), len(node)): (
        min(members[node[:-1]]) if node else None, len(found), len(children[node]), *totals[node],
        hashlib.sha256(",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, found in members.items()}


def rows_of(conversations: dict) -> list[tuple]:
    return [(c, d, role, text, "x", "y") for c, turns in conversations.items() for d, (role, text) in enumerate(turns)]


def found_tree(turns, conversations=None, **limits) -> dict:
    rows = prefix_tree(turns, conversations, **limits).collect()
    found = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    made = {c: [(rng.choice("ua"), rng.choice(["", "é", "long text", "n"])) for _ in range(rng.randint(0, 6))]
            for c in range(9, 150)}
    # One far longer than all others, a near copy of it, and copies of another.
    made[3] = [("u", str(k % 7)) for k in range(700)]
    made[4] = made[3][:650] + [("a", "end")]
    return made | {c: [("u", "same"), ("a", "copy")] for c in range(200, 260)}


@pytest.mark.parametrize("limits", [{}, {"shard_conversations": 3, "queue_messages": 4}])
def test_tree_matches_plain_version(spark, conversations, limits):
    turns = spark.createDataFrame(rows_of(conversations), TURNS)
    every = spark.createDataFrame([(c,) for c in conversations] * 2 + [(None,)], "conv_id bigint")
    assert found_tree(turns, every, **limits) == plain_tree(conversations)


def test_order_nulls_and_repeated_rows(spark):
    rows = [(1, 2, "u", "last"), (1, None, None, None), (1, 1, "u", "b"), (1, 1, "a", "c"), (None, 1, "u", "b"),
            (2, 5, "", ""), (2, 7, "a", "c"), (2, 7, "a", "c")]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS)
    assert found_tree(turns) == plain_tree({1: [("", ""), ("a", "c"), ("u", "b"), ("u", "last")],
                                            2: [("", ""), ("a", "c"), ("a", "c")]})


def test_no_conversations(spark):
    assert found_tree(spark.createDataFrame([], TURNS)) == {}


def test_conversations_without_turns_are_at_the_root(spark):
    none, ids = spark.createDataFrame([], TURNS), spark.createDataFrame([(4,), (11,)], "conv_id bigint")
    assert found_tree(none, ids) == plain_tree({4: [], 11: []})


def test_queue_returns_spilled_messages_in_order(tmp_path):
    rng = random.Random(2)
    queue, waiting = MessageQueue(str(tmp_path / "runs"), most=10), defaultdict(list)
    for now in range(200):
        assert sorted(queue.pop((now,))) == sorted(waiting.pop(now, []))
        for _ in range(rng.randint(0, 6)):
            message = (now + rng.randint(1, 40), rng.randint(0, 2))
            queue.push(message)
            waiting[message[0]].append(message)
    assert any((tmp_path / "runs").iterdir())
