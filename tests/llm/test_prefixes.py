"""The prefix tree of conversations against a plain count of all beginnings."""

from __future__ import annotations

import hashlib
import random

import pytest

from shelfcast.llm import prefixes

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth int, node string"


def made_up_conversations() -> dict[int, list[tuple[str, str]]]:
    """Turns invented here: many shared beginnings, copies, empty conversations and a long one."""
    pick = random.Random(2)
    found: dict[int, list] = {}
    for i in range(300):
        found[i * 7 % 1009] = [(pick.choice(["user", "assistant"]), pick.choice(["", "a", "bé", "ab"])) for _ in range(pick.randrange(5))]
    long = [("user", str(i % 3)) for i in range(200)]
    found |= {2000: long, 2001: long[:150], 2002: long[:150] + [("user", "x")], 2003: long, -4: long[:1], 2005: [("usera", "b"), ("user", "ab")]}
    found |= {i: [("user", "common"), ("assistant", "reply")] for i in range(3000, 3100)}
    return found


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for i in sorted(conversations):
        for depth in range(len(conversations[i]) + 1):
            members.setdefault(tuple(conversations[i][:depth]), []).append(i)
    children = {n: sum(m[:-1] == n for m in members if m) for n in members}
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    ends = {n: ",".join(str(i) for i in ids if len(conversations[i]) == len(n)) for n, ids in members.items()}
    return {
        (ids[0], len(n), members[n[:-1]][0] if n else None, len(ids), children[n], leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest())
        for n, ids in members.items()}


@pytest.mark.parametrize("part", [50_000, 40, 3])
def test_prefix_tree(spark, monkeypatch, part):
    monkeypatch.setattr(prefixes, "PART_SEQUENCES", part)
    conversations = made_up_conversations()
    rows = [(i, turns, 0, "clash") for i, turns in conversations.items()] + [(None, [("user", "a")], 0, "")]
    found = [tuple(r) for r in prefixes.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_tree(conversations)


def test_single_and_missing_conversations(spark):
    only = spark.createDataFrame([(5, None, 0, ""), (6, [], 0, "")], SCHEMA)
    digest = hashlib.sha256(b"5,6").hexdigest()
    assert [tuple(r) for r in prefixes.prefix_tree(only).collect()] == [(5, 0, None, 2, 0, 1, 0, digest)]
    assert prefixes.prefix_tree(only.where("false")).collect() == []


def test_gathered_turns(spark):
    rows = spark.createDataFrame(
        [(1, 2, "user", "last"), (1, None, None, None), (1, 1, "user", None), (1, 1, "user", None), (None, 1, "user", "x"), (2, 1, "user", "y")],
        "conv_id long, turn long, role string, text string")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in prefixes.gathered_turns(rows).collect()}
    assert found == {1: [("", ""), ("user", ""), ("user", ""), ("user", "last")], 2: [("user", "y")]}
