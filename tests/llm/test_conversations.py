"""Repair of conversations and their prefix trie against exhaustive versions, on small built tables.

All turns are made up for the tests.
"""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from reviewhouse.llm import prefix_trie
from reviewhouse.llm.conversation_repair import repaired, summaries

SCHEMA = "conv_id long, turn long, role string, text string, cost int, edit string, turns int, node string"


def conversations(spark, rows):
    """Turns with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(*row, 1, "x", 2, "y") for row in rows], SCHEMA).repartition(3)


def in_turn_order(rows):
    return sorted(((turn, role or "", text or "") for _, turn, role, text in rows), key=lambda row: (row[0] is not None, row))


def cheapest(turns):
    """The least (cost, audit, result) over all ways to edit each turn, with up to two insertions at any place."""
    seen, choices = set(), []
    inserts = [[("", 0, [])], [("I", 2, [(role, "")]) for role in ("user", "assistant")],
               [("II", 4, [(a, ""), (b, "")]) for a in ("user", "assistant") for b in ("user", "assistant")]]
    gap = [way for ways in inserts for way in ways]
    for _, role, text in turns:
        ways = [("D", 3, [])]
        if text.strip() and (role, text) not in seen:
            cut = text.strip()[-1] not in ".!?"
            ways += [("K", cut, [(role, text)]), ("R", 2 + cut, [("user", text)]), ("R", 2 + cut, [("assistant", text)])]
        seen.add((role, text))
        choices += [gap, ways]
    found = []
    for ways in itertools.product(*choices, gap):
        result = [turn for _, _, turns in ways for turn in turns]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in result)):
            found.append((sum(cost for _, cost, _ in ways), "".join(edit for edit, _, _ in ways), result))
    return min(found)


def test_repairs_are_the_cheapest(spark):
    chance, rows = random.Random(1), []
    for conv_id in range(80):
        for turn in range(chance.randrange(1, 4)):
            rows.append((conv_id, chance.choice([turn, turn, None]), chance.choice(["system", "user", "assistant", "user", "assistant", None, "tool"]),
                         chance.choice(["One.", "Two!", "cut off", "One.", " \n", None])))
    got = {row.conv_id: row for row in summaries(repaired(conversations(spark, rows))).collect()}
    for conv_id in range(80):
        turns = in_turn_order([row for row in rows if row[0] == conv_id])
        cost, audit, result = cheapest(turns)
        row = got[conv_id]
        assert (row.cost, row.audit) == (cost, audit), turns
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in result).encode()).hexdigest()


def test_faults_gaps_and_new_turns(spark):
    rows = [(1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "user", "Go on"), (1, 6, "user", ""), (2, None, "assistant", "Yes."),
            (None, 1, "user", "Who?"), (None, 2, "assistant", "x" * 300_000 + ".")]
    got = {row.conv_id: tuple(row)[1:8] for row in summaries(repaired(conversations(spark, rows))).collect()}
    assert got == {1: (2, 1, 1, 1, 3, 9, "KDRD"), 2: (0, 0, 0, 0, 0, 2, "IK"), None: (0, 0, 0, 0, 0, 0, "KK")}
    turns = repaired(conversations(spark, rows)).where("conv_id = 2").select("turn", "role", "text", "edit").collect()
    assert [tuple(turn) for turn in turns] == [(None, "user", "", "I"), (None, "assistant", "Yes.", "K")]


def expected_nodes(held):
    members = {}
    for conv_id, turns in held:
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv_id, depth == len(turns)))
    below = lambda node: [other for other in members if other[:len(node)] == node]
    return sorted((min(ids)[0], len(node), min(members[node[:-1]])[0] if node else -1, len(ids),
                   sum(len(other) == len(node) + 1 for other in below(node)),
                   sum(not any(len(child) > len(leaf) for child in below(leaf)) for leaf in below(node)),
                   sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below(node) if other),
                   hashlib.sha256(",".join(str(i) for i, ends in sorted(ids) if ends).encode()).hexdigest())
                  for node, ids in members.items())


def found_nodes(held):
    return sorted(tuple(-1 if value is None else value for value in row) for row in prefix_trie.prefix_nodes(held).collect())


@pytest.mark.parametrize("shard_turns, band", [(1 << 19, 16), (12, 2)])
def test_prefix_nodes(spark, monkeypatch, shard_turns, band):
    """Also with shards so small that most nodes reach beyond one, and with matrices narrower than most conversations."""
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_trie, "BAND", band)
    chance, rows = random.Random(2), []
    for conv_id in range(120):
        rows += [(conv_id, turn, "user" if turn % 2 else None, chance.choice(["é", "bb", None])) for turn in range(chance.randrange(1, 7))]
    # One conversation many times, and one that is long.
    rows += [(conv_id, turn, "user", "again") for conv_id in range(200, 260) for turn in range(3)]
    rows += [(300, turn, "user", "again") for turn in range(40)]
    held = [(conv_id, tuple(turn[1:] for turn in in_turn_order(group))) for conv_id, group in itertools.groupby(rows, lambda row: row[0])]
    found = prefix_trie.sequences(conversations(spark, rows))
    without = spark.createDataFrame([(900,), (901,)], "conv_id long").select("conv_id", F.array().cast(prefix_trie.SEQUENCE).alias("turns"))
    assert found_nodes(found.unionByName(without)) == expected_nodes([*held, (900, ()), (901, ())])
    assert found_nodes(without) == expected_nodes([(900, ()), (901, ())])


def test_no_conversations(spark):
    none = conversations(spark, [(1, 1, "user", "a")]).where("conv_id > 1")
    assert summaries(repaired(none)).count() == 0
    assert prefix_trie.prefix_nodes(prefix_trie.sequences(none)).count() == 0
