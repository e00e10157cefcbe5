"""Prefix tree and structure repair of conversations against brute force.

All chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

from ledgerloom.llm.conversation_repair import repair_conversations
from ledgerloom.llm.conversation_trie import conversation_trie
from ledgerloom.llm.digests import joined_sha256

SCHEMA = "conv_id long, turn long, role string, text string"
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_trie(conversations):
    """Every node, walking every subtree."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                  sum(len(n) == len(node) + 1 for n in below),
                  sum(not any(m[:-1] == n for m in members if m) for n in below),
                  sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                  sha(",".join(str(c) for c in sorted(own) if conversations[c] == node))))
    return rows


def test_trie_equals_a_walk_over_all_beginnings(spark):
    rng = random.Random(5)
    conversations = {}
    for conv in rng.sample(range(-50, 20_000), 150):
        conversations[conv] = tuple((rng.choice("ua"), rng.choice(["é", "hello", ""])) for _ in range(rng.randrange(5)))
    conversations[7] = tuple(("u", "one" + str(i)) for i in range(60))  # a long one
    conversations[8] = conversations[7][:50]
    rows = [(c, i, r, t, 0) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA + ", depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie(table, ids)
    assert found.columns == NODE
    assert sorted(map(tuple, found.collect()), key=str) == sorted(brute_trie(conversations), key=str)


def test_trie_of_odd_rows(spark):
    rows = [(1, None, None, "x"), (1, 0, "", None), (2, None, "", "x"), (2, 5, None, ""), (None, 1, "user", "lost"),
            (3, 1, "user", "z" * 100_000), (3, 1, "user", "z" * 100_000)]
    found = {(r.conv_id, r.depth): r for r in conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(found) == [(1, 0), (1, 1), (1, 2), (3, 1), (3, 2)]
    assert found[1, 2].n_convs == 2 and found[1, 2].ends_sha256 == sha("1,2") and found[1, 0].saved_tokens == 1
    assert found[3, 1].saved_tokens == 0 and found[1, 0].n_leaves == 2
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_joined_digest_spans_batches(spark):
    rows = [(i % 3, i, str(i)) for i in range(500)]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    found = dict(map(tuple, joined_sha256(spark.createDataFrame(rows, "k long, n long, t string"), "k", "n", "t", "; ").collect()))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert found == {k: sha("; ".join(str(i) for i in range(500) if i % 3 == k)) for k in range(3)}


SPACE = " \t\n\v\f\r"


def fault_of(turn, earlier):
    if not turn[1].strip(SPACE):
        return "blank"
    return "duplicate" if turn in earlier else "" if turn[1].rstrip(SPACE)[-1] in ".!?" else "truncated"


def brute_repair(turns):
    """(cost, edits, repaired turns): the least of all edit sequences with up to three inserts."""
    faults = [fault_of(t, turns[:i]) for i, t in enumerate(turns)]
    offers = []
    choices = ["D" if f in ("blank", "duplicate") else "DKua" for f in faults]
    for edits in itertools.product(*choices):
        for n in range(3):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), n):
                for roles in itertools.product("ua", repeat=n):
                    cost, audit, kept, added = 5 * n, "", [], sorted(zip(places, roles), key=lambda x: x[0])
                    for i in range(len(turns) + 1):
                        for place, role in added:
                            if place == i:
                                audit += "I"
                                kept.append(({"u": "user", "a": "assistant"}[role], ""))
                        if i < len(turns):
                            e = edits[i]
                            audit += e if e in "DK" else "R"
                            cost += {"D": 2, "K": 0}.get(e, 1) + 5 * (e != "D" and faults[i] == "truncated")
                            if e != "D":
                                kept.append(({"u": "user", "a": "assistant"}.get(e, turns[i][0]), turns[i][1]))
                    if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in kept)):
                        offers.append((cost, audit, kept))
    return min(offers, key=lambda x: x[:2])


def test_repair_equals_the_cheapest_of_all_edits(spark):
    rng = random.Random(9)
    conversations = {c: [(rng.choice(["system", "user", "user", "assistant", "assistant", ""]),
                          rng.choice(["Yes.", "No! ", "Why?", "Cut off", " \n", f"Turn {c}.", f"Fact {rng.random()}."]))
                         for _ in range(rng.randrange(1, 5))] for c in range(120)}
    rows = [(c, i, r, t) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    reports, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    texts = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: r.turn):
        texts[r.conv_id].append((r.role, r.text))
    reports = {r.conv_id: r for r in reports.collect()}
    assert len(reports) == len(conversations)
    for c, turns in conversations.items():
        cost, audit, kept = brute_repair(turns)
        counts = Counter(fault_of(t, turns[:i]) for i, t in enumerate(turns))
        r = reports[c]
        assert (r.cost, r.audit, texts[c]) == (cost, audit, kept), turns
        assert (r.blank, r.duplicate, r.truncated, r.gaps) == (counts["blank"], counts["duplicate"], counts["truncated"], 0)
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_repair_of_odd_rows(spark):
    rows = [(1, None, None, None, 1), (2, 3, "user", "Hi.", 1), (2, 3, "user", "Hi.", 1), (2, 9, "assistant", "x " * 60_000 + ".", 1),
            (None, 1, "user", "Hi.", 1), (3, None, "user", "Hi.", 1)]
    table = spark.createDataFrame(rows, SCHEMA + ", number int")
    reports, repaired = repair_conversations(table)
    reports = {r.conv_id: r for r in reports.collect()}
    assert set(reports) == {1, 2, 3}
    assert (reports[1].audit, reports[1].cost, reports[1].gaps) == ("D", 2, 0)
    assert (reports[2].audit, reports[2].gaps, reports[2].duplicate) == ("KDK", 5, 1)
    assert (reports[3].audit, reports[3].gaps) == ("D", 0)
    assert repaired.count() == 2
    for part in repair_conversations(table.limit(0)):
        assert part.count() == 0
