"""The trie of conversation beginnings against one built from whole sequences. All turns are made up."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from dimflow.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a string"


def nodes_of(sequences):
    """Every node from the members of every beginning."""
    members = defaultdict(list)
    for conv, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for path, convs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += children[path] == 0
            saved[path[:d]] += (len(convs) - 1) * (len(path[-1][1]) if path else 0)
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p], hashlib.sha256(
        ",".join(str(c) for c in sorted(m) if len(sequences[c]) == len(p)).encode()).hexdigest()) for p, m in members.items())


def found(nodes):
    return sorted(tuple(-1 if v is None else v for v in row) for row in nodes.collect())


@pytest.fixture(scope="module")
def conversations():
    rng = np.random.default_rng(5)
    talks = {c: [("user" if t % 2 == 0 else None, f"say {rng.integers(0, 3)}" if t < 4 else f"é{c}") for t in range(rng.integers(1, 9))]
             for c in [*range(90, 130), *range(200, 230), 777]}
    talks |= {c: [("user", "same"), ("bot", "")] for c in range(1000, 1060)}
    talks[300] = [("user", str(i)) for i in range(14)]
    return talks


@pytest.mark.parametrize("shard, band", [(50_000, 4096), (40, 4096), (10, 5)])
def test_nodes_equal_those_of_whole_sequences(spark, monkeypatch, conversations, shard, band):
    monkeypatch.setattr(trie, "SHARD_ROWS", shard)
    monkeypatch.setattr(trie, "BAND", band)
    rows = [(c, i if i else None, role, text or None, "x", "x") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    coded = trie.coded_turns(spark.createDataFrame(rows, SCHEMA))
    plain = {c: [(role or "", text) for role, text in turns] for c, turns in conversations.items()}
    if band == 4096:
        assert found(trie.prefix_trie(trie.with_starts(coded))) == nodes_of(plain)
    lent = {}
    for c, turns in plain.items():
        h = zlib.crc32(str(c).encode()) % 6
        lent[c] = plain.get(c - c % 100, [])[:h] + turns[h:]
    assert found(trie.prefix_trie(trie.lend_openings(coded))) == nodes_of(lent)


def test_no_conversation_gives_no_nodes(spark):
    coded = trie.coded_turns(spark.createDataFrame([(None, 1, "user", "x", "x", "x")], SCHEMA))
    assert trie.prefix_trie(trie.with_starts(coded)).count() == 0


def test_slots_have_no_gaps_and_strangers_no_slot():
    rng = np.random.default_rng(1)
    x, y = rng.integers(-2 ** 63, 2 ** 63 - 1, (2, 5000))
    x[:100] = x[0]
    table = trie.SlotTable(x, y)
    assert sorted(table.find(x, y)) == list(range(5000)) and (table.find(y, x) == -1).all()
