from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from stratus.llm.prefix_trie import member_digests, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def brute_force(turns, ids):
    order = lambda r: (r[1] is not None, r[1] or 0, hashlib.sha256(f"{len((r[2] or '').encode())}:{r[2] or ''}{r[3] or ''}".encode()).hexdigest())
    sequences = {c: tuple((r[2] or "", r[3] or "") for r in sorted((r for r in turns if r[0] == c), key=order)) for c in sorted(ids)}
    members = defaultdict(list)
    for c, sequence in sequences.items():
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(c)
    nodes = []
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        childless = [p for p in below if not any(q[:-1] == p for q in below if q)]
        words = lambda p: len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        ends = ",".join(str(c) for c in convs if sequences[c] == prefix)
        nodes.append((
            convs[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(convs),
            sum(len(p) == len(prefix) + 1 for p in below), len(childless),
            sum((len(members[p]) - 1) * words(p) for p in below), hashlib.sha256(ends.encode()).hexdigest() if ends else None,
        ))
    return sorted(nodes)


def run(spark, turns, ids):
    table = spark.createDataFrame([(*t, "x") for t in turns], TURNS).repartition(3)
    nodes, ends = prefix_trie(table, spark.createDataFrame([(c,) for c in ids], "conv_id long"))
    found = nodes.join(member_digests(ends), "node", "left").drop("node")
    return sorted(tuple(r) for r in found.collect())


def test_equals_brute_force(spark):
    # Invented chat turns: random walks over few texts, so that long and short prefixes are shared.
    rng = random.Random(5)
    turns, ids = [], list(range(60)) + [500_000, 70_000]
    for c in ids[:-4]:
        known = [t for t in turns if t[0] == c - 7][: rng.randrange(14)]
        texts = [t[2:] for t in known] + [("user", rng.choice(["hi there", "a b c", "", "yes"])) for _ in range(rng.randrange(6))]
        turns += [(c, i, role, text) for i, (role, text) in enumerate(texts)]
    turns += [(58, None, None, None), (58, 1, "user", "hi"), (59, None, "", ""), (59, 1, "user", "hi"), (59, 1, "user", "hi")]
    assert run(spark, [*turns, (None, 1, "user", "lost")], [*ids, None, 3]) == brute_force(turns, ids)


def test_many_equal_conversations(spark):
    turns = [(c, t, "user", f"turn {t}") for c in range(200) for t in range(9)]
    assert run(spark, turns, range(200)) == brute_force(turns, range(200))


def test_no_conversations_and_no_turns(spark):
    assert run(spark, [], []) == []
    assert run(spark, [], [4, 2]) == brute_force([], [4, 2])
