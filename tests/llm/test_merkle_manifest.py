from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stratus.llm.merkle_manifest import folded, leaf_digest, witnesses


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def floors(nodes, fan):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i : i + fan]) for i in range(0, len(found[-1]), fan)])
    return found


def path(tree, place, fan):
    steps = []
    for nodes in tree[:-1]:
        start = place - place % fan
        steps.append(("".join(nodes[start:place]), "".join(nodes[place + 1 : start + fan])))
        place //= fan
    return steps


def brute_force(rows, fan):
    groups = defaultdict(list)
    for name, place, leaf in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups[name].append((place, leaf))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: floors([leaf for _, leaf in groups[n]], fan) for n in names}
    top = floors([trees[n][-1][0] for n in names], fan)
    return sorted((
        (name, place, leaf, path(trees[name], i, fan) + path(top, t, fan), trees[name][-1][0], top[-1][0])
        for t, name in enumerate(names) for i, (place, leaf) in enumerate(groups[name])
    ), key=repr)


# Blocks of few leaves, so that their roots are appended several times over.
@pytest.mark.parametrize("fan, levels", [(2, 1), (3, 2), (8, 5)])
def test_witnesses_equal_brute_force(spark, fan, levels):
    sizes = {None: 1, "": 2, "en": 131, "de": 27, "é": 9, "z": 8, "Z": 1}
    rows = [(name, i * 3, digest(str(name), str(i))) for name, size in sizes.items() for i in range(size)]
    rows += [("en", 6, digest("a repeated id")), ("en", None, digest("no id")), ("de", 3, digest("de", "1"))]
    table = spark.createDataFrame(rows, "tree string, position long, digest string").repartition(4)
    proofs = witnesses(table, "tree", "position", "digest", fan, levels)
    got = [(r[0], r[1], r[2], [tuple(s) for s in r.witness], r.subroot, r.root) for r in proofs.collect()]
    assert sorted(got, key=repr) == brute_force(rows, fan)
    assert proofs.where(folded(F.col("digest"), F.col("witness")) != F.col("root")).isEmpty()
    assert proofs.where(folded(F.sha2("digest", 256), F.col("witness")) == F.col("root")).isEmpty()


def test_single_row_and_empty_table(spark):
    one = spark.createDataFrame([("en", 5, "x")], "lang string, doc_id long, text string")
    leaves = one.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("text"), F.lit(None)))
    row = witnesses(leaves, "lang", "doc_id", "leaf").first()
    assert (row.witness, row.root, row.text) == ([], digest("1:5", "1:x", "-"), "x")
    assert witnesses(leaves.limit(0), "lang", "doc_id", "leaf").collect() == []
