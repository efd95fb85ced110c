from __future__ import annotations

import random

from stratus.llm.components import components


def test_components_equal_brute_force(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(100, 160)] + [(300 - i, 299 - i) for i in range(20)] + [(5, 5), (7, 8), (8, 7), (7, 8)]
    links += [(1000 + rng.randrange(60), 1000 + rng.randrange(60)) for _ in range(45)]  # sparse
    links += [(2000 + rng.randrange(30), 2000 + rng.randrange(30)) for _ in range(400)]  # dense
    group = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in group:
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    got = components(spark.createDataFrame(links, "a long, b long").repartition(4)).collect()
    assert len(got) == len(group) and {r.node: r.component for r in got} == group
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
