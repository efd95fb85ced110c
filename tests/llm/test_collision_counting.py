import numpy as np
from pyspark.sql import functions as F

from stratus.llm import collision_counting


def table(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")


def test_recall_against_all_inner_products(spark):
    vectors = np.random.default_rng(1).standard_normal((4000, 32)) * np.linspace(0.5, 1.5, 4000)[:, None]
    rows = collision_counting.nearest_neighbours(table(spark, vectors.tolist()), F.col("vec_id") % 40 == 0).collect()
    found = {}
    for r in rows:
        found.setdefault(r.query_id, {})[r["rank"]] = r
    assert set(found) == set(range(0, 4000, 40))
    hits = 0
    for query, ranks in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = set(np.argsort(-scores)[:20].tolist())
        assert sorted(ranks) == list(range(1, 21))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in ranks.values())
        assert [ranks[k].score for k in range(1, 21)] == sorted((r.score for r in ranks.values()), reverse=True)
        hits += len(best & {r.vec_id for r in ranks.values()})
    assert hits >= 0.9 * 20 * len(found)


def test_odd_vectors_take_no_part_and_ties_go_to_the_smaller_id(spark):
    odd = [None, [0.0, 0.0], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0]]
    rows = collision_counting.nearest_neighbours(table(spark, [[1.0, 2.0]] * 4 + odd), F.lit(True), k=2).collect()
    found = {(r.query_id, r["rank"]): r.vec_id for r in rows}
    assert found == {(0, 1): 1, (0, 2): 2, (1, 1): 0, (1, 2): 2, (2, 1): 0, (2, 2): 1, (3, 1): 0, (3, 2): 1}
    assert collision_counting.nearest_neighbours(table(spark, odd), F.lit(True)).count() == 0
    assert collision_counting.nearest_neighbours(table(spark, [[1.0]]), F.lit(True)).count() == 0


def test_several_blocks_with_repeated_ids_and_shorter_vectors(spark, monkeypatch):
    monkeypatch.setattr(collision_counting, "VECTORS_A_BLOCK", 40)
    monkeypatch.setattr(collision_counting, "QUERIES_A_BLOCK", 15)
    vectors = np.random.default_rng(5).integers(-9, 10, (200, 6)).astype(float)
    vectors[::7, 4:] = 0.0
    rows = [(i, v[:4] if i % 7 == 0 else v) for i, v in enumerate(vectors.tolist())]
    data = spark.createDataFrame(rows + rows[:50], "vec_id long, embedding array<double>")
    found = {}
    for r in collision_counting.nearest_neighbours(data, F.col("vec_id") % 3 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    # Blocks this small are verified whole, so the result is exact.
    for query in range(0, 200, 3):
        scores = vectors @ vectors[query]
        best = sorted((i for i in range(200) if i != query), key=lambda i: (-scores[i], i))[:5]
        assert found.pop(query, []) == [(n, i, scores[i]) for n, i in enumerate(best, 1) if np.any(vectors[query])]
    assert not found
