from collections import Counter

from pyspark.sql import functions as F

from stratus.llm import sharding


def keyed(spark, n):
    return spark.range(n).select(F.col("id").alias("doc_id"), F.concat(F.lit("é"), "id").alias("text"), F.lit(7).alias("shard"))


def test_slots_are_gapless_and_a_new_shard_only_takes_rows(spark):
    rows = sharding.shard_documents(keyed(spark, 20000), sharding.layout(40)).collect()
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(40))
    assert max(sizes.values()) < 1.3 * min(sizes.values())
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert all(r.grown_shard in (r.shard, 40) for r in rows)
    assert 350 < sum(r.grown_shard == 40 for r in rows) < 650


def test_a_changed_weight_moves_rows_only_with_its_subtree(spark):
    def tree(weight):
        racks = sharding.Node("b", (sharding.Node("b0", shard=1), sharding.Node("b1", shard=2, own_weight=weight)))
        return sharding.Node("root", (sharding.Node("a", (sharding.Node("a0", shard=0), sharding.Node("a1", shard=3))), racks))

    rows = keyed(spark, 5000).select(
        sharding.shard_of(F.col("doc_id"), tree(1.0)).alias("old"), sharding.shard_of(F.col("doc_id"), tree(3.0)).alias("new")
    ).collect()
    moved = Counter((r.old, r.new) for r in rows if r.old != r.new)
    assert moved and all(new in (1, 2) for _, new in moved)


def test_null_keys_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, None), (None, "a"), (5, "b"), (5, "b")], "doc_id long, text string")
    rows = sharding.shard_documents(docs, sharding.layout(3, regions=1)).collect()
    assert len(rows) == 4
    assert len({r.shard for r in rows if r.doc_id is None}) == 1
    assert sorted(r["size"] for r in rows) == [16, 17, 17, 17]
    assert len({(r.shard, r.slot) for r in rows}) == 4
    assert sharding.shard_documents(docs.limit(0), sharding.layout(3)).count() == 0
