import math

import pytest
from pyspark.sql import functions as F

from stratus.llm import mixing

from .helpers import text_table

SIZES = {"big": 6000, "mid": 1500, "small": 500}


def sources(spark):
    docs = None
    for name, n in SIZES.items():
        part = spark.range(n).select(
            F.concat(F.lit(name), "id").alias("doc_id"), F.repeat(F.lit("w "), F.lit(10)).alias("text"), F.lit(name).alias("source")
        )
        docs = part if docs is None else docs.union(part)
    return docs


def test_repetition_limit_holds_and_no_document_is_lost(spark):
    out = mixing.mix(sources(spark), most_repeats=2.0).cache()
    taken = {r.source: (r.n, r.d, r.w) for r in out.groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("d"), F.first("weight").alias("w")).collect()}
    assert {k: v[1] for k, v in taken.items()} == SIZES
    assert taken["big"][0] == SIZES["big"]
    assert taken["small"][0] == pytest.approx(2 * SIZES["small"], rel=0.02)
    total = sum(v[0] for v in taken.values())
    for n, _, weight in taken.values():
        assert n / total == pytest.approx(weight, abs=0.01)
    early = out.where("mix_position < 0.25").groupBy("source").count().collect()
    part = sum(r["count"] for r in early)
    assert all(r["count"] / part == pytest.approx(taken[r.source][2], abs=0.03) for r in early)


def test_entropy_target(spark):
    tokens = spark.createDataFrame(list(SIZES.items()), "source_key string, tokens long")
    rows = mixing.mixture_weights(tokens, entropy=0.9).collect()
    assert sum(r.weight for r in rows) == pytest.approx(1)
    assert -sum(r.weight * math.log(r.weight) for r in rows) == pytest.approx(0.9 * math.log(3), abs=1e-6)
    assert len({round(math.log(r.weight / rows[0].weight) - r.exponent * math.log(SIZES[r.source_key] / SIZES[rows[0].source_key]), 9) for r in rows}) == 1


def test_odd_rows(spark):
    docs = text_table(spark).withColumn("source", F.when(F.col("doc_id") % 2 == 0, "a")).withColumn("weight", F.lit("x"))
    out = mixing.mix(docs, most_repeats=1.5)
    assert {r.doc_id for r in out.collect()} == {r.doc_id for r in docs.collect()}
    assert mixing.mix(docs.limit(0), most_repeats=1.5).count() == 0
    blank = mixing.mix(text_table(spark, [None, ""]), entropy=1.0).collect()
    assert sorted(r.doc_id for r in blank) == [0, 1]
    with pytest.raises(ValueError):
        mixing.mix(docs)


def test_tokens_in_every_script(spark):
    texts = ["\n\r\n", "   ", None, "four words stand here", "日本語のテキスト" * 50]
    counts = [r.n for r in text_table(spark, texts).orderBy("doc_id").select(mixing.token_count(F.col("text")).alias("n")).collect()]
    assert counts == [0, 0, 0, 6, 300]
