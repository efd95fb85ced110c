from pyspark.sql import functions as F

from stratus.llm import language_id

from .helpers import text_table


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null")
    apart = F.col("doc_id") % 3 == 0
    profiles = language_id.learn_profiles(docs.where(~apart))
    rows = language_id.identify_languages(docs.where(apart), profiles).collect()
    known = [r for r in rows if r.lang_pred != "und"]
    assert len(known) > 0.97 * len(rows)
    assert sum(r.lang == r.lang_pred for r in known) > 0.97 * len(known)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    docs = text_table(spark).withColumn("score", F.lit("old"))
    profiles = language_id.learn_profiles(docs)
    rows = language_id.identify_languages(docs, profiles).collect()
    assert {r.lang_pred for r in rows} == {"en", "und"}
    for r in rows:
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))
    nothing = language_id.learn_profiles(docs.limit(0))
    assert nothing == {}
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}
    assert language_id.identify_languages(docs.limit(0), profiles).count() == 0
