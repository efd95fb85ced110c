from pyspark.sql import functions as F

from stratus.llm import stages

from .helpers import text_table


def test_each_stage_takes_effect_and_keeps_the_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    known = stages.keep_known_languages(spark, docs, odd)
    single = stages.keep_one_of_each_group(spark, known, odd)
    cut = stages.cut_repeated_passages(spark, single, odd)
    mixed = stages.mix_sources(spark, cut, odd)
    assert known.columns == single.columns == cut.columns == mixed.columns == docs.columns
    sizes = [docs.count(), known.count(), single.count(), cut.count()]
    assert sizes == sorted(sizes, reverse=True) and sizes[1] > sizes[2]
    assert {r.doc_id for r in mixed.select("doc_id").collect()} == {r.doc_id for r in cut.select("doc_id").collect()}
    assert stages.encode(spark, mixed, odd).where("not exact").count() == 0


def test_a_script_without_a_profile_is_no_known_language(spark):
    docs = text_table(spark, ["The cat sat on the mat.", "Η γάτα κάθεται.", "12 + 3"])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") == 0, F.col("lang")))
    assert [r.doc_id for r in stages.keep_known_languages(spark, docs, "").collect()] == [0]


def test_only_whole_passages_are_cut(spark):
    # Made-up texts: a phrase of 79 bytes and a passage of 60 words, each in two documents.
    phrase = "as everybody in the small town by the river had known for a very long time now,"
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [f"First {phrase} it rained.", f"Second, {phrase} it snowed.", f"Third {passage} ends.", f"Fourth: {passage}; over."]
    rows = stages.cut_repeated_passages(spark, text_table(spark, texts), "").collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate([*texts[:3], "Fourth:; over."]))


def test_extra_columns_pass_through_whatever_their_names(spark):
    texts = ["The cat sat on the mat by the door.", "The dog ran to the old mill.", "The cat sat on the mat by the door."]
    clashing = ["_found", "_left", "found", "left", "key", "data", "n_tokens", "weight", "pass", "mix_position", "_source", "_block", "size"]
    docs = text_table(spark, texts).withColumns({name: F.concat(F.lit(name), "doc_id") for name in clashing})
    for stage in (stages.keep_known_languages, stages.keep_one_of_each_group, stages.cut_repeated_passages, stages.mix_sources):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        rows = out.collect()
        assert rows and all(row[name] == f"{name}{row.doc_id}" for row in rows for name in clashing)


def test_empty_table(spark):
    docs = text_table(spark, [])
    for stage in (stages.keep_known_languages, stages.keep_one_of_each_group, stages.cut_repeated_passages, stages.mix_sources, stages.encode):
        assert stage(spark, docs, "").count() == 0
