"""The stages of the corpus pipeline, each around one operator.

A stage takes (spark, docs, sf_dir); ``docs`` has ``doc_id``, ``text``, ``lang``, ``source``
and any other columns, and all stages but the last return the same columns.

Defined results: null and empty texts have no language and go in the first stage; an empty
table stays empty; extra columns pass through.  Rows repeated with one ``doc_id`` share
their fate, except that the near-duplicate stage keeps them all if it keeps the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import byte_bpe, chosen_path, language_id, mixing, repeated_passages
from stratus.llm.batches import limit_batches
from stratus.llm.jobs import tokenizer_file

#: A small source is read at most this often.
MOST_REPEATS = 2.0
#: Bytes from which on a repeated span is a passage, about 40 words; shorter ones are common phrases.
PASSAGE = 250


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` under names that no operator uses, and the new name of each column."""
    names = {name: f"c{i}_" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def _named(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    return docs.select(*(F.col(number).alias(name) for name, number in names.items()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no recognisable language.

    A score of 0 means that a text shares no n-gram with any profile; blanks don't count.
    """
    limit_batches(spark)
    learned = language_id.learn_profiles(docs)
    profiles = {lang: [gram for gram in grams if gram != language_id.BLANK] for lang, grams in learned.items()}
    return docs.where(language_id.language_of(F.col("text"), profiles)["score"] > 0)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest document of each group that shares most five-word shingles."""
    limit_batches(spark)
    dropped = chosen_path.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; a document with nothing left goes.

    Repeated spans below ``PASSAGE`` bytes stay, so that sentences are not torn apart.
    A character that a cut runs through is removed whole, as are replacement characters.
    """
    limit_batches(spark)
    numbered, names = _numbered(docs)
    key, text = names["doc_id"], names["text"]
    body = F.coalesce(text, F.lit("")).cast("binary")
    texts = numbered.select(F.col(key).alias("key"), body.alias("data"))
    spans = repeated_passages.repeated_spans(texts.where("key is not null")).withColumnRenamed("key", key)
    cut = numbered.join(spans, key, "left").withColumn("left", repeated_passages.remaining(body, F.col("found"), PASSAGE))
    whole = F.replace(F.make_valid_utf8(F.col("left.kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    untouched = F.col("left.n_spans") == 0
    cut = cut.withColumn(text, F.when(untouched, F.col(text)).otherwise(whole)).where(untouched | (F.trim(text) != ""))
    return _named(cut, names)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources towards equal weights; every document stays."""
    numbered, names = _numbered(docs)
    mixed = mixing.mix(numbered, most_repeats=MOST_REPEATS, key=names["doc_id"], text=names["text"], source=names["source"])
    return _named(mixed, names)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, checked by decoding them again."""
    limit_batches(spark)
    pieces = byte_bpe.read_ranks(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode_documents(docs.select("doc_id", "source", "text"), pieces)
    return encoded.select("doc_id", "source", "ids", (F.col("decoded") == F.col("text").cast("binary")).alias("exact"))
