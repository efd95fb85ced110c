import os

import pytest
import tiktoken
from pyspark.sql import functions as F

from stratus.llm import byte_bpe

from .helpers import ODD_TEXTS, text_table


@pytest.fixture(scope="module")
def pieces(spark):
    return byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def expected(pieces):
    ranks = {p: i for i, p in enumerate(pieces)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, pieces):
    library = expected(pieces)
    rows = byte_bpe.encode_documents(text_table(spark), pieces).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_every_letter_splits_as_in_the_library(spark, pieces):
    library = expected(pieces)
    points = [c for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{chr(c)}1 {chr(c)} " for c in points[i : i + 64]) for i in range(0, len(points), 64)]
    texts += [t[:-1] for t in texts[:4]]  # Latin-1 only, with odd endings
    for row in byte_bpe.encode_documents(text_table(spark, texts), pieces).collect():
        assert row.ids == library.encode_ordinary(row.text), hex(ord(row.text[1]))


def test_stored_ids_decode(spark, pieces):
    model = byte_bpe.model_from_ranks(pieces)
    stored = byte_bpe.encode_documents(text_table(spark), pieces).withColumn("decoded", byte_bpe.decoded(F.col("ids"), model))
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in stored.collect())


def test_empty_table_and_name_clash(spark, pieces):
    docs = text_table(spark, []).withColumnRenamed("lang", "ids")
    out = byte_bpe.encode_documents(docs, pieces)
    assert out.count() == 0
    assert out.columns.count("ids") == 1
