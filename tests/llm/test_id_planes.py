import os
import uuid
import zlib

import numpy as np
from tokenizers import Tokenizer

from stratus.llm import id_planes
from stratus.session import new_run_dir

from .helpers import ODD_TEXTS, text_table


def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def stored(spark, docs):
    path = new_run_dir(spark, f"ids-{uuid.uuid4().hex}")
    id_planes.write_ids(docs, path, definition(), 1)
    return id_planes.read_ids(spark, path).orderBy("start").collect()


def test_files_return_the_ids_of_the_library(spark, odd):
    tokenizer = Tokenizer.from_str(definition())
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").limit(300).collect()]
    start = 0
    rows = stored(spark, text_table(spark, texts).repartition(5))
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for row, text in zip(rows, texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, text
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)


def test_documents_longer_than_a_block_come_back_whole(spark):
    text = "river " * (2 * id_planes.BLOCK_IDS + 5)
    rows = stored(spark, text_table(spark, ["a", text, "b"]))
    assert [r.n_tokens for r in rows] == [2, 2 * id_planes.BLOCK_IDS + 6, 2]
    assert len(set(np.frombuffer(rows[1].ids, "<u4")[:-1].tolist())) == 1
    assert zlib.crc32(rows[0].ids) != zlib.crc32(rows[2].ids)


def test_planes_round_trip_and_empty_table(spark):
    ids = np.random.default_rng(0).integers(0, 2**32, 1000, np.uint32)
    assert (id_planes.from_planes(id_planes.to_planes(ids)) == ids).all()
    assert stored(spark, text_table(spark, [])) == []
