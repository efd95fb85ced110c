import os
import random

import sentencepiece

from stratus.llm import token_transducer

from .helpers import ODD_TEXTS, text_table


def test_counts_equal_the_library(spark, odd):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    letters = random.Random(3)
    noise = ["".join(letters.choices(" abcdeinorst▁<0x>é漢\t", k=300)) for _ in range(200)]
    texts = ODD_TEXTS + noise + [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    rows = token_transducer.count_tokens(text_table(spark, texts), model, 100).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text)), text
        assert row.n_bytes == len(text.encode())
        assert row.over_limit == (row.n_tokens > 100)
    assert token_transducer.count_tokens(text_table(spark, []), model, 1).count() == 0
