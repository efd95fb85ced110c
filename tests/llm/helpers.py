"""Small tables that the tests build, with odd rows: null, empty, repeated, very long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Invented texts: empty ones, blanks, controls, several scripts, combining marks, long runs.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "The cat's mat; we'll see  it\tnow.\r\n", "x" * 5000, "ab " * 3000,
    "Größe über élan ñandú   x", "日本語のテキスト、テスト。", "café ≠ ́x", "🙂🙃 12½ ²³ \x1c\x85 \x00",
    "<|endoftext|> <s> </s> <unk> ▁▁x ▁", "a.b,c!? (d) [e] 'sup' 't 'T it'S", "A" * 50 + "\n" + "A" * 50,
]


def text_table(spark: SparkSession, texts: list[str | None] | None = None) -> DataFrame:
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate(ODD_TEXTS if texts is None else texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
