import re
from collections import Counter

from stratus.llm import line_cleaning

from .helpers import text_table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def base(text):
    """The counts, worked out the long way."""
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    n = len(words)
    return (
        n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered),
        n < 50 or 100 * len(covered) > 50 * n,
    )


def test_counts_equal_a_plain_count(spark, odd):
    texts = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    for docs in (text_table(spark), text_table(spark, texts)):
        rows = line_cleaning.clean_documents(docs).collect()
        source = {r.doc_id: r.text for r in docs.collect()}
        assert len(rows) == len(source)
        for r in rows:
            got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
            assert got == base(source[r.doc_id]), source[r.doc_id]


def test_lines_are_removed_before_documents_are_judged(spark):
    # Invented page text.
    prose = "\n".join(f"Sentence {i} tells of river {i * 7} and its {i * 3} old bridges near town {i}." for i in range(12))
    page = "Home | About | Help | Contact\n" + prose + "\nAll rights reserved."
    menu = "\n".join(f"Item {i} | Offer {i} | Price {i} | Store {i}" for i in range(12))
    clean, bad = line_cleaning.clean_documents(text_table(spark, [page, menu])).orderBy("doc_id").collect()
    assert clean.kept and clean.clean_text == prose
    assert not bad.base_failed and not bad.kept and bad.clean_text == ""


def test_empty_table(spark):
    assert line_cleaning.clean_documents(text_table(spark, [])).count() == 0


def test_line_ends_do_not_matter(spark):
    lines = [" ".join(f"word{i}-{k}" for k in range(13)) + "." for i in range(6)] + ["Home | About | Help | Login"]
    rows = line_cleaning.clean_documents(text_table(spark, [end.join(lines) for end in ("\n", "\r\n", "\r")])).collect()
    assert [(r.kept, r.clean_text) for r in rows] == [(True, "\n".join(lines[:-1]))] * 3
