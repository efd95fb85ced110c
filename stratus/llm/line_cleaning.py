"""Line-first cleaning: drop bad lines, then reject documents that lost too much.

Every line is judged on its own by three rules:

- punctuation: a line of running text ends with a sentence mark; one without any mark is
  kept only if it is short enough for a heading or long enough to be a wrapped paragraph;
- navigation: menu words make up the line, or it consists of items between separators;
- boilerplate: it carries a stock phrase (cookie notices, rights, terms, scripts).

Lines that fail are removed.  A document is rejected if the removed lines held more than
``most_lost`` of its words, or if it fails the whole-text base rules (too few words, or
mostly repeated phrases).  Everything is DataFrame expressions.

Defined results: a null or empty text has no words, fails the base rules and keeps no
text; rows are judged one by one, so repeated rows get equal results; extra columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_END = r"\r\n|[\r\n]"
SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"
SYMBOLS = "#*$%&|<>"
SENTENCE_END = r"""[.!?:;…。！？]["'”’»)\]]*\s*$"""
SEPARATORS = r"[|»›•·→]|\s/\s|\s>\s"
NAVIGATION = (
    r"(?i)^\W*((home|menu|login|log in|sign in|sign up|register|search|next|previous|back|top"
    r"|contact|about|about us|help|share|print|subscribe|read more|click here|sitemap)\b\W*)+$"
)
BOILERPLATE = (
    r"(?i)all rights reserved|terms of (use|service)|privacy policy|cookie policy|uses? cookies"
    r"|enable javascript|javascript is (disabled|required)|lorem ipsum"
)


def word_list(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))


def sorted_windows(words: Column) -> Column:
    """The three-word windows of ``words`` with their positions, equal ones side by side.

    Windows compare by a 64-bit hash, so that the cost stays near-linear in the text.
    """
    last = F.size(words) - 2
    return F.when(last > 1, F.array_sort(F.transform(
        F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
        lambda i: F.struct(
            F.xxhash64(*(F.element_at(words, (i + k).cast("int")) for k in range(3))).alias("window"),
            i.alias("at"),
        ),
    )))


def failed_line(line: Column) -> Column:
    """Whether ``line`` breaks a line rule; blank lines never do."""
    words = F.regexp_count(line, F.lit(WORD))
    items = F.size(F.split(line, SEPARATORS))
    unfinished = ~line.rlike(SENTENCE_END) & words.between(4, 12)
    menu = line.rlike(NAVIGATION) | ((items >= 4) & (words < 6 * items))
    return (words > 0) & (unfinished | menu | line.rlike(BOILERPLATE))


def clean_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 50, most_lost: float = 0.5
) -> DataFrame:
    """Per document its base counts, the text left by the line rules and the verdict."""
    body = F.coalesce(F.col("_text"), F.lit(""))
    words = F.col("_words")
    solid = F.translate(body, " \t\n\x0b\f\r", "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    at = F.col("_windows")
    starts = F.transform(
        F.filter(at, lambda w, i: (w["window"] == F.get(at, i - 1)["window"])
                 | (w["window"] == F.get(at, i + 1)["window"])),
        lambda w: w["at"],
    )
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda s: F.array(s, s + 1, s + 2))))
    counted = (
        docs.select(F.col(key).alias("doc_id"), F.col(text).alias("_text"))
        .withColumn("_words", word_list(body))
        .withColumn("_windows", sorted_windows(words))
        .select(
            "doc_id",
            F.size(words).cast("long").alias("n_words"),
            F.char_length(solid).cast("long").alias("word_chars"),
            (F.char_length(body) - F.char_length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            lines.alias("_lines"),
            F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_repeat_words"),
            F.array_join(F.filter(F.split(body, LINE_END), lambda line: ~failed_line(line)), "\n").alias("clean_text"),
        )
    )
    n_words, left = F.col("n_words"), F.regexp_count("clean_text", F.lit(WORD))
    judged = counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        ((n_words < least_words) | (100 * F.col("n_repeat_words") > 50 * n_words)).alias("base_failed"),
        left.alias("_left"),
        "clean_text",
    )
    kept = ~F.col("base_failed") & (F.col("_left") >= (1 - most_lost) * n_words)
    return judged.withColumn("kept", kept).drop("_left")
