"""Language identification by rank-order profiles of character n-grams.

A language's profile is the ranking of its most frequent n-grams of one to three
characters.  A text gets the same ranking, and its distance to a profile is the sum, over
its n-grams, of how far each is out of place there; one missing from the profile counts as
being a full profile away.  The nearest language wins.

Texts are lower-cased and every run of characters that aren't letters counts as one space,
so numbers and markup don't speak for a language.

Defined results: a null text and one without a letter are ``und`` with score 0; equal
distances go to the language first in the alphabet; training rows without a text or a
language teach nothing; without any training row every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LONGEST = 3
#: Two spaces, the only n-gram without a letter; texts of every script that end in a full stop have it.
BLANK = 32 << 21 | 32


def letter_codes() -> np.ndarray:
    """For each code point itself if it is a letter, else a space."""
    return np.fromiter((c if chr(c).isalpha() else 32 for c in range(0x110000)), np.uint64, 0x110000)


def ngrams(text: str, letters: np.ndarray) -> np.ndarray:
    """The n-grams of ``text``, each packed into one integer."""
    codes = letters[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    space = codes == 32
    if space.all():
        return np.empty(0, np.uint64)
    codes = np.concatenate([[32], codes[~(space & np.roll(space, 1))], [32]]).astype(np.uint64)
    grams, packed = [codes[codes != 32]], codes
    for n in range(2, LONGEST + 1):
        packed = (packed[:-1] << np.uint64(21)) | codes[n - 1 :]
        grams.append(packed)
    return np.concatenate(grams)


def ranked(grams: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` most frequent values, the most frequent first, ties by value."""
    values, counts = np.unique(grams, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:most]]


def learn_profiles(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
    texts_per_language: int = 1000, size: int = 400,
) -> dict[str, list[int]]:
    """The profile of each language: its ``size`` most frequent n-grams in order.

    Learns from about ``texts_per_language`` texts of each language, picked by a hash of key
    and text.  The n-grams are counted by Spark; only the profiles reach the driver.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")
    )
    shares = usable.groupBy("lang").agg((F.lit(texts_per_language) / F.count("*")).alias("share"))
    drawn = F.shiftrightunsigned(F.xxhash64("key", "text"), 12) / F.lit(2.0**52)
    sample = usable.join(F.broadcast(shares), "lang").where(drawn < F.col("share"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_codes()
        for batch in batches:
            for lang_, text_ in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                values, counts = np.unique(ngrams(text_, letters), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang_] * len(values), pa.string()), pa.array(values.astype(np.int64)), pa.array(counts)],
                    ["lang", "gram", "n"],
                )

    counts = (
        sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    top = counts.withColumn("rank", rank).where(F.col("rank") <= size)
    for row in sorted(top.collect(), key=lambda r: (r.lang, r.rank)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def language_of(text: Column, profiles: dict[str, list[int]]) -> Column:
    """A struct of ``lang_pred`` and ``score`` for ``text``.

    The score is 1 minus the distance over the largest possible one.
    """
    size = max(map(len, profiles.values()), default=0)

    @F.arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters, names = letter_codes(), sorted(profiles)
        known = np.unique(np.array([g for n in names for g in profiles[n]], np.uint64))
        # The rank of every known n-gram in each language; the last column stands for unknown ones.
        ranks = np.full((len(names), len(known) + 1), -1)
        for row, name in enumerate(names):
            ranks[row, np.searchsorted(known, np.array(profiles[name], np.uint64))] = np.arange(len(profiles[name]))

        def nearest(value: str | None) -> tuple[str, float]:
            own = ranked(ngrams(value or "", letters), size)
            if not len(own) or not names:
                return UNKNOWN, 0.0
            at = np.searchsorted(known, own)
            at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
            there = ranks[:, at]
            away = np.where(there < 0, size, np.abs(there - np.arange(len(own)))).sum(axis=1)
            best = int(away.argmin())
            return names[best], 1.0 - float(away[best]) / (size * len(own))

        for batch in batches:
            found = [nearest(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["lang_pred", "score"],
            )

    return identify(text)


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are replaced."""
    found = docs.drop("lang_pred", "score", "_found").withColumn("_found", language_of(F.col(text), profiles))
    return found.select("*", "_found.lang_pred", "_found.score").drop("_found")
