"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to one exponent and normalised.  Exponent 1
keeps the shares, 0 makes all sources equal; bisection finds the one that meets a target:

- ``entropy``: the mixture's entropy, as a part of the largest possible one, or
- ``most_repeats``: the largest number of passes over any source.

The weights become rows by block permutations: documents are dealt into blocks by hash,
every pass over a source takes its blocks in a new order, and blocks are taken until the
source's token budget is met.  The budget lets the most under-weighted source be read once
in full, so no document is lost; the others repeat.  Only counts per source and block are
ever shuffled, so a source holding a third of all rows is no hot spot.

Defined results: documents without a source form a source of their own; a null or empty
text has no tokens and follows its block; if no text holds a token, each document is taken
once; an empty table gives an empty result.  An extra column is kept, unless it carries the
name of an output column, which replaces it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 50


#: Bytes of text that make about one token, in scripts with and without spaces.
TOKEN_BYTES = 4
BLANKS = " \t\n\x0b\f\r"


def token_count(text: Column) -> Column:
    """About the tokens of ``text``, the unit of shares and budgets; blanks around it don't count."""
    return F.ceil(F.coalesce(F.octet_length(F.btrim(text, F.lit(BLANKS))), F.lit(0)) / TOKEN_BYTES)


def source_key(source: Column) -> Column:
    """A key that keeps a missing source apart from every named one."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("none"))


def _powers(shares: Column, exponent: Column) -> Column:
    return F.transform(shares, lambda s: F.when(s > 0, F.pow(s, exponent)).otherwise(0.0))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, v: a + v)


def _meets(shares: Column, exponent: Column, entropy: float | None, most_repeats: float | None) -> Column:
    """Whether the mixture at ``exponent`` is no flatter than the target allows."""
    powers = _powers(shares, exponent)
    if most_repeats is not None:
        # Passes over a source are weight / share; the least under one budget is scaled to 1.
        ratios = F.filter(F.transform(shares, lambda s: F.when(s > 0, F.pow(s, exponent - 1))), lambda r: r.isNotNull())
        return F.array_max(ratios) <= most_repeats * F.array_min(ratios)
    total = _total(powers)
    plogp = _total(F.transform(powers, lambda p: F.when(p > 0, -(p / total) * F.log(p / total)).otherwise(0.0)))
    return plogp <= entropy * F.log(F.greatest(F.size(F.filter(shares, lambda s: s > 0)), F.lit(2)))


def mixture_weights(
    tokens: DataFrame, entropy: float | None = None, most_repeats: float | None = None
) -> DataFrame:
    """Weight and passes per source, from one row a source with its ``tokens``.

    The sources (not their documents) meet in one row for the bisection.
    """
    if (entropy is None) == (most_repeats is None):
        raise ValueError("give either entropy or most_repeats")
    listed = tokens.groupBy().agg(F.collect_list(F.struct("source_key", "tokens")).alias("sources"))
    total = F.aggregate("sources", F.lit(0).cast("long"), lambda a, s: a + s["tokens"])
    shares = listed.withColumn("shares", F.transform("sources", lambda s: s["tokens"] / F.greatest(total, F.lit(1))))

    def halve(bounds: Column, _: Column) -> Column:
        middle = (bounds["low"] + bounds["high"]) / 2
        fits = _meets(F.col("shares"), middle, entropy, most_repeats)
        return F.struct(
            F.when(fits, bounds["low"]).otherwise(middle).alias("low"),
            F.when(fits, middle).otherwise(bounds["high"]).alias("high"),
        )

    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    found = shares.withColumn(
        "exponent", F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, halve)["high"]
    )
    powered = found.withColumn("powers", _powers(F.col("shares"), F.col("exponent")))
    weighted = powered.withColumn("total", _total(F.col("powers"))).select(
        "exponent", "total", F.explode(F.arrays_zip("sources", "shares", "powers")).alias("s"),
        F.array_min(F.filter(
            F.zip_with("powers", "shares", lambda p, s: F.when(s > 0, p / s)), lambda r: r.isNotNull()
        )).alias("least"),
    )
    passes = F.when(F.col("s.shares") > 0, F.col("s.powers") / F.col("s.shares") / F.col("least")).otherwise(1.0)
    return weighted.select(
        F.col("s.sources.source_key").alias("source_key"),
        F.col("s.sources.tokens").alias("source_tokens"),
        "exponent",
        F.coalesce(F.col("s.powers") / F.nullif("total", F.lit(0.0)), F.lit(0.0)).alias("weight"),
        passes.alias("passes"),
    )


def mix(
    docs: DataFrame,
    entropy: float | None = None,
    most_repeats: float | None = None,
    blocks: int = 256,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """``docs`` repeated to the mixture, with the place of each copy in it.

    Adds ``n_tokens``, ``weight`` (of the source), ``pass`` (from 0) and ``mix_position``
    (0 to 1): ordered by it, every stretch of the result holds the sources by weight.
    """
    block = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(blocks)).cast("int")
    keyed = (
        docs.withColumn("n_tokens", token_count(F.col(text)))
        .withColumn("_source", source_key(F.col(source)))
        .withColumn("_block", block)
    )
    sizes = keyed.groupBy("_source", "_block").agg(F.sum("n_tokens").alias("tokens"))
    per_source = sizes.groupBy(F.col("_source").alias("source_key")).agg(F.sum("tokens").alias("tokens"))
    weights = mixture_weights(per_source, entropy, most_repeats)

    # One row per source and pass: its blocks in this pass's order, with the tokens before each.
    listed = sizes.groupBy("_source").agg(F.collect_list(F.struct("_block", "tokens")).alias("blocks"))
    passes = weights.join(listed, weights.source_key == listed._source).withColumn(
        "pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("passes") - 1, F.lit(0)).cast("int")))
    )
    shuffled = F.array_sort(F.transform("blocks", lambda b: F.struct(
        F.xxhash64("_source", "pass", b["_block"], F.lit(seed)).alias("order"), b["_block"].alias("_block"), b["tokens"].alias("tokens")
    )))
    budget = F.col("passes") * F.col("source_tokens")
    none = F.array().cast("array<struct<_block:int,middle:double>>")
    placed = F.aggregate(
        "shuffled",
        F.struct((F.col("pass") * F.col("source_tokens")).cast("double").alias("sum"), none.alias("out")),
        lambda acc, b: F.struct(
            (acc["sum"] + b["tokens"]).alias("sum"),
            F.concat(acc["out"], F.array(F.struct(
                b["_block"].alias("_block"), (acc["sum"] + b["tokens"] / 2).alias("middle")
            ))).alias("out"),
        ),
    )["out"]
    # A block is taken if at least half of it fits; every block is in the first pass.
    plan = (
        passes.withColumn("shuffled", shuffled)
        .select("_source", "weight", "pass", budget.alias("budget"), F.explode(placed).alias("b"))
        .where((F.col("pass") == 0) | (F.col("b.middle") <= F.col("budget")))
        .groupBy("_source", F.col("b._block").alias("_block"))
        .agg(F.first("weight").alias("weight"), F.collect_list(F.struct(
            F.col("pass"), F.coalesce(F.col("b.middle") / F.nullif("budget", F.lit(0.0)), F.lit(0.0)).alias("position")
        )).alias("_takes"))
    )
    return (
        keyed.drop("weight", "_takes", "pass", "mix_position")
        .join(plan, ["_source", "_block"])
        .withColumn("_take", F.explode("_takes"))
        .withColumn("pass", F.col("_take.pass"))
        .withColumn("mix_position", F.least(F.col("_take.position"), F.lit(1.0)))
        .drop("_source", "_block", "_takes", "_take")
    )
