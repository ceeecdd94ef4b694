"""Collocations: phrases whose parts seldom occur without one another."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    desc,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    split,
    struct,
    xxhash64,
)

from surgeline.llm.frames import materialize
from surgeline.llm.phrase_counts import count_phrases
from surgeline.operators.skew import lookup_join

# The score of a phrase whose parts never occur apart.
FULL_SCORE = 1_000_000
RANKED_PER_TASK = 500_000

_PHRASE_KEY = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame, max_words: int = 4, min_count: int = 30, nested_percent: int = 80
) -> DataFrame:
    """Per ``lang``, each ``phrase`` of 2 to ``max_words`` words that occurs ``min_count`` times.

    ``a`` is its count, and ``n`` that of all the language's words. Each cut of the phrase in two
    gives parts with the counts ``l`` and ``r``, and a Dice coefficient 2a / (l + r). The weakest
    cut counts, the first among equals; ``score`` is its coefficient in millionths, rounded down.

    Words are taken with A-Z in lower case, and no phrase spans a line or one of ``.,;:!?``. A null
    language is 'und'. A null or empty text has no words, and a text of any length is worked through
    in stretches. Repeated rows all count, other columns are ignored, and an empty table gives an
    empty table.

    Args:
        nested_percent: A phrase is left out if a frequent longer one that contains it has this
            share of its count.
    """
    lang = coalesce(col("lang").cast("string"), lit("und"))
    counts = count_phrases(docs, lang, max_words, min_count).toDF(
        *_PHRASE_KEY, "n_words", "a"
    )
    counts = materialize(counts)
    phrases = counts.filter("n_words > 1").withColumn("words", split("phrase", " "))
    scored = _find_weakest_splits(phrases, counts).join(
        _enclosing_counts(phrases), _PHRASE_KEY, "left"
    )
    is_nested = f"100 * {_widen_count_sql('enclosing')} >= {nested_percent} * {_widen_count_sql('a')}"
    free = materialize(scored.filter(f"({is_nested}) IS NOT TRUE"))
    totals = counts.filter("n_words = 0").selectExpr("lang", "a AS n")
    return lookup_join(free, totals, ["lang"]).select(
        *_PHRASE_KEY, "a", "l", "r", "n", "score"
    )


def top_collocations(
    collocations: DataFrame, limit: int, ranked_per_task: int = RANKED_PER_TASK
) -> DataFrame:
    """Each language's ``limit`` best, with their ``rank`` from 1.

    Equal scores go by falling count, then by the phrase's bytes. Many phrases first compete in
    heats, so that no task ranks more than about ``ranked_per_task``.
    """

    def best(rows: DataFrame, *heat: Column) -> DataFrame:
        order = Window.partitionBy("lang", *heat).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        ranked = rows.withColumn("rank", row_number().over(order))
        return ranked.filter(col("rank") <= limit)

    others = [name for name in collocations.columns if name not in ("lang", "rank")]
    n_rows = collocations.count()
    heat_rows = max(ranked_per_task, 4 * limit)
    while (heats := math.ceil(n_rows / heat_rows)) > 1:
        collocations = best(collocations, pmod(xxhash64("phrase"), heats))
        n_rows = heats * limit
    return best(collocations).select("lang", col("rank").cast("long"), *others)


def _find_weakest_splits(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """The parts of a frequent phrase are frequent too, so ``counts`` has them all."""
    halves = "array(slice(words, 1, cut), slice(words, cut + 1, n_words))"
    parts = (
        phrases.selectExpr("*", "explode(sequence(1, n_words - 1)) AS cut")
        .selectExpr(*_PHRASE_KEY, "a", "cut", f"posexplode({halves}) AS (side, part)")
        .withColumn("part", array_join("part", " "))
    )
    known = counts.selectExpr("lang", "phrase AS part", "a AS count")
    return (
        lookup_join(parts, known, ["lang", "part"])
        .groupBy(*_PHRASE_KEY, "a", "cut")
        .agg(min_by("count", "side").alias("l"), max_by("count", "side").alias("r"))
        .selectExpr(
            "*",
            f"{2 * FULL_SCORE} * {_widen_count_sql('a')} DIV ({_widen_count_sql('l')} + r) AS score",
        )
        .groupBy(*_PHRASE_KEY, "a")
        .agg(F.min(struct("score", "cut", "l", "r")).alias("weakest"))
        .select(*_PHRASE_KEY, "a", "weakest.*")
    )


def _enclosing_counts(phrases: DataFrame) -> DataFrame:
    """For each phrase inside longer ones, the highest of their counts, as ``enclosing``."""
    return (
        phrases.filter("n_words > 2")
        .selectExpr("*", "explode(sequence(2, n_words - 1)) AS length")
        .selectExpr("*", "explode(sequence(1, n_words - length + 1)) AS start")
        .groupBy("lang", expr("array_join(slice(words, start, length), ' ') AS phrase"))
        .agg(F.max("a").alias("enclosing"))
    )


def _widen_count_sql(count: str) -> str:
    """SQL for a count whose products may pass 64 bits."""
    return f"CAST({count} AS DECIMAL(20, 0))"
