"""Mix sources to target token counts by entropy balancing (Hainmueller, 2012).

Documents are upsampled or downsampled to meet each source's token target while minimizing relative
entropy to the original corpus. The dual problem is convex, with one variable per source, its
``tilt``. A document of n tokens gets the sampling rate exp(tilt * n), up to the cap. The
implementation uses only built-in Spark expressions and supports any number of sources.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    md5,
    nanvl,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from surgeline.llm.frames import materialize, unique_column_name
from surgeline.llm.words import word_count
from surgeline.operators.ordering import add_row_numbers
from surgeline.operators.skew import (
    MAX_BROADCAST_ROWS,
    find_hot_keys_from_counts,
    skew_join,
)

MAX_NEWTON_STEPS = 60
_SOURCES_PER_TASK = 100_000

JoinFunction = Callable[[DataFrame, DataFrame, str], DataFrame]


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Append ``size``, the word count (0 for a null text). Any token count can be used instead."""
    # explode() blocks pushdown of later filters, which would recompute the word count.
    return docs.withColumn("size", explode(array(word_count(col("text")))))


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin.

    Sources are ordered by code point, nulls last.
    """
    sources = add_row_numbers(
        materialize(docs.select("source").distinct()), ["source"], "place"
    )
    cycle_index = (col("place") % len(cycle)).cast("int")
    return sources.select(
        "source", get(lit(list(map(float, cycle))), cycle_index).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    token_fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    max_broadcast_sources: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Compute how many times to sample each row of ``docs`` (``doc_id``, ``source``, ``size``).

    A budget of ``token_fraction`` of all tokens is allocated by ``weights`` (``source``,
    ``weight``). Each source is capped at ``max_copies`` times its size, and the excess is
    redistributed by weight. Appends the ``source_size`` and ``target`` of the row's source, the
    row's sampling ``rate``, and its integer number of ``copies``, which bring each source within
    half a document of its target.

    A null source is treated like any other; a source without a positive weight gets no tokens. A
    row with a null or zero size, such as an empty text, gets no copies. Rows with the same id,
    source and size get the same number of copies, and count as one document in the bound above.
    The result is deterministic for a given ``seed``, regardless of row order or partitioning.
    Empty input produces empty output.
    """
    if token_fraction < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    size = greatest(col("size").cast("long"), lit(0))
    draw = (shiftrightunsigned(xxhash64(lit(seed), "doc_id", size), 12) + 0.5) / 2.0**52
    doc_sizes = materialize(
        docs.select(_source_key().alias("key"), size.alias("size"), draw.alias("draw"))
    )
    size_counts = materialize(
        doc_sizes.groupBy("key", "size").agg(count("*").alias("n"))
    )
    sources = size_counts.groupBy("key").agg(
        F.sum("n").alias("n"),
        expr("sum(n * size) AS source_size"),
        expr("coalesce(min(nullif(size, 0)), 1) AS shortest"),
        expr("greatest(max(size), 1) AS longest"),
    )
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.max("weight").alias("weight")
    )
    clamped_weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    sources = materialize(
        sources.join(source_weights, "key", "left").withColumn("weight", clamped_weight)
    )

    n_sources = sources.count()
    hot_keys = (
        None
        if n_sources <= max_broadcast_sources
        else find_hot_keys_from_counts(sources, ["key"], "n")
    )
    join = partial(_join_sources, hot_keys)
    n_partitions = 1 + n_sources // _SOURCES_PER_TASK
    tilts = _solve_tilts(
        size_counts,
        _with_targets(sources, token_fraction, max_copies),
        max_copies,
        join,
        n_partitions,
    )
    plan = tilts.join(
        _compute_rounding_cutoffs(doc_sizes, tilts, max_copies, join), "key", "left"
    )

    key = unique_column_name(docs, "key")
    plan_name = unique_column_name(docs, "plan")
    plan = materialize(plan).select(col("key").alias(key), struct("*").alias(plan_name))
    source_plan = col(plan_name)
    rate = _sampling_rate(source_plan["tilt"], size, max_copies)
    rounds_up = coalesce(
        _sampling_priority(rate, draw) < source_plan["cutoff"], lit(False)
    )
    output_columns = {
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "rate": rate,
        "copies": (floor(rate) + rounds_up.cast("int")).cast("int"),
    }
    return (
        join(docs.withColumn(key, _source_key()), plan, key)
        .withColumns(output_columns)
        .drop(key, plan_name)
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return mixed.withColumn("copy", explode(copy_indices))


def _source_key() -> Column:
    """Build a non-null, fixed-width join key, so the source count bounds the broadcast size."""
    return md5(coalesce(concat(lit("+"), col("source").cast("string")), lit("")))


def _join_sources(
    hot: list[int] | None, rows: DataFrame, table: DataFrame, key: str
) -> DataFrame:
    if hot is None:
        return rows.join(broadcast(table), key)
    return skew_join(hot, rows, table, [key])


def _with_targets(
    sources: DataFrame, token_fraction: float, max_copies: int
) -> DataFrame:
    """Append each source's token ``target``, computed by water-filling.

    Tokens per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    cap = col("source_size") * float(max_copies)
    tokens_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = cap <= col("weight") * tokens_per_weight
        total_tokens, capped_tokens, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            _exact_sum(when(~is_capped, col("weight")), digits=18),
            count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * tokens_per_weight)
            )
        tokens_per_weight = max(
            tokens_per_weight,
            (token_fraction * total_tokens - capped_tokens) / uncapped_weight,
        )
        prev_n_capped = n_capped


def _solve_tilts(
    size_counts: DataFrame,
    sources: DataFrame,
    max_copies: int,
    join: JoinFunction,
    n_partitions: int,
) -> DataFrame:
    """Solve the dual problem for all sources at once with Newton's method.

    One aggregation over the (source, size) counts gives the gradient (sampled tokens minus the
    target) and the diagonal Hessian. Caps make the gradient flatten out, so each source keeps a
    bracket around its root and falls back to bisection when a step would leave it.
    """
    log_ratio = expr("log(greatest(try_divide(target, source_size), 1e-30))")
    shortest_tilt = log_ratio / col("shortest")
    longest_tilt = log_ratio / col("longest")
    estimated_tilt = log_ratio / expr(
        "least(greatest(2 * source_size / n, shortest), longest)"
    )
    is_capped = col("target") >= col("source_size") * max_copies
    source_columns = ["key", "n", "source_size", "target"]
    state = sources.select(
        *source_columns,
        when(is_capped | (col("target") == 0), shortest_tilt)
        .otherwise(estimated_tilt)
        .alias("tilt"),
        least(shortest_tilt, longest_tilt).alias("low"),
        greatest(shortest_tilt, longest_tilt).alias("high"),
    )
    rate = _sampling_rate(col("tilt"), col("size"), max_copies)
    tokens = col("documents") * col("size") * rate
    for _ in range(MAX_NEWTON_STEPS):
        sums = join(size_counts.withColumnRenamed("n", "documents"), state, "key")
        sums = sums.groupBy(*source_columns, "tilt", "low", "high").agg(
            (_exact_sum(tokens) - col("target")).alias("gradient"),
            _exact_sum(when(rate < max_copies, tokens * col("size"))).alias("hessian"),
        )
        bracketed = sums.selectExpr(
            *source_columns,
            "tilt",
            "if(gradient < 0, tilt, low) AS low",
            "if(gradient > 0, tilt, high) AS high",
            "tilt - try_divide(gradient, hessian) AS step",
            "abs(gradient) <= greatest(0.25, 1e-12 * target) AS is_solved",
        )
        next_tilt = expr(
            "CASE WHEN is_solved THEN tilt WHEN step > low AND step < high THEN step "
            "ELSE sign(tilt) * sqrt(low * high) END"
        )
        state = materialize(
            bracketed.withColumn("tilt", next_tilt).coalesce(n_partitions)
        )
        if state.filter("NOT is_solved").isEmpty():
            return state.select(*source_columns, "tilt")
    raise RuntimeError(f"The rates did not settle in {MAX_NEWTON_STEPS} steps")


def _compute_rounding_cutoffs(
    doc_sizes: DataFrame, tilts: DataFrame, max_copies: int, join: JoinFunction
) -> DataFrame:
    """Compute each source's priority cutoff, below which sampling rates are rounded up.

    Rates are rounded up in priority order until the target is reached. To avoid sorting all n
    documents of a source, a histogram with sqrt(n) bins locates the only bin that needs sorting.
    """
    rate = _sampling_rate(col("tilt"), col("size"), max_copies)
    binned = join(doc_sizes, tilts, "key").select(
        "key",
        "target",
        "size",
        (floor(rate) * col("size")).alias("certain"),
        _sampling_priority(rate, col("draw")).alias("priority"),
        floor(_sampling_priority(rate, col("draw")) * sqrt("n")).alias("bin"),
    )
    source_window = Window.partitionBy("key")
    cutoff_bins = (
        binned.groupBy("key", "target", "bin")
        .agg(F.sum("certain").alias("certain"), F.sum("size").alias("size"))
        .withColumn("room", col("target") - F.sum("certain").over(source_window))
        .filter("bin IS NOT NULL")
        .withColumn(
            "excess", F.sum("size").over(source_window.orderBy("bin")) - col("room")
        )
        .withColumn("last", F.max("bin").over(source_window))
        .filter("excess >= 0 OR bin = last")
        .groupBy("key")
        .agg(F.min("bin").alias("deciding"), expr("min_by(size - excess, bin) AS room"))
    )
    fits_budget = F.sum("size").over(source_window.orderBy("priority")) - col(
        "size"
    ) / 2 <= col("room")
    return (
        join(binned, materialize(cutoff_bins), "key")
        .filter("bin = deciding")
        .groupBy("key", "room", "priority")
        .agg(F.sum("size").alias("size"))
        .withColumn("fits", fits_budget)
        .groupBy("key")
        .agg(
            coalesce(
                F.min(when(~col("fits"), col("priority"))),
                F.max("priority") * (1 + 1e-15),
            ).alias("cutoff")
        )
    )


def _sampling_rate(tilt: Column, size: Column, max_copies: int) -> Column:
    is_capped = tilt * size >= math.log(max_copies) - 1e-12
    return (
        when(size == 0, 0.0)
        .when(is_capped, float(max_copies))
        .otherwise(exp(tilt * size))
    )


def _sampling_priority(rate: Column, draw: Column) -> Column:
    """Compute the priority for Pareto order sampling (Rosén, 1997).

    The priority is below 1/2 with probability equal to the fractional part of the rate. It is null
    for an integer rate, which needs no rounding.
    """
    fraction = rate % 1
    odds = draw * (1 - fraction)
    return when(fraction > 1e-12, odds / (odds + fraction * (1 - draw)))


def _exact_sum(values: Column, digits: int = 9) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(values.cast(f"decimal(38, {digits})")).cast("double")
