"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from surgeline.operators.skew import find_hot_keys_from_counts, skew_join
from surgeline.session import scratch_table, get_parallelism

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_AQE_COALESCE_CONFS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_INPUT_BYTES_PER_FILE = 8 * 2**20
# Maximum Bloom filter size in 64-bit words. At this cap, more keys only add false positives.
MAX_FILTER_WORDS = 2**21
_KEYS_PER_WORD, _BITS_PER_KEY = 6, 4


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table in shared storage and clean up its shuffle files.

    Later steps restart from the table if an executor is lost, and a pipeline only needs enough
    local disk for its largest shuffle rather than for all of them.
    """
    conf = df.sparkSession.conf
    # With concurrent calls, only a call that found the setting disabled resets it.
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return scratch_table(_avoid_small_files(df))
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return scratch_table(_avoid_small_files(df))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def join_groups(
    df: DataFrame, groups: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized aggregate with one row per key and the key's row count ``n``.

    Rows with hot keys are not shuffled, which avoids concentrating them in a single task.
    """
    return skew_join(find_hot_keys_from_counts(groups, key, "n"), df, groups, key, how)


def prefilter_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` with a Bloom filter of the materialized ``keys``, without shuffling it.

    Keeps every row whose ``key`` matches, plus a few false positives. Use this before an exact join
    to drop nearly all unmatched wide rows ahead of the shuffle.
    """
    n_words = min(MAX_FILTER_WORDS, 1 + keys.count() // _KEYS_PER_WORD)
    word_index = pmod(xxhash64(key), lit(n_words))
    bit_exprs = (
        f"shiftleft(1L, hash({key}, {seed}) & 63)" for seed in range(_BITS_PER_KEY)
    )
    mask = expr(" | ".join(bit_exprs))
    index_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    bloom_filter = keys.groupBy(word_index.alias(index_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    might_contain = (col(index_col) == word_index) & (
        col(bits_col).bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def salt_skewed_keys(
    df: DataFrame, lookup: DataFrame, key: str, part_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a join with a lookup whose rows, such as texts, are too wide to broadcast.

    A key with more than ``part_rows`` rows in the materialized ``df`` is split into salt buckets of
    about that size, and its lookup rows are replicated to each. Join on ``key`` and ``<key>_part``.
    """
    key_counts = df.groupBy(key).agg(count("*").alias("n"))
    hot_keys = materialize(key_counts.filter(col("n") > part_rows))
    n_salts = ceil(coalesce("n", lit(1)) / part_rows)
    salt = pmod(xxhash64(*df.columns), n_salts)
    all_salts = sequence(lit(0), n_salts - 1)
    return (
        join_groups(df, hot_keys, key, how="left")
        .withColumn(f"{key}_part", salt)
        .drop("n"),
        lookup.join(hot_keys, key, "left")
        .withColumn(f"{key}_part", explode(all_salts))
        .drop("n"),
    )


def join_results(
    df: DataFrame,
    results: DataFrame,
    key: Mapping[str, Column],
    add_columns: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Left-join ``results`` to ``df`` without column name collisions.

    Args:
        key: Maps each join key column of ``results`` to the expression over ``df`` it must equal.
        add_columns: Takes the joined DataFrame and a struct with each row's match, and adds columns.
    """
    match_name = unique_column_name(df, "match")
    match = col(match_name)
    conditions = [match[field] == value for field, value in key.items()]
    joined = df.join(results.select(struct("*").alias(match_name)), conditions, "left")
    return add_columns(joined, match).drop(match_name)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` training documents, balanced across labels as far as possible.

    ``labels`` has ``doc_id`` and ``label``; the result adds ``text`` and ``weight``, the number of
    labelled documents that a row represents. Sampling is deterministic, based on the document ids.
    Null ids and labels are ignored, and duplicate rows count once.
    """
    labelled = labels.select("doc_id", "label").dropna().distinct()
    labelled = materialize(labelled.join(docs.select("doc_id"), "doc_id", "left_semi"))
    label_counts = materialize(labelled.groupBy("label").agg(count("*").alias("n")))
    if label_counts.count() > max_rows:
        raise ValueError(f"There are more labels than {max_rows} rows can represent")
    # A uniform hash times the label's row count approximates a random rank within the label.
    rank = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53 * col("n")
    candidates = labelled.join(broadcast(label_counts), "label").filter(
        rank <= 2 * max_rows + 50
    )
    sampled = materialize(candidates.orderBy(rank, "doc_id", "label").limit(max_rows))
    weights = sampled.groupBy("label").agg((F.max("n") / count("*")).alias("weight"))
    weighted = sampled.drop("n").join(broadcast(weights), "label")
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(weighted), "doc_id"
    )
    return texts.groupBy("doc_id", "label", "weight").agg(F.min("text").alias("text"))


def _avoid_small_files(df: DataFrame) -> DataFrame:
    """Repartition to write fewer files if the inputs are small for the shuffle partition count.

    This is a no-op when adaptive query execution already coalesces partitions.
    """
    spark = df.sparkSession
    if all(spark.conf.get(setting) == "true" for setting in _AQE_COALESCE_CONFS):
        return df
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    n_files = max(
        spark.sparkContext.defaultParallelism, input_bytes // _INPUT_BYTES_PER_FILE
    )
    return df.repartition(n_files) if 2 * n_files < get_parallelism(spark) else df
