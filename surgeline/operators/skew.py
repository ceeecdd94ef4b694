"""Skew-aware joins between a large DataFrame and a lookup table.

Adaptive query execution detects skew by compressed size, so it misses large groups of identical
rows. These joins keep hot keys out of the shuffle instead. Hot keys are identified by hash and only
determine a row's join strategy: every row is joined, and the result matches a regular join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from surgeline.session import materialize

HOT_KEY_ROWS = 500_000
# Any key outside the top MAX_HOT_KEYS accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
MAX_BROADCAST_ROWS = 250_000
STREAM_SALT_BUCKETS = 32
# Maximum Bloom filter size in 64-bit words. At this cap, more keys raise the false positive rate.
MAX_FILTER_WORDS = 2**21
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 3
_SAMPLES_PER_HOT_KEY = 50


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a batch or streaming ``df`` to a static ``lookup`` that has one row per join key.

    Args:
        how: 'inner', 'left', 'left_semi' or, for batch input only, 'left_anti'.
    """
    if df.isStreaming:
        return _join_stream(df, lookup, list(key), how)
    hot = estimate_hot_keys(df, key)
    return skew_join(hot, df, materialize(lookup) if hot else lookup, key, how)


def size_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    n_keys: int,
    key: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join like ``lookup_join``, but broadcast a small, narrow lookup to avoid a shuffle.

    For larger lookups, a Bloom filter limits the shuffle to rows that may match, except in a
    'left' join.
    """
    if n_keys <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup), list(key), how)
    if how == "left":
        return lookup_join(df, lookup, key, how)
    candidates, unmatched = split_by_possible_match(df, lookup, n_keys, key)
    joined = lookup_join(candidates, lookup, key, how)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def split_by_possible_match(
    df: DataFrame, lookup: DataFrame, n_keys: int, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches.

    Uses a broadcast Bloom filter of the lookup keys, so ``df`` is not shuffled.
    """
    n_words = min(MAX_FILTER_WORDS, 1 + n_keys // _KEYS_PER_WORD)
    dtypes = dict(df.dtypes)
    key_sql = ", ".join(f"try_cast({name} AS {dtypes[name]})" for name in key)
    word_index = f"pmod(xxhash64({key_sql}), {n_words}) AS _word"
    bit_positions = (
        f"shiftright(hash({key_sql}), {6 * i}) & 63" for i in range(_BITS_PER_KEY)
    )
    mask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    bloom_filter = materialize(
        lookup.groupBy(expr(word_index)).agg(expr(f"bit_or({mask}) AS _bits"))
    )
    hashed = df.selectExpr("*", word_index, f"{mask} AS _mask")
    might_match = (hashed["_word"] == bloom_filter["_word"]) & expr(
        "_bits & _mask = _mask"
    )
    splits = (
        hashed.join(broadcast(bloom_filter), might_match, how)
        for how in ("left_semi", "left_anti")
    )
    return tuple(split.drop("_word", "_mask") for split in splits)


def estimate_hot_keys(df: DataFrame, key: Sequence[str]) -> list[int]:
    """Return the hashes of hot keys, estimated from a small sample of ``df``."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS)
    sample_counts = df.select(*key).sample(fraction, seed=0).groupBy(*key).count()
    return find_hot_keys_from_counts(sample_counts, key, size=f"count / {fraction!r}D")


def find_hot_keys_from_counts(
    key_counts: DataFrame, key: Sequence[str], size: str
) -> list[int]:
    """Return the hashes of hot keys, given one row per key and a row count expression ``size``."""
    hash_counts = key_counts.selectExpr(
        f"{_key_hash_sql(key)} AS hash", f"{size} AS size"
    )
    hot_keys = hash_counts.filter(f"size >= {HOT_KEY_ROWS}").orderBy(desc("size"))
    return [row.hash for row in hot_keys.take(MAX_HOT_KEYS)]


def skew_join(
    hot: Sequence[int],
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join for rows whose key hash is in ``hot`` and a regular join for the rest."""
    if not hot:
        return df.join(lookup, list(key), how)
    is_hot = f"{_key_hash_sql(key)} IN ({', '.join(map(str, hot))})"
    hot_joined = df.filter(is_hot).join(
        broadcast(lookup.filter(is_hot)), list(key), how
    )
    return df.filter(f"NOT {is_hot}").join(lookup, list(key), how).union(hot_joined)


def _join_stream(
    df: DataFrame, lookup: DataFrame, key: list[str], how: str
) -> DataFrame:
    """Broadcast a small lookup, or else salt every key, as a stream's hot keys are not known yet."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup), key, how)
    salted = df.selectExpr(
        "*", f"int(pmod(xxhash64(*), {STREAM_SALT_BUCKETS})) AS salt"
    )
    salted_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {STREAM_SALT_BUCKETS - 1})) AS salt"
    )
    return salted.join(salted_lookup, [*key, "salt"], how).drop("salt")


def _key_hash_sql(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"
