"""Skew-resistant joins for tables that may both be large.

A side that is known to be small is broadcast. Otherwise sampling detects *hot* keys, those with more than
half the rows of an average shuffle partition. Their rows are salted to spread them across tasks, and matching
rows on the other side are replicated for every salt. Sampling affects only partitioning, never the join result.

Sampling costs an extra scan of the join keys, so the sampled side should be cheap to compute. Streaming
DataFrames can't be sampled, so their lookups aren't salted.
"""

from collections.abc import Sequence, Set
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, lit

from arpent.frames import is_small, aliased_exprs, shuffle_if_large, with_columns
from arpent.functions.text import identifier
from arpent.session import run_concurrently

SAMPLE_FRACTION = 0.002
# Fewer sampled rows than this are not enough to tell whether a key is hot.
_MIN_SAMPLED_ROWS = 10


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup table with only a few rows per key. `how` is inner, left, left_semi or left_anti."""
    if is_small(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    if rows.isStreaming:
        return rows.join(shuffle_if_large(lookup_df), list(keys), how)
    return _salted_join(rows, lookup_df, keys, how, hot_keys(rows, keys), frozenset())


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two tables that may each have any number of rows per join key. `how` is inner or left."""
    if is_small(right):
        return left.join(broadcast(right), list(keys), how)
    if how == "inner" and is_small(left):
        return broadcast(left).join(right, list(keys))
    left_hot, right_hot = run_concurrently(
        left.sparkSession, [partial(hot_keys, df, keys) for df in (left, right)]
    )
    return _salted_join(left, right, keys, how, left_hot, right_hot - left_hot)


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> set[int]:
    """Return the hashes of the hot keys. By definition, they number fewer than twice the shuffle partitions."""
    max_hot_keys = 2 * _shuffle_partitions(rows)
    sample_df = (
        rows.select(*keys)
        .sample(SAMPLE_FRACTION, seed=0)
        .select(*aliased_exprs(key=_key_hash(keys)))
    )
    counts = dict(
        sample_df.rollup("key")
        .count()
        .orderBy(desc("count"))
        .limit(max_hot_keys + 1)
        .collect()
    )
    threshold = max(counts.pop(None, 0) / max_hot_keys, _MIN_SAMPLED_ROWS)
    return {key_hash for key_hash, count in counts.items() if count > threshold}


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_hot: Set[int],
    right_hot: Set[int],
) -> DataFrame:
    left = shuffle_if_large(left)
    right = shuffle_if_large(right)
    if not left_hot and not right_hot:
        return left.join(right, list(keys), how)
    left = _with_salt(left, keys, dealt=left_hot, copied=right_hot)
    right = _with_salt(right, keys, dealt=right_hot, copied=left_hot).withColumn(
        "_matched", lit(True)
    )
    joined_df = left.join(right, [*keys, "_salt"], how)
    if how == "left" and right_hot:
        # A replicated left row always matches for some salt, so drop its unmatched replicas to avoid spurious rows.
        joined_df = joined_df.filter(
            f"_matched OR NOT {_is_replicated_key(keys, right_hot)}"
        )
    return joined_df.drop("_salt", "_matched")


def _with_salt(
    rows: DataFrame, keys: Sequence[str], dealt: Set[int], copied: Set[int]
) -> DataFrame:
    """Add `_salt`: spread `dealt` keys across the salts, replicate `copied` keys for every salt, and use 0 otherwise.

    The salt is derived from the partition id. Unlike a row hash, this can separate identical rows, and unlike a
    random number, it is deterministic when a partition is recomputed after executor loss.
    """
    num_salts = _shuffle_partitions(rows)
    salt_expr = (
        f"if({_key_hash_in(keys, dealt)}, spark_partition_id() % {num_salts}, 0)"
    )
    salted_df = with_columns(rows, _salt=salt_expr if dealt else "0")
    if not copied:
        return salted_df
    salt_array_expr = f"if({_is_replicated_key(keys, copied)}, sequence(0, {num_salts - 1}), array(_salt))"
    return with_columns(salted_df, _salt=f"explode_outer({salt_array_expr})")


def _is_replicated_key(keys: Sequence[str], hashes: Set[int]) -> str:
    """Build the SQL predicate for keys to replicate. Null keys may be hot, but never match, so they are excluded."""
    return (
        "("
        + " AND ".join(
            [
                *(f"{identifier(key)} IS NOT NULL" for key in keys),
                _key_hash_in(keys, hashes),
            ]
        )
        + ")"
    )


def _key_hash_in(keys: Sequence[str], hashes: Set[int]) -> str:
    return (
        f"{_key_hash(keys)} IN ({', '.join(f'{value}L' for value in sorted(hashes))})"
    )


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(identifier, keys))})"


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
