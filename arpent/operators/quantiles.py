"""Exact quantiles per group, for groups of any size.

Spark's `percentile` holds a whole group in one buffer, and a window sorts it in one task. Here each group
starts as a single bucket spanning its minimum to maximum value. Oversized buckets are split, the sub-buckets
are counted, and only those containing a target rank are kept. Each pass costs a scan and a small shuffle.
Iteration stops when every bucket is small enough to sort, regardless of the value distribution.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from arpent.frames import aliased_exprs
from arpent.operators import joins
from arpent.sources.scratch import materialise

MAX_SORTED_ROWS = 100_000
_BUCKET_INDEX = "floor(double(value - low) / double(high - low) * 4096)"


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Return each group's row count (`group_rows`) and one linearly interpolated quantile column per probability."""
    positions = {
        name: f"({probability}D * (group_rows - 1))"
        for name, probability in probabilities.items()
    }
    ranks = [
        f"{round_fn}({pos})"
        for pos in positions.values()
        for round_fn in ("floor", "ceil")
    ]
    quantile_exprs = {
        name: f"ranked[floor({pos})] + ({pos} - floor({pos})) * (ranked[ceil({pos})] - ranked[floor({pos})])"
        for name, pos in positions.items()
    }
    order_stats = order_statistics(df, keys, value_column, ranks, max_sorted_rows)
    return order_stats.select(*keys, "group_rows", *aliased_exprs(**quantile_exprs))


def lower_median(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Return each group's row count (`group_rows`) and `median`, using the lower middle value for even counts."""
    median_rank = "(group_rows - 1) DIV 2"
    order_stats = order_statistics(
        df, keys, value_column, [median_rank], max_sorted_rows
    )
    return order_stats.select(
        *keys, "group_rows", *aliased_exprs(median=f"ranked[{median_rank}]")
    )


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    ranks: Sequence[str],
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Return each group's row count (`group_rows`) and `ranked`, a map from each target rank to its value.

    `ranks` are zero-based SQL expressions over `group_rows`. Null keys form groups; values must be finite
    and non-null. `df` is scanned several times, so materialise it if it is expensive to compute.
    """
    values = df.select(struct(*keys).alias("group"), col(value_column).alias("value"))
    contains_rank = " OR ".join(
        f"{rank} - below BETWEEN 0 AND inside - 1" for rank in ranks
    )
    is_oversized = f"inside > {max_sorted_rows:d} AND low < high"

    initial_aggs = aliased_exprs(
        group_rows="count(*)",
        below="0L",
        inside="count(*)",
        low="min(value)",
        high="max(value)",
    )
    buckets = materialise(values.groupBy("group").agg(*initial_aggs))
    while not buckets.filter(is_oversized).isEmpty():
        sub_buckets = _split_brackets(
            values, buckets.filter(is_oversized), _BUCKET_INDEX
        ).filter(contains_rank)
        buckets = materialise(
            buckets.filter(f"NOT ({is_oversized})").unionByName(sub_buckets)
        )

    return (
        _split_brackets(values, buckets, "value")
        .filter(contains_rank)
        .selectExpr("*", f"explode(array_distinct(array({', '.join(ranks)}))) AS rank")
        .filter("rank - below BETWEEN 0 AND inside - 1")
        .groupBy("group", "group_rows")
        .agg(*aliased_exprs(ranked="map_from_entries(collect_list(struct(rank, low)))"))
        .select("group.*", "group_rows", "ranked")
    )


def _split_brackets(
    values: DataFrame, buckets: DataFrame, sub_bucket_expr: str
) -> DataFrame:
    """Split buckets by `sub_bucket_expr`, counting the group's values below and inside each sub-bucket."""
    sub_buckets = (
        joins.lookup_join(values, buckets, ["group"])
        .filter("value BETWEEN low AND high")
        .groupBy("group", "group_rows", "below", *aliased_exprs(slice=sub_bucket_expr))
        .agg(*aliased_exprs(inside="count(*)", low="min(value)", high="max(value)"))
    )
    window = (
        Window.partitionBy("group", "below")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    count_below = col("below") + F.sum("inside").over(window) - col("inside")
    return sub_buckets.select(
        "group", "group_rows", count_below.alias("below"), "inside", "low", "high"
    )
