"""Compute sequential ids and running totals over a whole table without a single-partition sort.

Both depend only on row values, so the results are deterministic when a partition is recomputed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from arpent.frames import broadcast_if_small, is_small, aliased_exprs, with_columns
from arpent.functions.text import identifier
from arpent.sources.scratch import materialise_unless_small

# Split a bigint at these bit offsets, so no window partition exceeds 131,072 rows regardless of skew.
_TIER_BITS = (47, 30, 13, 0)
_BLOCKS = 100_000
_MIN_BLOCK_BITS = 10


def assign_ids(
    rows: DataFrame,
    name: str,
    order_by: Sequence[str] = ("src_row",),
    counted: str = "true",
) -> DataFrame:
    """Assign gapless ids 1..N to rows matching the `counted` predicate; other rows get null.

    `order_by` must be non-null integer expressions that form a unique key. Every 64 consecutive positions are
    packed into a bitmap with one bit per row, and only the bitmaps are sorted. A row's id is the cumulative count
    of set bits through its own. Rows are never sorted, nor shuffled as long as the bitmaps can be broadcast.
    """
    *leading_exprs, last_expr = order_by
    # Non-nullable join keys avoid an inferred null filter, which would evaluate the expressions twice.
    bitmap_keys = {
        f"_word{i}": f"coalesce({expr}, 0)"
        for i, expr in enumerate([*leading_exprs, f"shiftright({last_expr}, 6)"])
    }
    keyed = with_columns(
        rows, **bitmap_keys, _bit=f"if({counted}, int({last_expr} & 63), NULL)"
    )
    bitmaps = keyed.groupBy(*bitmap_keys).agg(
        *aliased_exprs(_bits="bit_or(coalesce(shiftleft(1L, _bit), 0L))")
    )
    bitmaps = running_total(
        bitmaps, "_through_word", "bit_count(_bits)", list(bitmap_keys)
    )
    id_expr = "_through_word - bit_count(shiftrightunsigned(_bits, _bit)) + 1"
    joined = keyed.join(broadcast_if_small(bitmaps), list(bitmap_keys))
    return joined.select(
        *map(identifier, rows.columns), *aliased_exprs(**{name: id_expr})
    )


def sort_and_number(
    rows: DataFrame,
    total_rows: int,
    name: str,
    order_by: Sequence[str] = ("src_row",),
    counted: str = "true",
) -> DataFrame:
    """Assign ids like `assign_ids`, and also sort the rows into balanced range partitions with one shuffle.

    Row counts per block of consecutive positions determine each block's partition and id offset.
    Block size grows with `total_rows`, so that the block counts stay small enough to broadcast.
    """
    *leading_exprs, last_expr = order_by
    block_bits = max((total_rows // _BLOCKS).bit_length(), _MIN_BLOCK_BITS)
    block_exprs = [*leading_exprs, f"shiftright({last_expr}, {block_bits})"]
    block_keys = {
        f"_block{i}": f"coalesce({expr}, 0)" for i, expr in enumerate(block_exprs)
    }
    keyed = with_columns(rows, **block_keys, _counted=f"if({counted}, 1L, 0L)")
    blocks = keyed.groupBy(*block_keys).agg(
        *aliased_exprs(_rows="count(*)", _ids="sum(_counted)")
    )
    for count_column in ("_rows", "_ids"):
        blocks = running_total(
            blocks, f"{count_column}_through", count_column, list(block_keys)
        )

    num_partitions = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        (total_rows >> block_bits) + 1,
    )
    partition_id = f"least(int((_rows_through - _rows) / {max(total_rows, 1)} * {num_partitions}), {num_partitions - 1})"
    blocks = blocks.select(
        *block_keys, *aliased_exprs(_task=partition_id, _earlier="_ids_through - _ids")
    )
    partitioned = keyed.join(
        broadcast_if_small(blocks), list(block_keys)
    ).repartitionById(num_partitions, col("_task"))
    window = _cumulative_window(["_task"], order_by)
    id_expr = when(
        col("_counted") == 1,
        F.min("_earlier").over(window) + F.sum("_counted").over(window),
    )
    return partitioned.select(*map(identifier, rows.columns), id_expr.alias(name))


def running_total(
    rows: DataFrame, name: str, amount: str, order_by: Sequence[str]
) -> DataFrame:
    """Add the inclusive cumulative sum of `amount`, ordered by integer expressions that form a unique key."""
    tier_exprs = [
        f"shiftright(bigint({expr}), {bits})"
        for expr in order_by
        for bits in _TIER_BITS
    ]
    tier_keys = {f"_tier{depth}": expr for depth, expr in enumerate(tier_exprs)}
    staged = materialise_unless_small(rows)
    if is_small(staged):
        return staged.withColumn(
            name, F.sum(F.expr(amount)).over(_cumulative_window([], order_by))
        )
    totals = _with_running_total(
        with_columns(staged, **tier_keys, _amount=amount), list(tier_keys)
    )
    return totals.select(*map(identifier, rows.columns), col("_total").alias(name))


def _with_running_total(rows: DataFrame, tier_keys: list[str]) -> DataFrame:
    """Add `_total`: the running total within a block plus the recursively computed total of preceding blocks."""
    if len(tier_keys) == 1 or is_small(rows):
        return rows.withColumn(
            "_total", F.sum("_amount").over(_cumulative_window([], tier_keys))
        )
    *block_keys, sort_key = tier_keys
    blocks = materialise_unless_small(
        rows.groupBy(*block_keys).agg(F.sum("_amount").alias("_amount"))
    )
    offsets = _with_running_total(blocks, block_keys).select(
        *block_keys, *aliased_exprs(_earlier="_total - _amount")
    )
    return (
        rows.withColumn(
            "_total", F.sum("_amount").over(_cumulative_window(block_keys, [sort_key]))
        )
        .join(broadcast_if_small(offsets), block_keys)
        .withColumn("_total", F.expr("_total + _earlier"))
    )


def _cumulative_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*map(F.expr, order_by))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
