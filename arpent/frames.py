"""Shared DataFrame utilities."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arpent.errors import MissingColumnsError
from arpent.sources import files

# Below this size, processing on a single core is faster than shuffling.
TRIVIAL_BYTES = 1024 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_ROW_BYTES = 8


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword name."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions, all evaluated against the input columns."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def struct_array_sql(records: Iterable[Mapping[str, str]]) -> str:
    """Build SQL for an array with one struct per record. Each record maps field names to SQL expressions."""
    structs = (
        ", ".join(f"{sql} AS `{name}`" for name, sql in record.items())
        for record in records
    )
    return f"array({', '.join(f'struct({fields})' for fields in structs)})"


def aggregate_into_rows(
    rows: DataFrame, records: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Return one row per record of aggregate or literal expressions, in a single pass, even for empty input."""
    return rows.agg(*aliased_exprs(records=struct_array_sql(records))).selectExpr(
        "inline(records)"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to bypass Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a file-backed table is its total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Whether the rows fit in one task: they are trivial, or within spark.sql.autoBroadcastJoinThreshold.

    That must hold for their bytes and for their number, since a tiny file can hold any number of repeated rows.
    """
    threshold = _get_broadcast_threshold(rows)
    return estimate_size_bytes(rows) <= threshold and _is_within_row_limit(
        rows, threshold // _MIN_ROW_BYTES
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast a join side if it is small enough; otherwise fall back to a shuffle join.

    If both sides grow with the data and the join key may be skewed, use `arpent.operators.joins` instead.
    """
    return broadcast(rows) if is_small(rows) else shuffle_if_large(rows)


def shuffle_if_large(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join if the planner, which only considers compressed size, would broadcast too many rows."""
    is_underestimated = estimate_size_bytes(rows) <= _get_broadcast_threshold(
        rows
    ) and not is_small(rows)
    return rows.hint("merge") if is_underestimated else rows


def in_order(rows: DataFrame, *keys: str) -> DataFrame:
    """Sort a file-backed DataFrame for writing. Tiny inputs use one partition to avoid sampling and a shuffle."""
    if estimate_size_bytes(rows) <= TRIVIAL_BYTES:
        return rows.coalesce(1).sortWithinPartitions(*keys)
    return rows.orderBy(*keys)


def repartition_if_needed(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by unique `keys` before expensive per-row work if the table scan would leave most cores idle.

    Parquet row groups are not splittable, so a table with few row groups is read by few tasks. Counting rows per
    partition only reads file footers, and is skipped if the table is tiny or large enough to use every core.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if (
        not 2 * TRIVIAL_BYTES
        < estimate_size_bytes(rows)
        < parallelism * _ROW_GROUP_BYTES
    ):
        return rows
    rows_per_partition = [
        count for _, count in rows.groupBy(spark_partition_id()).count().collect()
    ]
    is_skewed = max(rows_per_partition, default=0) * parallelism > 3 * sum(
        rows_per_partition
    )
    return rows.repartition(parallelism, *keys) if is_skewed else rows


def require_columns(
    rows: DataFrame, required_columns: Iterable[str], source: str
) -> DataFrame:
    """Return the DataFrame unchanged, or raise MissingColumnsError listing the missing columns in sorted order."""
    missing = sorted(set(required_columns) - set(rows.columns))
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )
    return rows


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return max(TRIVIAL_BYTES, rows.sparkSession._jconf.autoBroadcastJoinThreshold())


def _is_within_row_limit(rows: DataFrame, limit: int) -> bool:
    """Check the row count against `limit` using the plan's upper bound, falling back to the source Parquet files."""
    max_rows = rows._jdf.queryExecution().optimizedPlan().maxRows()
    if max_rows.isDefined() and max_rows.get() <= limit:
        return True
    row_counts = (
        files.parquet_rows(rows.sparkSession, uri) for uri in rows.inputFiles()
    )
    return all(total <= limit for total in accumulate(row_counts))
