"""Uniform random shuffle into shards of exact sizes, using a hypergeometric communication matrix (Gustedt, 2003).

The stored rows are split into contiguous partitions. The matrix holds the number of rows each partition sends to
each shard, sampled from the distribution of those counts under a uniform shuffle. Each partition is permuted and
split into runs of those lengths, the runs are exchanged, and each shard is permuted again.

Each row's index in both permutations is computed independently. As a result, no task holds a whole partition or
shard in memory, the rows are shuffled once, and their values can't cause skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from arpent.errors import InvalidOptionError
from arpent.frames import aliased_exprs, with_columns
from arpent.llm.columns import (
    PassthroughColumns,
    require_positive,
    struct_sql,
    with_column_once,
)
from arpent.llm.draws import multivariate_hypergeometric, permute_index
from arpent.operators.joins import lookup_join
from arpent.sources.scratch import materialise

PARTITIONS = 16
# Cap the matrix size because it is broadcast. Each cell takes 16 bytes.
MAX_MATRIX_CELLS = 1 << 20


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, partitions: int = PARTITIONS
) -> DataFrame:
    """Assign each row a zero-based `shard` and a gapless zero-based `slot` within it, and sort by both.

    Shard sizes differ by at most one row, with the larger shards first. Rows are assigned regardless of content,
    including nulls, empty texts and duplicates. With fewer rows than shards, some shards are empty.
    The result is deterministic for the same seed and Parquet files. Any other input is first materialised in arrival
    order. `partitions` is the number of matrix rows and must be a power of two; it doesn't limit parallelism.
    """
    require_positive(shards=shards, partitions=partitions)
    if partitions.bit_count() != 1 or partitions * shards > MAX_MATRIX_CELLS:
        raise InvalidOptionError(
            f"partitions must be a power of two, and at most {MAX_MATRIX_CELLS} / shards."
        )
    spark = docs.sparkSession
    passthrough = PassthroughColumns(docs)
    df, num_rows = _with_row_index(passthrough.rows)

    start, end = (
        _partition_offset(partition_expr, num_rows, partitions)
        for partition_expr in ("part", "part + 1")
    )
    df = with_columns(
        df, part=f"((position + 1) * {partitions} - 1) div {max(num_rows, 1)}"
    )
    df = with_column_once(
        df,
        "turn_in_part",
        permute_index(f"position - {start}", f"{end} - {start}", f"{seed}, 1, part"),
    )

    matrix_df = build_communication_matrix(spark, num_rows, partitions, shards, seed)
    run_starts = "aggregate(counts, array(0L), (starts, size) -> array_append(starts, element_at(starts, -1) + size))"
    df = df.join(
        broadcast(
            matrix_df.select("part", "received", *aliased_exprs(run_starts=run_starts))
        ),
        "part",
    )
    df = with_column_once(
        df, "shard", _binary_search_floor("run_starts", "turn_in_part", shards)
    )
    index_in_shard = "received[shard] + turn_in_part - run_starts[shard]"
    shard_size = _shard_size("shard", num_rows, shards)
    df = with_column_once(
        df, "slot", permute_index(index_in_shard, shard_size, f"{seed}, 2, shard")
    )

    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    task_id = f"least(int((shard + slot / {shard_size}) * {num_tasks} / {shards}), {num_tasks - 1})"
    repartitioned_df = df.select(
        *passthrough.rows.columns, "shard", "slot"
    ).repartitionById(num_tasks, expr(task_id))
    return passthrough.restore(
        repartitioned_df.sortWithinPartitions("shard", "slot"), "shard", "slot"
    )


def write_shards(docs: DataFrame, output_dir: str, shards: int, seed: int = 0) -> None:
    """Write shuffled rows to a new Parquet directory partitioned by `shard`. File name order follows slot order."""
    shuffle_into_shards(docs, shards, seed).write.partitionBy("shard").parquet(
        output_dir
    )


def build_communication_matrix(
    spark: SparkSession, num_rows: int, partitions: int, shards: int, seed: int
) -> DataFrame:
    """Return, for each `part`, the row `counts` it sends to the shards and the totals `received` from earlier parts.

    All rows start in one partition, which is repeatedly bisected. Each split samples the left half's counts from
    those of its parent.
    """
    root_columns = aliased_exprs(
        part="id",
        counts=f"transform(sequence(0, {shards - 1}), it -> {_shard_size('it', num_rows, shards)})",
        received=f"array_repeat(0L, {shards})",
    )
    matrix_df = spark.range(1, numPartitions=1).select(*root_columns)
    left_half = struct_sql(part="2 * part", counts="taken", received="received")
    right_half = struct_sql(
        part="2 * part + 1",
        counts="zip_with(counts, taken, (a, b) -> a - b)",
        received="zip_with(received, taken, (a, b) -> a + b)",
    )
    for level_partitions in (2**depth for depth in range(1, partitions.bit_length())):
        start, middle, end = (
            _partition_offset(f"2 * part + {step}", num_rows, level_partitions)
            for step in range(3)
        )
        rng_key = f"{seed}, 0, {level_partitions}, part"
        left_counts = multivariate_hypergeometric(
            "counts", f"{end} - {start}", f"{middle} - {start}", rng_key
        )
        matrix_df = with_column_once(matrix_df, "taken", left_counts).selectExpr(
            f"inline(array({left_half}, {right_half}))"
        )
    return matrix_df


def _with_row_index(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the DataFrame with a zero-based `position` column, and its row count.

    Positions are derived from file metadata, so they are stable across retries.
    """
    parquet_df = df if _is_whole_parquet_scan(df) else materialise(df)
    metadata = parquet_df.metadataColumn("_metadata")
    with_metadata_df = parquet_df.select(
        "*", metadata.file_path.alias("file"), metadata.row_index.alias("row_in_file")
    )
    file_stats_df = with_metadata_df.groupBy("file").agg(
        *aliased_exprs(size="count(*)", distinct_rows="max(row_in_file) + 1")
    )
    # The unpartitioned window is safe: it sees one row per file, and Spark's file listing already holds every file.
    file_stats_df = materialise(
        file_stats_df.withColumn(
            "earlier", F.sum("size").over(Window.orderBy("file")) - col("size")
        )
    )
    num_rows, num_distinct_rows = file_stats_df.agg(
        F.sum("size"), F.sum("distinct_rows")
    ).first()
    if num_rows != num_distinct_rows:
        return _with_row_index(materialise(df))
    joined_df = lookup_join(
        with_metadata_df, file_stats_df.select("file", "earlier"), ["file"]
    )
    return (
        joined_df.select(*df.columns, *aliased_exprs(position="earlier + row_in_file")),
        num_rows or 0,
    )


def _is_whole_parquet_scan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def _partition_offset(partition_expr: str, num_rows: int, partitions: int) -> str:
    return f"(({partition_expr}) * {num_rows}L div {partitions})"


def _shard_size(shard_expr: str, num_rows: int, shards: int) -> str:
    return f"({num_rows // shards}L + int({shard_expr} < {num_rows % shards}))"


def _binary_search_floor(sorted_array: str, value: str, size: int) -> str:
    """Build SQL that binary-searches a sorted array for the index of the last element that is at most `value`."""
    steps = ", ".join(str(2**bit) for bit in reversed(range(size.bit_length())))
    next_index = (
        f"if(get({sorted_array}, place + step) <= {value}, place + step, place)"
    )
    return f"aggregate(array({steps}), 0, (place, step) -> {next_index})"
