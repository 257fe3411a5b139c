"""Read and write the exchange format: semicolon-delimited UTF-8 CSV with a byte order mark and header in every file.

A table `bien` is stored as the file `bien.csv`, or as a folder of that name containing part files.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from arpent.errors import MissingInputError
from arpent.frames import broadcast_if_small, in_order, aliased_exprs, with_columns
from arpent.functions.records import BYTE_ORDER_MARK, parse_header
from arpent.model import EXPECTED_ROWS, TABLES, Model, Table
from arpent.session import run_concurrently
from arpent.sources import files, tables
from arpent.sources.csv_records import DIALECT, FoundRecords, find_records
from arpent.sources.scratch import materialise
from arpent.sources.store import Store

# The entry of a job's output folder that holds its seven CSV tables.
CSV_ENTRY = "csv"
RECORD_TABLE = "csv_record"
RECORD_SCHEMA = "delivery_id bigint, file_name string, line_no bigint, record_text string, announced_rows bigint"

# Cap the size of part files, because each is read back by a single task.
_MAX_RECORDS_PER_PART = 2_000_000


def write_rows(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write rows to a new folder in the exchange format. The header is written even if there are no rows."""
    first_column = rows.columns[0]
    writer = rows.withColumnRenamed(
        first_column, BYTE_ORDER_MARK + first_column
    ).write.partitionBy(*partition_by)
    writer.options(maxRecordsPerFile=_MAX_RECORDS_PER_PART).csv(
        path,
        header=True,
        emptyValue="",
        dateFormat="yyyy-MM-dd",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **DIALECT,
    )


def write_tables(model: Model, folder: str, in_key_order: bool = False) -> None:
    """Write the seven tables to a new folder as CSV, keeping only the model's columns.

    If a table has a `run` column, whose values identify ordered key ranges, it is sorted by key without a
    shuffle: the output is partitioned by run and the part files are numbered in run order.
    """

    def write_table(table: Table) -> None:
        source_df = model[table.name]
        path = f"{folder}/{table.file_name}"
        output_df = source_df.select(*table.columns)
        if in_key_order and "run" in source_df.columns and not source_df.isEmpty():
            write_rows(
                source_df.select(*table.columns, "run").sortWithinPartitions(
                    "run", table.key
                ),
                path,
                "run",
            )
            files.flatten_partitions(source_df.sparkSession, path)
        else:
            write_rows(
                in_order(output_df, table.key) if in_key_order else output_df, path
            )

    run_concurrently(
        model["vente"].sparkSession, [partial(write_table, table) for table in TABLES]
    )


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table written by `write_tables`, with all columns as strings. For external files, see `read_records`."""
    schema = ", ".join(f"{name} string" for name in table.columns)
    return spark.read.csv(
        f"{folder}/{table.file_name}", schema, header=True, multiLine=True, **DIALECT
    )


def read_records(
    spark: SparkSession, data_dir: str, expected_rows: Mapping[str, int] | None = None
) -> DataFrame:
    """Read raw delivery records from the folder's `csv_record` table, its CSV files, or a job's CSV output there.

    Top-level files belong to delivery 1; a numbered subfolder holds the delivery with that ID. CSV files don't
    declare their row counts, so `announced_rows` comes from `expected_rows`, falling back to the counts recorded
    by the writing job and then to the model's defaults.
    """
    if tables.has_table(spark, data_dir, RECORD_TABLE):
        return tables.read_table(spark, data_dir, RECORD_TABLE, RECORD_SCHEMA)
    store = Store(spark, data_dir)
    data_dir = store.path(CSV_ENTRY) if CSV_ENTRY in store else data_dir
    expected_rows = expected_rows or store.notes.get("rows", EXPECTED_ROWS)
    if not any(
        files.any_match(spark, f"{data_dir}/{pattern}")
        for pattern in ("*.csv", "*/*.csv")
    ):
        raise MissingInputError(
            f"No {RECORD_TABLE} table and no CSV files in {data_dir}"
        )

    folder = files.qualify(spark, data_dir)
    found = find_records(spark, folder)
    part_offsets = materialise(_compute_part_offsets(found, folder))
    row_counts_sql = ", ".join(
        f"'{name}.csv', {row_count:d}L" for name, row_count in expected_rows.items()
    )
    return (
        found.records.join(broadcast_if_small(part_offsets), "file")
        .filter("position > 0 OR gives_header")
        .selectExpr(
            "delivery_id",
            "file_name",
            "position + records_before + 1 AS line_no",
            "record_text",
            f"bigint(if(position = 0, map({row_counts_sql})[file_name], NULL)) AS announced_rows",
        )
    )


def _compute_part_offsets(found: FoundRecords, folder: str) -> DataFrame:
    """Return one row per physical file, with the logical file it belongs to and its record offset within that file.

    If the part files have mismatched headers, the table gets no header, so that it fails the layout check.
    """
    parts = with_columns(
        found.records.filter("position = 0").join(found.files, "file"),
        data_records="record_count - 1",
    )

    depth = sum(1 for segment in folder.split("/") if segment)
    entry, child = (
        f"url_decode(get(array_remove(split(path, '/'), ''), {depth + offset}))"
        for offset in (0, 1)
    )
    error_sql = (
        f"raise_error('A delivery folder must be named by its number: ' || {entry})"
    )
    parts = with_columns(
        parts,
        delivery_id=f"if(endswith({entry}, '.csv'), 1L, coalesce(try_cast({entry} AS BIGINT), {error_sql}))",
        file_name=f"if(endswith({entry}, '.csv'), {entry}, {child})",
        header=parse_header("record_text"),
    )
    file_window = Window.partitionBy("delivery_id", "file_name")
    ordered_window = file_window.orderBy("path")
    headers_match = F.min("header").over(file_window) == F.max("header").over(
        file_window
    )
    return parts.select(
        "file",
        "delivery_id",
        "file_name",
        (F.sum("data_records").over(ordered_window) - col("data_records")).alias(
            "records_before"
        ),
        ((row_number().over(ordered_window) == 1) & headers_match).alias(
            "gives_header"
        ),
    )
