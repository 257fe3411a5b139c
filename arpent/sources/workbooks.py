"""Read XLSX workbooks in parallel into a single table, with cell values as strings."""

from collections.abc import Callable, Iterator
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arpent.errors import ArpentError, MissingColumnsError, MissingInputError
from arpent.frames import broadcast_if_small, with_columns
from arpent.functions.text import literal
from arpent.sheets import BUYER_HEADER, Sheet
from arpent.sources import files, tables, xlsx
from arpent.sources.scratch import materialise, temporary_folder
from arpent.sources.store import Store

# Pickle the reader module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

WORKBOOK_TABLE = "workbook"
WORKBOOK_SCHEMA = "file_id bigint, file_name string, file_bytes binary"

# Cell values treated as null (exact match).
NULL_MARKERS = frozenset(
    ["NA", "N/A", "n/a", "#N/A", "<NA>", "NULL", "null", "NaN", "nan", "None"]
)

_ROWS_PER_BATCH = 10_000

Batches = Iterator[pa.RecordBatch]


class IngestResult(NamedTuple):
    """The rows of the accepted workbooks, and the rejected workbooks with their rejection reasons."""

    rows: DataFrame
    refused: DataFrame


def locate(spark: SparkSession, location: str) -> str:
    """Resolve a location to a single XLSX file, a folder's `workbook` table, or else a glob for its XLSX files."""
    is_file = str(location).endswith(".xlsx")
    if not is_file and tables.has_table(spark, location, WORKBOOK_TABLE):
        return tables.table_path(location, WORKBOOK_TABLE)
    pattern = str(location) if is_file else f"{location}/*.xlsx"
    if not files.any_match(spark, pattern):
        raise MissingInputError(
            f"No {WORKBOOK_TABLE} table and no XLSX files at {location}"
        )
    return pattern


def find_workbooks(spark: SparkSession, location: str) -> DataFrame:
    """Load the workbooks found by `locate`. Files are numbered from 1 in name order."""
    if not locate(spark, location).endswith(".xlsx"):
        return tables.read_table(spark, location, WORKBOOK_TABLE, WORKBOOK_SCHEMA)
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .load(str(location))
    )
    # The unpartitioned window is safe: it only processes paths, which Spark's file listing already holds.
    file_ids = files_df.select(
        "path",
        F.row_number().over(Window.orderBy("path")).cast("bigint").alias("file_id"),
    )
    return files_df.join(broadcast_if_small(materialise(file_ids)), "path").selectExpr(
        "file_id",
        "substring_index(path, '/', -1) AS file_name",
        "content AS file_bytes",
    )


def check_headers(workbooks: DataFrame, sheet: Sheet) -> DataFrame:
    """Validate headers, returning one row per workbook with its `outcome`, sorted `missing_columns` and `has_buyer`."""
    return _decode(workbooks, sheet, with_rows=False).select(
        "file_id", "outcome", "missing_columns", "has_buyer"
    )


def ingest(workbooks: DataFrame, sheet: Sheet, store: Store) -> IngestResult:
    """Decode every workbook once, writing the sheet's required columns and the list of rejected files to `store`.

    All other columns, including the buyer's, are dropped within the task that reads the file.
    """
    rejected_table = f"{sheet.name}_refused"
    store.write_routed(
        _decode(workbooks, sheet, with_rows=True).where(
            "src_row IS NOT NULL OR outcome <> 'ok'"
        ),
        expr(f"if(src_row IS NULL, '{rejected_table}', '{sheet.name}')"),
        {
            sheet.name: ["file_id", "src_row", *sheet.cells],
            rejected_table: ["file_id", "file_name", "outcome", "missing_columns"],
        },
    )
    return IngestResult(store.read(sheet.name), store.read(rejected_table))


def ingest_one(spark: SparkSession, path: str, sheet: Sheet) -> DataFrame:
    """Ingest a single required workbook and return its rows, raising if it is rejected."""
    result = ingest(
        find_workbooks(spark, path), sheet, Store(spark, temporary_folder(spark))
    )
    rejection = result.refused.first()
    if rejection and rejection.missing_columns:
        raise MissingColumnsError(
            f"{rejection.file_name} lacks required columns: {rejection.missing_columns}"
        )
    if rejection:
        raise ArpentError(f"{rejection.file_name} is not a complete XLSX file")
    return result.rows


def _decode(workbooks: DataFrame, sheet: Sheet, with_rows: bool) -> DataFrame:
    """Return one status row (null `src_row`) per workbook and, if `with_rows`, the data rows of valid workbooks."""
    cell_ddl = ", ".join(f"{cell} string" for cell in sheet.cells)
    schema = StructType.fromDDL(
        f"file_id bigint, file_name string, headers array<string>, src_row bigint, {cell_ddl}"
    )
    required_headers = list(sheet.headers.values())

    # Decoding costs far more than shuffling the bytes, so repartition if the scan has fewer partitions than cores.
    workbooks = workbooks.select("file_id", "file_name", "file_bytes")
    parallelism = workbooks.sparkSession.sparkContext.defaultParallelism
    if workbooks.rdd.getNumPartitions() < parallelism:
        workbooks = workbooks.repartition(parallelism, "file_id")
    decoded = workbooks.mapInArrow(
        _make_batch_reader(schema, required_headers, with_rows), schema
    )

    missing_sql = f"sort_array(array_except(array({', '.join(map(literal, required_headers))}), headers))"
    return with_columns(
        decoded,
        outcome=f"if(headers IS NULL, 'unreadable', if(size({missing_sql}) > 0, 'missing_columns', 'ok'))",
        missing_columns=f"nullif(array_join({missing_sql}, ', '), '')",
        has_buyer=f"array_contains(headers, {literal(BUYER_HEADER)})",
    )


def _make_batch_reader(
    schema: StructType, required_headers: list[str], with_rows: bool
) -> Callable[[Batches], Batches]:
    """Build the `mapInArrow` function.

    A file's rows (at most 1,048,576) are buffered as Arrow batches until the whole file has been read successfully.
    """
    row_type = pa.struct(to_arrow_schema(schema))

    def to_batch(rows: tuple[tuple, ...]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    def read_workbook(
        file_id: int, content: bytes
    ) -> tuple[list[str], list[pa.RecordBatch]]:
        rows = iter(xlsx.FirstSheetReader(content))
        first_row_number, first_row = next(rows, (0, {}))
        header_indices = {
            name: index
            for index, name in sorted(first_row.items(), reverse=True)
            if first_row_number == 1
        }
        required_indices = [header_indices.get(header) for header in required_headers]
        should_emit_rows = with_rows and None not in required_indices

        def extract_required_cells(cells: dict[int, str]) -> list[str | None]:
            return [
                None if text in NULL_MARKERS else text
                for text in map(cells.get, required_indices)
            ]

        records = (
            (file_id, None, None, row_number, *extract_required_cells(cells))
            for row_number, cells in rows
            if should_emit_rows and not NULL_MARKERS.issuperset(cells.values())
        )
        return list(header_indices), [
            to_batch(batch_rows) for batch_rows in batched(records, _ROWS_PER_BATCH)
        ]

    def read_batches(batches: Batches) -> Batches:
        for batch in batches:
            for workbook in zip(*batch.columns):
                file_id, file_name, content = (value.as_py() for value in workbook)
                try:
                    headers, data_batches = read_workbook(file_id, content)
                except xlsx.READ_ERRORS:
                    headers, data_batches = None, []
                yield to_batch(
                    (
                        (
                            file_id,
                            file_name,
                            headers,
                            None,
                            *[None] * len(required_headers),
                        ),
                    )
                )
                yield from data_batches

    return read_batches
