"""Parsing and type casting of delivered CSV files.

Every function processes all deliveries together at the record level, so an unusually large delivery
is distributed across the cluster instead of causing skew.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from arpent.frames import aliased_exprs, with_columns
from arpent.functions import dates, numbers
from arpent.functions.records import parse_header, split_fields
from arpent.model import (
    DATE,
    FACT_TABLES,
    INTEGER,
    TABLES,
    TEXT,
    Field,
    Table,
    get_distinct_fields,
)
from arpent.operators import cleaning, joins
from arpent.session import run_concurrently
from arpent.sources.scratch import materialise

FILE_KEY = ["delivery_id", "file_name"]
# Per-record metadata columns that `build_typed_tables` returns alongside the data columns.
RECORD_COLUMNS = [*FILE_KEY, "line_no", "fault", "fields"]
IS_MALFORMED = "(ragged OR bad_cells > 0)"

_IS_DATA_ROW = "line_no > 1 AND record_text <> ''"
_TABLE_NAME = "substring_index(file_name, '.', 1)"


def read_headers(records: DataFrame) -> DataFrame:
    """Return one row per file that has a header, with its column names as `header` and its `announced_rows`."""
    return records.filter("line_no = 1").select(
        *FILE_KEY, "announced_rows", *aliased_exprs(header=parse_header("record_text"))
    )


def list_files(records: DataFrame) -> DataFrame:
    """List each delivery's seven expected files with their `header`, `csv_rows` and any layout `problem`."""
    counts = records.groupBy(*FILE_KEY).agg(
        *aliased_exprs(csv_rows=f"count_if({_IS_DATA_ROW})")
    )
    model_files = f"collect_list(struct(file_name, csv_rows)) FILTER (WHERE {_is_file_of(TABLES)})"
    layout_error = f"""CASE
        WHEN found[file_name] IS NULL THEN 'missing_file'
        WHEN header = {_expected_header()} THEN NULL
        WHEN sort_array(header) = sort_array({_expected_header()}) THEN 'wrong_order'
        ELSE 'wrong_columns'
    END"""
    return (
        counts.groupBy("delivery_id")
        .agg(*aliased_exprs(found=f"map_from_entries({model_files})"))
        .withColumn("file_name", explode(lit([table.file_name for table in TABLES])))
        .join(read_headers(records), FILE_KEY, "left")
        .select(
            *FILE_KEY,
            "header",
            "announced_rows",
            *aliased_exprs(
                table_name=_TABLE_NAME,
                csv_rows="coalesce(found[file_name], 0)",
                problem=layout_error,
            ),
        )
    )


def read_cells(
    records: DataFrame, headers: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Parse the data records of `tables` into one DataFrame of string columns, using each file's own header.

    Values are untrimmed; empty and missing ones are null. `ragged` flags a record whose field count differs from
    its header's, `sound_layout` flags a header that exactly matches the schema, and `fields` holds the record
    truncated to the header's width. The records aren't shuffled as long as `headers` is known to be small.
    """
    index_exprs = {}
    for field in get_distinct_fields(tables):
        has_field = _is_file_of(
            [table for table in tables if field.name in table.columns]
        )
        index_exprs[f"{field.name}_place"] = (
            f"if({has_field}, int(array_position(header, '{field.name}')) - 1, -1)"
        )
    layouts = headers.filter(_is_file_of(tables)).select(
        *FILE_KEY,
        *aliased_exprs(
            width="array_size(header)",
            sound_layout=f"header = {_expected_header()}",
            **index_exprs,
        ),
    )
    data_rows = records.filter(f"{_IS_DATA_ROW} AND {_is_file_of(tables)}")
    with_layout = joins.lookup_join(data_rows, layouts, FILE_KEY, "left")
    return with_columns(with_layout, fields=split_fields("record_text")).select(
        *FILE_KEY,
        "line_no",
        "sound_layout",
        *aliased_exprs(
            table_name=_TABLE_NAME,
            ragged="size(fields) <> coalesce(width, 0)",
            fields="slice(fields, 1, width)",
            **{
                field.name: f"nullif(get(fields, {field.name}_place), '')"
                for field in get_distinct_fields(tables)
            },
        ),
    )


def cast_cells(cells: DataFrame, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Cast string columns to their schema types. Values that fail to parse become null and count in `bad_cells`."""
    fields = get_distinct_fields(tables)
    non_null_count = (
        " + ".join(
            f"int({field.name} IS NOT NULL)" for field in fields if field.type != TEXT
        )
        or "0"
    )
    trimmed = with_columns(
        cleaning.blanks_to_null(cells, [field.name for field in fields]),
        filled_cells=non_null_count,
    )
    typed = with_columns(trimmed, **{field.name: _parse(field) for field in fields})
    return with_columns(typed, bad_cells=f"filled_cells - ({non_null_count})").drop(
        "filled_cells"
    )


def build_typed_tables(records: DataFrame, headers: DataFrame) -> dict[str, DataFrame]:
    """Materialise and return each table's typed records from the files whose header exactly matches the schema.

    A record's `fault` is 'ragged', 'bad_cell' or null, and only malformed records keep their raw `fields`. Properties
    and sales are each scanned separately to keep their rows narrow; the dimension tables share a third scan.
    """

    def materialise_group(tables: Sequence[Table]) -> DataFrame:
        typed = with_columns(
            cast_cells(
                read_cells(records, headers, tables).filter("sound_layout"), tables
            ),
            fault="CASE WHEN ragged THEN 'ragged' WHEN bad_cells > 0 THEN 'bad_cell' END",
            fields=f"if({IS_MALFORMED}, fields, NULL)",
        )
        return materialise(
            typed.select(
                *RECORD_COLUMNS, *(field.name for field in get_distinct_fields(tables))
            )
        )

    table_groups = [
        [table for table in TABLES if table not in FACT_TABLES],
        *([table] for table in FACT_TABLES),
    ]
    group_dfs = run_concurrently(
        records.sparkSession,
        [partial(materialise_group, tables) for tables in table_groups],
    )
    return {
        table.name: df.filter(_is_file_of([table])).select(
            *table.columns, *RECORD_COLUMNS
        )
        for tables, df in zip(table_groups, group_dfs)
        for table in tables
    }


def _is_file_of(tables: Sequence[Table]) -> str:
    return f"file_name IN ({', '.join(repr(table.file_name) for table in tables)})"


def _expected_header() -> str:
    branches = (
        f"WHEN '{table.file_name}' THEN array({', '.join(map(repr, table.columns))})"
        for table in TABLES
    )
    return f"CASE file_name {' '.join(branches)} END"


def _parse(field: Field) -> str:
    if field.type == TEXT:
        return field.name
    if field.type == INTEGER:
        return numbers.parse_integer(field.name)
    if field.type == DATE:
        return dates.parse_date(field.name)
    return numbers.parse_decimal(field.name, field.type)
