"""Jobs that read and verify deliveries of the seven CSV files.

The data directory may contain a `csv_record` table, the files of a single delivery, or one numbered
subdirectory per delivery. It may also be the output directory of a job that wrote CSV tables.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arpent.errors import VerificationError
from arpent.model import EXPECTED_PERIOD, TABLES_BY_NAME, Period, Table
from arpent.operators import deliveries, verification
from arpent.registry import job
from arpent.session import run_concurrently
from arpent.sources import csv_files
from arpent.sources.scratch import materialise, materialise_unless_small
from arpent.sources.store import Store


@job
def read_clean_csv(
    spark: SparkSession, data_dir: str, table: str = "bien"
) -> DataFrame:
    """Read a table's CSV files as strings using each file's header, preserving leading zeros and literal NA."""
    table_spec = TABLES_BY_NAME[table]
    return read_table_cells(spark, data_dir, table_spec).select(
        "delivery_id", "line_no", *table_spec.columns, "ragged"
    )


@job
def load_typed(spark: SparkSession, data_dir: str, table: str = "vente") -> DataFrame:
    """Cast a table's delivered values to their declared types and count the cast failures per record."""
    table_spec = TABLES_BY_NAME[table]
    typed_df = deliveries.cast_cells(
        read_table_cells(spark, data_dir, table_spec), [table_spec]
    )
    return typed_df.select("delivery_id", "line_no", *table_spec.columns, "bad_cells")


@job
def check_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every delivery has all seven files, each with exactly the model's columns in order."""
    files_df = deliveries.list_files(csv_files.read_records(spark, data_dir))
    return files_df.selectExpr(
        "delivery_id",
        "table_name",
        "problem",
        "array_join(header, ';') AS found_columns",
    )


@job
def check_duplicated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank primary keys and all occurrences of duplicate keys in each delivered file."""
    records_df = csv_files.read_records(spark, data_dir)
    files_df = materialise(deliveries.list_files(records_df).drop("csv_rows"))
    return verification.duplicated_rows(
        files_df, deliveries.read_cells(records_df, files_df)
    )


@job
def verify_clean_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected_rows: Mapping[str, int] | None = None,
    period: Period = EXPECTED_PERIOD,
    strict: bool = False,
) -> DataFrame:
    """Validate layout, row counts, keys, referential integrity, PII, period and types; return a verdict per delivery.

    Writes `row_counts` (CSV), `report` (text) and the `errors` table. With `strict`, raises after writing if
    any errors were found. `expected_rows` applies to directories of files, which declare no row counts.
    """
    records_df = csv_files.read_records(spark, data_dir, expected_rows)
    files_df = materialise(deliveries.list_files(records_df))
    store = Store.for_job(spark, output_dir, "verify_clean_files")
    errors_df = store.write(
        "errors",
        verification.find_errors(
            files_df, deliveries.read_cells(records_df, files_df), period
        ),
    )
    report_writers = [
        partial(
            csv_files.write_rows,
            verification.volume_report(files_df),
            store.reserve("row_counts"),
        ),
        partial(
            verification.text_report(files_df, errors_df).write.text,
            store.reserve("report"),
        ),
    ]
    run_concurrently(spark, report_writers)
    store.commit()
    if strict and not errors_df.isEmpty():
        raise VerificationError(
            f"{errors_df.count()} errors were found; see {store.path('report')}"
        )
    return verification.build_verdicts(files_df, errors_df)


def read_table_cells(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table from all deliveries as strings, without parsing the other tables' files."""
    records_df = csv_files.read_records(spark, data_dir).filter(
        f"file_name = '{table.file_name}'"
    )
    return deliveries.read_cells(
        records_df,
        materialise_unless_small(deliveries.read_headers(records_df)),
        [table],
    )
