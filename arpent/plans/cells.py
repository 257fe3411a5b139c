"""Jobs that run individual cleaning steps on the source sheets and report data quality issues that cleaning would mask."""

from pyspark.sql import DataFrame, SparkSession

from arpent.frames import with_columns
from arpent.functions.dates import is_ambiguous_date
from arpent.operators import cleaning, sheet_quality
from arpent.operators.normalise import (
    CODE_CELLS,
    DATE_CELLS,
    DECIMAL_CELLS,
    INTEGER_CELLS,
    TEXT_CELLS,
)
from arpent.registry import job
from arpent.sheets import BUYER_CELL, CENSUS, DIRECTORY, SALES
from arpent.sources.store import Store
from arpent.sources.tables import read_sheet

_INGESTION_COLUMNS = ("src_file", "received_at")


@job
def minimise_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a shareable copy of the raw sales, keeping only non-blank rows and allowed columns, with values unchanged."""
    sales_df = cleaning.drop_blank_rows(read_sheet(spark, data_dir, SALES))
    store = Store.for_job(spark, output_dir, "minimise_sales")
    minimised_df = store.write(
        "sales", cleaning.select_allowed_columns(sales_df, ["src_row", *SALES.cells])
    )
    store.commit()
    return minimised_df


@job
def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-blank sales rows with their source file and ingestion time."""
    return cleaning.drop_blank_rows(
        read_sheet(spark, data_dir, SALES, *_INGESTION_COLUMNS)
    ).select("src_row", *_INGESTION_COLUMNS)


@job
def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove padding, null placeholders and spreadsheet '.0' suffixes from the free-text sales columns."""
    return cleaning.clean_text(
        _read_sales_cells(spark, data_dir, *TEXT_CELLS), TEXT_CELLS
    )


@job
def blanks_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the free-text sales columns and convert blanks to null as a database load does, keeping any '.0' suffix."""
    return cleaning.blanks_to_null(
        _read_sales_cells(spark, data_dir, *TEXT_CELLS), TEXT_CELLS
    )


@job
def pad_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad each sale's geographic and postal codes and build its municipality key."""
    keyed_df = cleaning.compose_commune_key(
        _read_sales_cells(spark, data_dir, *CODE_CELLS),
        "code_departement",
        "code_commune",
    )
    return cleaning.pad_codes(keyed_df, CODE_CELLS)


@job
def compose_commune_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each census row's municipality key from its department and local codes."""
    census_df = read_sheet(spark, data_dir, CENSUS).select(
        "src_row", "coddep", "codcom"
    )
    return cleaning.compose_commune_key(census_df, "coddep", "codcom")


@job
def split_commune_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad each directory row's municipality key and extract the trailing local code."""
    return cleaning.split_commune_key(
        read_sheet(spark, data_dir, DIRECTORY).select("src_row", "com_code"), "com_code"
    )


@job
def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw sales count and number columns as integers, returning null for non-numeric values."""
    return cleaning.coerce_integers(
        _read_sales_cells(spark, data_dir, *INTEGER_CELLS), INTEGER_CELLS
    )


@job
def coerce_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw sales price and area columns as exact decimals with a scale of 2."""
    return cleaning.coerce_decimals(
        _read_sales_cells(spark, data_dir, *DECIMAL_CELLS), DECIMAL_CELLS
    )


@job
def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sale dates, flagging those whose day and month could be swapped as `ambiguous`."""
    flagged_df = with_columns(
        _read_sales_cells(spark, data_dir, *DATE_CELLS),
        ambiguous=is_ambiguous_date("date_mutation"),
    )
    return cleaning.coerce_dates(flagged_df, DATE_CELLS)


@job
def resolve_ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use ingestion time to resolve ambiguous sale dates such as 03/04/2020, which preparation parses month-first."""
    return sheet_quality.settle_ambiguous_dates(
        read_sheet(spark, data_dir, SALES, "received_at")
    )


@job
def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numbers and dates that cleaning silently coerces to null, and report the most frequent invalid value."""
    return sheet_quality.coercion_losses(read_sheet(spark, data_dir, SALES))


@job
def repeated_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate source rows, which preparation would count as separate sales."""
    return sheet_quality.repeated_rows(
        read_sheet(spark, data_dir, SALES, *_INGESTION_COLUMNS)
    )


@job
def buyer_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported values that contain the buyer's name and would leak PII even after the buyer column is dropped."""
    return sheet_quality.find_buyer_leaks(
        read_sheet(spark, data_dir, SALES, "src_file", BUYER_CELL)
    )


def _read_sales_cells(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_sheet(spark, data_dir, SALES).select("src_row", *columns)
