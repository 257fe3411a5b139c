"""Column-level cleaning. All transformations are shuffle-free and also work on streaming DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from arpent.frames import require_columns, with_columns
from arpent.functions import dates, numbers, text
from arpent.functions.text import identifier
from arpent.sheets import PROVENANCE_COLUMNS


def is_blank_row(sheet: DataFrame) -> str:
    """Return a SQL predicate testing whether all of a row's columns are null, ignoring provenance columns."""
    data_columns = [name for name in sheet.columns if name not in PROVENANCE_COLUMNS]
    return (
        "("
        + " AND ".join(f"{identifier(column)} IS NULL" for column in data_columns)
        + ")"
    )


def drop_blank_rows(sheet: DataFrame) -> DataFrame:
    """Drop rows whose data columns are all null. Empty strings and whitespace don't count as null."""
    return sheet.filter(f"NOT {is_blank_row(sheet)}")


def select_allowed_columns(df: DataFrame, allowed: Sequence[str]) -> DataFrame:
    """Select only allowlisted columns, so that a PII column can't leak under a new name."""
    return require_columns(df, allowed, "The input").select(*map(identifier, allowed))


def clean_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim, replace missing-value markers with null, and strip the '.0' that spreadsheets add to integers."""
    return _transform_columns(df, columns, text.clean_text)


def blanks_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim and replace missing-value markers with null, leaving number formatting unchanged."""
    return _transform_columns(df, columns, text.blank_to_null)


def pad_codes(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Left-pad all-digit codes with zeros to each column's width."""
    return with_columns(
        df, **{name: text.pad_code(identifier(name), widths[name]) for name in widths}
    )


def coerce_integers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse raw values as integers. Non-numeric values become null."""
    return _transform_columns(df, columns, numbers.to_integer)


def coerce_decimals(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse raw values as the given decimal types, with a scale of 2. Invalid values become null."""
    return with_columns(
        df,
        **{name: numbers.to_decimal(identifier(name), types[name]) for name in types},
    )


def coerce_dates(
    df: DataFrame,
    columns: Iterable[str],
    formats: tuple[dates.DateFormat, ...] = dates.DATE_FORMATS,
) -> DataFrame:
    """Parse raw values as dates using the first matching format. Values that match none become null."""
    return _transform_columns(
        df, columns, lambda column: dates.to_date(column, formats)
    )


def compose_commune_key(
    df: DataFrame, department_col: str, local_code_col: str
) -> DataFrame:
    """Add `id_commune` from a department and a local code; it is null only if both are missing."""
    with_key = with_columns(
        df,
        id_commune=text.build_commune_key(
            identifier(department_col), identifier(local_code_col)
        ),
    )
    return with_columns(with_key, id_commune="nullif(id_commune, '')")


def split_commune_key(df: DataFrame, key_col: str) -> DataFrame:
    """Add the zero-padded full key as `id_commune`, and its last three characters as `code_commune`."""
    padded = with_columns(
        df, id_commune=text.pad_code(identifier(key_col), text.COMMUNE_KEY_WIDTH)
    )
    return with_columns(
        padded, code_commune=f"right(id_commune, {text.LOCAL_CODE_WIDTH})"
    )


def _transform_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[str], str]
) -> DataFrame:
    return with_columns(df, **{name: transform(identifier(name)) for name in columns})
