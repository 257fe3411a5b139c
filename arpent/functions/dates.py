"""SQL expression builders for parsing dates."""

from typing import NamedTuple

from arpent.functions.text import let, matches, trim

_YEAR = "((?!0000)[0-9]{4})"
_MONTH = "(0?[1-9]|1[0-2])"
_DAY = "([0-9]{1,2})"
_TIME = "(?s:[ T].*)?"


class DateFormat(NamedTuple):
    """A date format: a full-match regex and a replacement template that reorders its groups as year-month-day."""

    pattern: str
    iso: str


ISO = DateFormat(f"{_YEAR}-{_MONTH}-{_DAY}{_TIME}", "$1-$2-$3")
YEAR_FIRST = DateFormat(f"{_YEAR}/{_MONTH}/{_DAY}{_TIME}", "$1-$2-$3")
COMPACT = DateFormat(rf"{_YEAR}([0-9]{{2}})([0-9]{{2}})(?:\.0|{_TIME})", "$1-$2-$3")
MONTH_FIRST = DateFormat(f"{_MONTH}/{_DAY}/{_YEAR}{_TIME}", "$3-$1-$2")
DAY_FIRST = DateFormat(f"{_DAY}/{_MONTH}/{_YEAR}{_TIME}", "$3-$2-$1")

DATE_FORMATS = (ISO, YEAR_FIRST, COMPACT, MONTH_FIRST, DAY_FIRST)


def to_date(cell: str, formats: tuple[DateFormat, ...] = DATE_FORMATS) -> str:
    """Parse a date with the first format that succeeds, dropping any time part. Return null if none succeeds.

    With the default formats, '03/04/2020' is 4 March and '13/04/2020' is 13 April.
    """
    parsed = let(
        trim(cell),
        lambda text: f"coalesce({', '.join(_parse_with_format(text, fmt) for fmt in formats)})",
    )
    return (
        f"if({matches(cell, ISO.pattern)}, try_cast({cell} AS DATE), {parsed})"
        if ISO in formats
        else parsed
    )


def is_ambiguous_date(cell: str) -> str:
    """Check whether swapping day and month gives a different valid date. Never returns null."""
    dates_differ = let(
        trim(cell),
        lambda text: f"{_parse_with_format(text, MONTH_FIRST)} <> {_parse_with_format(text, DAY_FIRST)}",
    )
    return f"coalesce(contains({cell}, '/') AND {dates_differ}, false)"


def parse_date(text: str) -> str:
    """Parse a strict yyyy-MM-dd date. Return null for anything else."""
    return f"if({matches(text, _YEAR + '-[0-9]{2}-[0-9]{2}')}, try_cast({text} AS DATE), NULL)"


def _parse_with_format(text: str, fmt: DateFormat) -> str:
    iso_text = rf"regexp_replace({text}, r'\A{fmt.pattern}\z', '{fmt.iso}')"
    return f"if({matches(text, fmt.pattern)}, try_cast({iso_text} AS DATE), NULL)"
