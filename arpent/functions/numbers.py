"""SQL expression builders for numbers. Strings are parsed exactly, without floating-point conversion."""

from collections.abc import Mapping

from arpent.functions.text import has_only_digits, let, matches, trim

_NUMBER = r"[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?"
# Fast path: common short formats that a plain cast parses exactly.
_PLAIN_DECIMAL = r"-?[0-9]{1,18}+(?:\.[0-9]{1,18}+)?"
_PLAIN_FRENCH_DECIMAL = "[0-9][0-9 ]{0,17}+,[0-9]{1,18}+"
# Exceeds the precision of every Spark numeric type.
_OVERFLOW_DIGITS = 42


def to_integer(cell: str) -> str:
    """Leniently parse a string as a bigint, truncating toward zero: '1 234' becomes 1234 and '3,9' becomes 3.

    Return null if the value is not numeric or overflows 64 bits.
    """
    text = f"""CASE
        WHEN {cell} IS NULL OR {has_only_digits(cell)} THEN {cell}
        WHEN {matches(cell, _PLAIN_DECIMAL)} THEN substring_index({cell}, '.', 1)
        ELSE {let(_normalize_number_text(trim(cell)), _to_integer_text)}
    END"""
    return f"try_cast({text} AS BIGINT)"


def to_decimal(cell: str, decimal_type: str) -> str:
    """Leniently parse a string as a scale-2 decimal: '165 000,50' becomes 165000.50 and '1,234' becomes 1.23."""
    text = f"""CASE
        WHEN {cell} IS NULL OR {matches(cell, _PLAIN_DECIMAL)} THEN {cell}
        WHEN {matches(cell, _PLAIN_FRENCH_DECIMAL)} THEN {_normalize_number_text(cell)}
        ELSE {let(_normalize_number_text(trim(cell)), _to_decimal_text)}
    END"""
    return f"try_cast({text} AS {decimal_type})"


def parse_integer(text: str) -> str:
    """Parse digits with an optional sign as a bigint. Return null for anything else, including '12.0'."""
    return f"if({has_only_digits(text)} OR {matches(text, '[+-][0-9]++')}, try_cast({text} AS BIGINT), NULL)"


def parse_decimal(text: str, decimal_type: str) -> str:
    """Parse decimal or scientific notation, rounding half away from zero to two decimal places.

    Return null if the value is malformed or overflows `decimal_type`.
    """
    return f"try_cast(if(NOT {matches(text, _PLAIN_DECIMAL)}, {let(text, _to_decimal_text)}, {text}) AS {decimal_type})"


def weighted_sum(
    intercept: float, weights: Mapping[str, float], terms: Mapping[str, str]
) -> str:
    """Compute a linear model's prediction: the intercept plus the weighted sum of the named terms."""
    return (
        "("
        + " + ".join(
            [
                f"{intercept!r}D",
                *(f"{weights[name]!r}D * {terms[name]}" for name in weights),
            ]
        )
        + ")"
    )


def _normalize_number_text(text: str) -> str:
    """Normalize a French-formatted number: remove grouping spaces and replace the decimal comma with a point."""
    return f"replace(replace({text}, ' ', ''), ',', '.')"


def _to_integer_text(number: str) -> str:
    return f"if({matches(number, _NUMBER)}, {_extract_scaled_digits(number, places=0)}, NULL)"


def _to_decimal_text(number: str) -> str:
    return f"if({matches(number, _NUMBER)}, concat({_extract_scaled_digits(number, places=3)}, 'e-3'), NULL)"


def _extract_scaled_digits(number: str, places: int) -> str:
    """Return a number scaled by 10**places and truncated, as a signed digit string.

    Shifting the decimal point in the string is exact and cheap for any length or exponent, whereas
    a cast would round '0.99999999999999999999' up to 1 and try to expand '1e-999999999'.
    """
    digits = rf"regexp_replace({number}, r'\A[-+0.]+|\.|[eE].*', '')"
    exponent = f"coalesce(double(regexp_substr({number}, '(?<=[eE]).+')), 0)"
    fraction_length = rf"length(regexp_extract({number}, r'\.([0-9]*)', 1))"
    target_width = f"length({digits}) + {exponent} - {fraction_length} + {places}"
    clamped_width = f"int(least(greatest({target_width}, 0), {_OVERFLOW_DIGITS}))"
    return f"concat(if(startswith({number}, '-'), '-0', '0'), rpad({digits}, {clamped_width}, '0'))"
