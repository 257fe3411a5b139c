"""Independent DuckDB implementations of the scalar expressions, used by the jobs' companion `*_sql` modules."""

_SPACE = r"[\t-\r\x{85}\p{Z}]"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim_whitespace(cell: str) -> str:
    return f"regexp_replace({cell}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def present(cell: str) -> str:
    return f"nullif(regexp_replace({trim_whitespace(cell)}, '^(?i:nan|none|nat)$', ''), '')"


def cleaned(cell: str) -> str:
    return rf"regexp_replace({present(cell)}, '^([0-9]+)\.0$', '\1')"


def padded(cell: str, width: int) -> str:
    return _let(
        cleaned(cell),
        f"if(regexp_full_match(v, '[0-9]+') AND length(v) < {width}, lpad(v, {width}, '0'), v)",
    )


def build_commune_key(department: str, local_code: str) -> str:
    return f"nullif(concat({padded(department, 2)}, {padded(local_code, 3)}), '')"


def normalize_name(text: str) -> str:
    return f"upper(regexp_replace({trim_whitespace(text)}, '{_SPACE}+', ' ', 'g'))"


def to_integer(cell: str) -> str:
    return f"try_cast(trunc({parse_decimal(_normalize_number_text(cell), 'DECIMAL(38, 18)')}) AS BIGINT)"


def to_decimal(cell: str, decimal_type: str) -> str:
    return parse_decimal(_normalize_number_text(cell), decimal_type)


def parse_decimal(text: str, decimal_type: str) -> str:
    return f"try_cast(regexp_extract({text}, '^{_NUMBER}$') AS {decimal_type})"


def to_date(cell: str) -> str:
    candidates = [
        _parse_with_format(r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
        _parse_with_format(r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d"),
        _parse_with_format(r"\d{8}", "%Y%m%d"),
        *_parse_day_month_variants(),
    ]
    return _let(_extract_date_text(cell), f"coalesce({', '.join(candidates)})")


def is_ambiguous_date(cell: str) -> str:
    return _let(
        _extract_date_text(cell),
        f"coalesce({' <> '.join(_parse_day_month_variants())}, false)",
    )


def divide_rounded(numerator: str, denominator: str, precision: int = 20) -> str:
    """Divide using integer arithmetic, rounding half away from zero to two decimal places."""
    num, den = (
        f"(({operand})::DECIMAL(32, 4) * 10000)::HUGEINT"
        for operand in (numerator, denominator)
    )
    hundredths = f"sign({num}) * sign({den}) * ((200 * abs({num}) + abs({den})) // nullif(2 * abs({den}), 0))"
    return f"(({hundredths})::DECIMAL(34, 0) * 0.01)::DECIMAL({precision}, 2)"


def _let(value: str, body: str) -> str:
    """Evaluate `body` with `v` bound to `value`."""
    return f"list_transform([{value}], lambda v: {body})[1]"


def _normalize_number_text(cell: str) -> str:
    return f"translate({cleaned(cell)}, ', ', '.')"


def _extract_date_text(cell: str) -> str:
    return f"regexp_extract({cleaned(cell)}, '^[^ T]*')"


def _parse_with_format(pattern: str, fmt: str) -> str:
    timestamp = f"try_strptime(v, '{fmt}')"
    return f"if(regexp_full_match(v, '{pattern}') AND year({timestamp}) > 0, {timestamp}::DATE, NULL)"


def _parse_day_month_variants() -> list[str]:
    return [
        _parse_with_format(r"\d\d?/\d\d?/\d{4}", fmt)
        for fmt in ("%m/%d/%Y", "%d/%m/%Y")
    ]
