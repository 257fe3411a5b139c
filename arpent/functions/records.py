"""SQL expression builders for parsing semicolon-delimited CSV records."""

from arpent.functions.text import matches, trim

SEPARATOR = ";"
BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers avoid backtracking and stack overflows on long fields.
_OPEN_FIELD = '"(?:[^"]++|"")*+'
_QUOTED_FIELD = f'{_OPEN_FIELD}"'


def split_fields(record: str) -> str:
    """Split a CSV record into an array of strings.

    Quoted fields may contain delimiters, line breaks and escaped (doubled) quotes. Malformed quotes are
    treated as literal characters. Unlike `from_csv`, this preserves the field count.
    """
    field_pattern = rf"{_QUOTED_FIELD}(?={SEPARATOR}|\z)|[^{SEPARATOR}]*+"
    fields = f"regexp_extract_all(concat('{SEPARATOR}', {record}), r'{SEPARATOR}({field_pattern})', 1)"
    unquoted = """if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""CASE
        WHEN contains({record}, '"') THEN transform({fields}, field -> {unquoted})
        ELSE split({record}, '{SEPARATOR}')
    END"""


def ends_inside_quotes(text: str) -> str:
    """Check whether a partial record ends inside a quoted field and therefore continues on the next line."""
    complete_fields = rf'(?:{_QUOTED_FIELD}{SEPARATOR}|(?!{_OPEN_FIELD}"?\r*\z)[^{SEPARATOR}]*+{SEPARATOR})*+'
    return f"""(contains({text}, '"') AND {matches(text, complete_fields + _OPEN_FIELD)})"""


def closes_quotes(line: str) -> str:
    """Check whether a continuation line validly closes a quoted field. Return null if it has no unescaped quote."""
    prefixed_line = f"""concat('"', {line})"""
    is_well_formed = rf"{prefixed_line} RLIKE r'\A{_QUOTED_FIELD}(?:{SEPARATOR}|\r*\z)'"
    return f"""if(contains({line}, '"') AND NOT {matches(prefixed_line, _OPEN_FIELD)}, {is_well_formed}, NULL)"""


def parse_header(record: str) -> str:
    """Parse a header record into column names, stripping the byte order mark and surrounding whitespace."""
    names = split_fields(f"replace({record}, '{BYTE_ORDER_MARK}', '')")
    return f"transform({names}, name -> {trim('name')})"
