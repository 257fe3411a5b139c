"""SQL expression builders for cleaning strings and codes."""

from collections.abc import Callable, Iterable

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Case-insensitive null tokens from spreadsheet exports. `_may_need_cleaning` relies on them all starting with N.
NULL_TOKENS = ("nan", "none", "nat")
_NULL_TOKEN_PATTERN = f"(?i:{'|'.join(NULL_TOKENS)})?"

REGION_WIDTH = 2
DEPARTMENT_WIDTH = 2
LOCAL_CODE_WIDTH = 3
COMMUNE_KEY_WIDTH = 5
POSTCODE_WIDTH = 5


def identifier(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a Java regular expression."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def has_only_digits(text: str) -> str:
    """Check whether a string is empty or contains only the digits 0-9. Cheaper than a regex."""
    return f"(trim(LEADING '0123456789' FROM {text}) = '')"


def let(value: str, build_expr: Callable[[str], str]) -> str:
    """Bind `value` to a variable so it is evaluated once, however often `build_expr` references it.

    Callers handle clean values on a codegen fast path and use `let`, which Spark interprets, for rare dirty values.
    Inlining the expressions for every column of a sheet would generate a method too large for the JVM to compile.
    """
    return f"transform(array({value}), it -> {build_expr('it')})[0]"


def trim(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. Spark's built-in `trim` only strips ASCII spaces."""
    return f"btrim({text}, '{WHITE_SPACE}')"


def trim_cell(cell: str) -> str:
    """Trim like `trim`, with a fast path for columns whose values are mostly trimmed already."""
    return f"if({_may_need_cleaning(cell)}, {trim(cell)}, {cell})"


def has_text(cell: str) -> str:
    """Check whether a value contains a non-whitespace character. Return null for null input."""
    return rf"({cell} RLIKE r'\P{{IsWhite_Space}}')"


def is_missing(cell: str) -> str:
    """Check whether a value is null, empty or a null token after trimming."""
    return f"coalesce({matches(trim(cell), _NULL_TOKEN_PATTERN)}, true)"


def blank_to_null(cell: str) -> str:
    """Trim a value, returning null if the result is empty or a null token."""
    return (
        f"if({_may_need_cleaning(cell)}, {let(trim(cell), _null_if_missing)}, {cell})"
    )


def clean_text(cell: str) -> str:
    """Clean like `blank_to_null` and strip the '.0' that spreadsheets append to integers: '12.0' becomes '12'."""

    def clean(text: str) -> str:
        return f"if({matches(text, r'[0-9]++\.0')}, substring_index({text}, '.', 1), {_null_if_missing(text)})"

    return f"if({_may_need_cleaning(cell)} OR endswith({cell}, '.0'), {let(trim(cell), clean)}, {cell})"


def pad_code(cell: str, width: int) -> str:
    """Clean a code and zero-pad it to `width`. Longer or non-numeric codes are neither padded nor truncated."""

    def pad(code: str, fallback: str) -> str:
        is_short_number = (
            f"octet_length({code}) BETWEEN 1 AND {width} AND {has_only_digits(code)}"
        )
        return f"if({is_short_number}, lpad({code}, {width}, '0'), {fallback})"

    return pad(cell, let(clean_text(cell), lambda code: pad(code, code)))


def build_commune_key(department: str, local_code: str) -> str:
    """Concatenate the zero-padded department and local codes. Return an empty string if both are missing."""
    return f"concat_ws('', {pad_code(department, DEPARTMENT_WIDTH)}, {pad_code(local_code, LOCAL_CODE_WIDTH)})"


def normalize_name(text: str) -> str:
    """Normalize a name for comparison: trim, uppercase and collapse whitespace. Accents are preserved."""
    collapsed = rf"regexp_replace({trim(text)}, r'\p{{IsWhite_Space}}+', ' ')"
    is_clean = f"{matches(text, '(?! )[ -~]*+(?<! )')} AND NOT contains({text}, '  ')"
    return f"upper(if({is_clean}, {text}, {collapsed}))"


def fingerprint(values: Iterable[str]) -> str:
    """Compute a null-safe SHA-256 digest of the values, for use as a compact key in shuffles and streaming state."""
    return f"unhex(sha2(to_json(array({', '.join(f'string({value})' for value in values)})), 256))"


def _null_if_missing(text: str) -> str:
    return f"if({matches(text, _NULL_TOKEN_PATTERN)}, NULL, {text})"


def _may_need_cleaning(cell: str) -> str:
    """Cheaply rule out most clean values: those with visible ASCII at both ends and no leading 'n' or 'N'."""
    first_char_check = f"{cell} < '!' OR {cell} > '~' OR startswith({cell}, 'n') OR startswith({cell}, 'N')"
    return f"({first_char_check} OR substr(binary({cell}), -1) NOT BETWEEN binary('!') AND binary('~'))"
