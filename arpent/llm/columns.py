"""SQL expression builders and column helpers shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode_outer

from arpent.errors import InvalidOptionError
from arpent.frames import require_columns

# Word delimiters: either ASCII whitespace or all non-alphanumeric ASCII characters.
ASCII_WHITESPACE = " \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

# The `text` column, with nulls replaced by an empty string.
TEXT = "coalesce(string(text), '')"

# Join key for documents. It is never null and distinguishes different texts that share an id.
DOCUMENT_KEY = {"id_hash": "xxhash64(doc_id)", "text_hash": "xxhash64(text)"}
# Sort key for documents: id with nulls last, then text hash. Requires the `DOCUMENT_KEY` columns.
DOCUMENT_ORDER = "struct(doc_id IS NULL AS lacks_id, doc_id, text_hash)"


class PassthroughColumns:
    """Aliases every column except `required_cols` to avoid name collisions with an operator's working columns."""

    def __init__(self, df: DataFrame, *required_cols: str):
        names = require_columns(df, required_cols, "The input").columns
        required_by_index = {names.index(name): name for name in required_cols}
        self._names = {
            required_by_index.get(i, f"_carried{i}"): name
            for i, name in enumerate(names)
        }
        self.rows = df.toDF(*self._names)

    def restore(
        self, rows: DataFrame, *result_cols: str, **result_exprs: str
    ) -> DataFrame:
        """Select the input columns still in `rows` under their original names, plus the result columns.

        Results are given as column names or SQL expressions. Each replaces any input column of that name, ignoring case.
        """
        results = {name: name for name in result_cols} | result_exprs
        columns, pending = [], dict(results)
        for alias, name in self._names.items():
            if name.lower() in pending:
                columns.append(F.expr(pending.pop(name.lower())).alias(name.lower()))
            elif name.lower() not in results and alias in rows.columns:
                columns.append(col(alias).alias(name))
        return rows.select(
            *columns, *(F.expr(sql).alias(name) for name, sql in pending.items())
        )

    def restore_fields(
        self, rows: DataFrame, struct_col: str, **result_exprs: str
    ) -> DataFrame:
        """Like `restore`, but expand every field of `struct_col` into a result column."""
        fields = {
            name: f"{struct_col}.{name}"
            for name in rows.schema[struct_col].dataType.names
        }
        return self.restore(rows, **fields, **result_exprs)


def require_positive(**options: float) -> None:
    for name, value in options.items():
        if value <= 0:
            raise InvalidOptionError(f"{name} must be above 0, not {value}.")


def bind(body: str, /, **bindings: str) -> str:
    """Wrap `body` in let-style bindings that are each evaluated once. Later bindings can reference earlier ones.

    A column is not enough: the optimiser may inline it into a lambda, which then re-evaluates it for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def with_column_once(rows: DataFrame, name: str, expr: str) -> DataFrame:
    """Add an expensive column while preventing downstream filters and projections from re-evaluating it."""
    return rows.withColumn(name, explode_outer(array(F.expr(expr))))


def struct_sql(**fields: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def total(numbers: str) -> str:
    return f"aggregate({numbers}, 0L, (so_far, number) -> so_far + number)"


def lower_ascii(text: str) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def split_on_whitespace(text: str) -> str:
    """Tokenise on `ASCII_WHITESPACE`. Replacing and then splitting is several times cheaper than a regex."""
    for delimiter in ASCII_WHITESPACE[1:]:
        text = f"replace({text}, chr({ord(delimiter)}), ' ')"
    return f"array_remove(split({text}, ' '), '')"


def split_normalized_words(text: str) -> str:
    """Lowercase A-Z and tokenise on `ASCII_NON_ALPHANUMERIC`."""
    delimiters = "".join(
        f"\\u{ord(character):04x}" for character in ASCII_NON_ALPHANUMERIC
    )
    normalized = f"translate({text}, '{ascii_uppercase}{delimiters}', '{ascii_lowercase}{' ' * len(ASCII_NON_ALPHANUMERIC)}')"
    return f"array_remove(split({normalized}, ' '), '')"


def matched_length(text: str, pattern: str) -> str:
    """Count the characters of `text` covered by matches of `pattern`."""
    return f"bigint(length({text}) - length(regexp_replace({text}, r'{pattern}', '')))"


def merge_spans(spans: str) -> str:
    """Merge adjacent or overlapping spans. Both `start` and the exclusive `end` must be in ascending order."""
    first_spans = (
        "filter(pieces, (piece, i) -> i = 0 OR pieces[i - 1].end < piece.start)"
    )
    last_spans = "filter(pieces, (piece, i) -> i = size(pieces) - 1 OR piece.end < pieces[i + 1].start)"
    return bind(
        f"zip_with({first_spans}, {last_spans}, (a, b) -> {struct_sql(start='a.start', end='b.end')})",
        pieces=spans,
    )
