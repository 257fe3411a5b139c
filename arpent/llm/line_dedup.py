"""Line deduplication: keep only the first occurrence of each run of consecutive lines in the corpus.

Only the hashes and positions of line windows are aggregated. The texts are joined once, to the spans to remove.
"""

from pyspark.sql import DataFrame

from arpent.frames import aliased_exprs, with_columns
from arpent.functions.text import trim
from arpent.llm.columns import (
    DOCUMENT_KEY,
    DOCUMENT_ORDER,
    TEXT,
    PassthroughColumns,
    bind,
    merge_spans,
    require_positive,
    struct_sql,
    total,
)
from arpent.operators.joins import lookup_join
from arpent.sources.scratch import materialise

WINDOW_LINES = 3

_LINES = f"split({TEXT}, '\\n')"
# Key each window by two 64-bit hashes, since a single hash could collide on a large corpus.
_WINDOW_KEY = ["high", "low"]
_WINDOW_POSITION = struct_sql(document=DOCUMENT_ORDER, line="start")


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Remove duplicate runs of `window` consecutive lines from `text`, keeping the first occurrence.

    Windows overlap, and lines are compared after trimming whitespace. Blank lines don't count toward a window and
    are only removed from inside a duplicate one. Occurrences are ordered by `doc_id`, then line number. Adds
    `removed_spans` (merged ranges of removed lines, zero-based with an exclusive `end`) and `n_removed`.

    Texts that are null, empty or shorter than a window are unchanged; a text with all lines removed becomes empty.
    Null IDs sort last, and a hash breaks ties between different texts with the same ID. Rows with the same ID and
    text are treated as one document and get the same result.
    """
    require_positive(window=window)
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed_df = with_columns(passthrough.rows, **DOCUMENT_KEY)
    windows_df = materialise(
        keyed_df.selectExpr(
            "doc_id", *DOCUMENT_KEY, f"inline({_line_windows_sql(window)})"
        )
    )

    # Map-side aggregation and hot-key salting in the join handle skew, however frequent a window is.
    stats_df = windows_df.groupBy(*_WINDOW_KEY).agg(
        *aliased_exprs(first_place=f"min({_WINDOW_POSITION})", times="count(*)")
    )
    first_occurrences_df = materialise(stats_df.filter("times > 1").drop("times"))
    duplicates_df = lookup_join(windows_df, first_occurrences_df, _WINDOW_KEY).filter(
        f"{_WINDOW_POSITION} > first_place"
    )
    sorted_spans = f"sort_array(collect_set({struct_sql(start='start', end='end')}))"
    removed_spans_df = materialise(
        duplicates_df.groupBy(*DOCUMENT_KEY).agg(
            *aliased_exprs(removed_spans=merge_spans(sorted_spans))
        )
    )

    joined_df = lookup_join(keyed_df, removed_spans_df, list(DOCUMENT_KEY), "left")
    return passthrough.restore(
        with_columns(joined_df, removed_spans="coalesce(removed_spans, array())"),
        "removed_spans",
        text=f"if(size(removed_spans) = 0, text, {_remaining_text_sql()})",
        n_removed=total("transform(removed_spans, span -> span.end - span.start)"),
    )


def _line_windows_sql(size: int) -> str:
    """Build SQL for the hash key, start line and exclusive end line of each sliding window in `text`."""
    contents = ", ".join(f"lines[i + {offset}].content" for offset in range(size))
    hashes = {
        name: f"xxhash64({seed}, {contents})" for seed, name in enumerate(_WINDOW_KEY)
    }
    window = struct_sql(
        **hashes, start="lines[i].number", end=f"lines[i + {size - 1}].number + 1"
    )
    numbered_lines = f"transform({_LINES}, (line, i) -> {struct_sql(content=trim('line'), number='i')})"
    return bind(
        f"transform(if(size(lines) < {size}, array(), sequence(0, size(lines) - {size})), i -> {window})",
        lines=f"filter({numbered_lines}, line -> line.content <> '')",
    )


def _remaining_text_sql() -> str:
    removed_indices = (
        "flatten(transform(removed_spans, span -> sequence(span.start, span.end - 1)))"
    )
    remaining_indices = f"array_except(sequence(0, size(lines) - 1), {removed_indices})"
    return bind(
        f"array_join(transform({remaining_indices}, i -> lines[i]), '\\n')",
        lines=_LINES,
    )
