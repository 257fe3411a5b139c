"""Detect record boundaries in CSV files of any size, where quoted fields may contain line breaks.

A task that starts mid-file can't tell whether it is inside quotes, so lines are processed in small chunks. In a simple
chunk every line is a record, which needs no shuffle or sort. A complex chunk (`is_tangled`) is evaluated for both
initial quote states, and the per-chunk results are then combined to determine the actual state.

As in `split_fields`, a quote that isn't properly closed is treated as a literal, so it can't consume later records.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    first,
    lag,
    last,
    lit,
    shiftright,
    when,
)

from arpent.frames import broadcast_if_small, aliased_exprs, with_columns
from arpent.functions.records import SEPARATOR, closes_quotes, ends_inside_quotes
from arpent.sources.scratch import materialise

DIALECT = {
    "sep": SEPARATOR,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}

# Line numbers within a chunk, and within each of its pieces, differ only in this many low-order bits.
_CHUNK_BITS = 14
_PIECE_BITS = 8
_QUOTE_STATES = {"outside": False, "inside": True}


class FoundRecords(NamedTuple):
    """File metadata (`file`, `path`, `record_count`) and raw records (`file`, `position`, `record_text`)."""

    files: DataFrame
    records: DataFrame


def find_records(spark: SparkSession, folder: str) -> FoundRecords:
    """Return all CSV records under a folder, backed by materialised tables.

    A line's position is the number of records that end before it, so all lines of a record share one position.
    """
    lines = materialise(_read_lines(spark, folder))
    chunks = materialise(_build_chunks(lines))
    line_states = materialise(
        _trace_quote_states(
            _join_chunk_lines(chunks.filter("is_tangled"), lines, "closed_later")
        )
    )
    chunk_starts = materialise(_resolve_chunk_starts(chunks, line_states))

    simple_lines = _join_chunk_lines(
        chunk_starts.filter("NOT is_tangled"), lines, "file", "records_before"
    )
    complex_lines = with_columns(
        line_states.join(broadcast_if_small(chunk_starts), "chunk"),
        position="records_before + if(starts_inside, ended_if_inside, ended_if_outside)",
        is_part="if(starts_inside, part_if_inside, part_if_outside)",
    )
    concat_sql = r"btrim(array_join(sort_array(collect_list(struct(block, line, value))).value, '\n'), '\r\n')"
    multiline = materialise(
        complex_lines.filter("is_part")
        .groupBy("file", "position")
        .agg(*aliased_exprs(record_text=concat_sql))
    )
    trim_sql = r"if(startswith(value, '\r') OR endswith(value, '\r'), btrim(value, '\r'), value)"
    single_line = simple_lines.selectExpr(
        "file", "records_before + line - chunk", trim_sql
    ).union(
        complex_lines.filter("NOT is_part AND value <> ''").selectExpr(
            "file", "position", trim_sql
        )
    )
    return FoundRecords(
        chunk_starts.groupBy("file", "path").agg(
            *aliased_exprs(record_count="sum(ends)")
        ),
        multiline.union(single_line),
    )


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines, numbered consecutively per input split (`block`). `is_odd` flags possibly incomplete records."""
    return spark.read.text(
        folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
    ).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
        "value",
        f"{closes_quotes('value')} AS closes",
        f"value = '' OR {ends_inside_quotes('value')} AS is_odd",
    )


def _build_chunks(lines: DataFrame) -> DataFrame:
    """Return one row per `chunk`, identified by its first line number.

    A piece is complex if it has an `is_odd` line, or if a quoted field open at its start would be properly closed.
    Adjacent pieces of the same kind form a chunk, so an occasional embedded line break only affects nearby lines.
    """
    pieces = lines.groupBy("path", "block", shiftright("line", _PIECE_BITS)).agg(
        *aliased_exprs(
            line="min(line)",
            last_line="max(line)",
            is_odd="bool_or(is_odd)",
            closes="min_by(closes, if(closes IS NULL, NULL, line))",
        )
    )
    lookahead = _following_rows_window("path", "block", "line")
    simple_count, complex_count = (
        expr(f"count_if(is_tangled = {flag})").over(lookahead) for flag in (False, True)
    )
    return (
        pieces.withColumn(
            "closed_later", last("closes", ignorenulls=True).over(lookahead)
        )
        .withColumn(
            "is_tangled", expr("is_odd OR coalesce(closes, closed_later, false)")
        )
        .withColumn(
            "others_later",
            when(col("is_tangled"), simple_count).otherwise(complex_count),
        )
        .groupBy(
            "path",
            "block",
            shiftright("line", _CHUNK_BITS),
            "is_tangled",
            "others_later",
        )
        .agg(
            *aliased_exprs(
                chunk="min(line)",
                last_line="max(last_line)",
                closed_later="max_by(closed_later, line)",
            )
        )
        .select("path", "block", "chunk", "last_line", "closed_later", "is_tangled")
    )


def _join_chunk_lines(chunks: DataFrame, lines: DataFrame, *columns: str) -> DataFrame:
    """Join chunks to their lines, keeping the chunk `columns`. Joins on line number, as paths are slow to compare."""
    same_bucket = f"shiftright(line, {_CHUNK_BITS}) = shiftright(chunk, {_CHUNK_BITS})"
    bounds = broadcast_if_small(chunks.select("chunk", "last_line", *columns))
    chunk_lines = lines.join(
        bounds, expr(f"{same_bucket} AND line BETWEEN chunk AND last_line")
    )
    return chunk_lines.select("chunk", "line", "value", "closes", *columns)


def _following_rows_window(partition_by: str, *order_by: str) -> WindowSpec:
    """Return a window over the rows after the current one, in descending order so that the nearest comes last."""
    return (
        Window.partitionBy(partition_by)
        .orderBy(*map(desc, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _trace_quote_states(lines: DataFrame) -> DataFrame:
    """Compute each line's parser state for both initial states of its chunk: outside and inside quotes.

    `open_if_*` marks a field still open after the line, `part_if_*` marks a line of a multiline record, and
    `ended_if_*` counts the records that end before the line. A field stays open only if it is properly closed later.
    """
    closable = coalesce(
        last("closes", True).over(_following_rows_window("chunk", "line")),
        "closed_later",
        lit(False),
    )
    transitions = with_columns(
        lines.select("chunk", "line", "value", closable.alias("closable")),
        open_if_outside="closable AND " + ends_inside_quotes("value"),
        open_if_inside="closable AND " + ends_inside_quotes("""concat('"', value)"""),
    )
    chunk_window = Window.partitionBy("chunk").orderBy("line")
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    state_columns = {}
    for state, starts_open in _QUOTE_STATES.items():
        is_open = col(f"open_if_{state}")
        state_columns[f"part_if_{state}"] = is_open | lag(
            is_open, default=starts_open
        ).over(chunk_window)
        state_columns[f"ended_if_{state}"] = expr(_record_ends_expr(state)).over(
            preceding_window
        )
    return _accumulate_quote_states(transitions, chunk_window).withColumns(
        state_columns
    )


def _resolve_chunk_starts(chunks: DataFrame, line_states: DataFrame) -> DataFrame:
    """Add each chunk's `file`, initial state (`starts_inside`), record count (`ends`) and offset (`records_before`)."""
    chunk_states = line_states.groupBy("chunk").agg(
        *aliased_exprs(
            **{
                f"open_if_{state}": f"max_by(open_if_{state}, line)"
                for state in _QUOTE_STATES
            }
        ),
        *aliased_exprs(
            **{f"ends_if_{state}": _record_ends_expr(state) for state in _QUOTE_STATES}
        ),
    )
    transitions = chunks.join(chunk_states, "chunk", "left").fillna(
        False, [f"open_if_{state}" for state in _QUOTE_STATES]
    )
    file_window = Window.partitionBy("path").orderBy("block", "chunk")
    record_count = expr(
        "if(is_tangled, if(starts_inside, ends_if_inside, ends_if_outside), last_line - chunk + 1)"
    )
    return (
        _accumulate_quote_states(transitions, file_window)
        .withColumn(
            "starts_inside", lag("open_if_outside", default=False).over(file_window)
        )
        .select(
            *chunks.columns,
            "starts_inside",
            first("chunk").over(file_window).alias("file"),
            record_count.alias("ends"),
            (F.sum(record_count).over(file_window) - record_count).alias(
                "records_before"
            ),
        )
    )


def _accumulate_quote_states(steps: DataFrame, ordered_window: WindowSpec) -> DataFrame:
    """Convert the per-step transitions `open_if_outside` and `open_if_inside` into cumulative quote states.

    A step preserves the state, toggles it, or resets it to a fixed value. The current state is therefore that of
    the last reset (or the initial state if there is none), with all subsequent toggles applied.
    """
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    toggle_count = expr("count_if(open_if_outside AND NOT open_if_inside)").over(
        running_window
    )
    reset_state = expr(
        "if(open_if_outside = open_if_inside, open_if_outside <> flipped, NULL)"
    )
    states = steps.withColumn("flipped", toggle_count % 2 == 1).withColumn(
        "settled", last(reset_state, True).over(running_window)
    )
    return with_columns(
        states,
        open_if_outside="coalesce(settled, false) <> flipped",
        open_if_inside="coalesce(settled, true) <> flipped",
    ).drop("flipped", "settled")


def _record_ends_expr(state: str) -> str:
    """Return SQL that counts record endings. An empty line doesn't end a record; it is trimmed from the next one."""
    return f"count_if(NOT open_if_{state} AND value <> '')"
