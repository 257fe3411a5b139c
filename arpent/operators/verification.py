"""Validate delivered files as raw text, before type casting or loading."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from arpent.frames import aliased_exprs, struct_array_sql, union_all, with_columns
from arpent.functions import dates, text
from arpent.model import (
    CONSTRAINTS,
    EXPECTED_PERIOD,
    EXPECTED_TYPES,
    PRIMARY_KEYS,
    TABLES,
    Period,
)
from arpent.operators import checks, keys
from arpent.sources.scratch import materialise

ACCEPTED = "VALIDÉ"
REJECTED = "ÉCHEC"

# Maps each error kind to the message reported when a delivery passes that check.
ERROR_KINDS = {
    "missing_files": "no file is missing",
    "bad_layouts": "no header differs from the model",
    "bad_volumes": "no file differs from its announced volume",
    "bad_keys": "no blank or repeated key found",
    "bad_relations": "no orphan found",
    "sensitive": "no column names the buyer",
    "bad_dates": "no fault found in the dates or their period",
    "bad_types": "no fault found in the property types",
}

_TABLE_KEY = ["delivery_id", "table_name"]
_KEY_COLUMNS = list(dict.fromkeys(table.key for table in TABLES))


class _ValidationRule(NamedTuple):
    """A file-level rule: a SQL failure condition, an error format string and SQL expressions for its arguments."""

    is_broken: str
    message: str
    values: tuple[str, ...] = ()


def duplicated_rows(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Count records with a blank or duplicate primary key in each file that has its key column."""
    metrics_df = keys.key_metrics(
        _with_text_keys(records_df), PRIMARY_KEYS, ["delivery_id"]
    )
    counts_df = (
        _checkable_constraints(files_df)
        .filter("parent_table IS NULL")
        .join(metrics_df, ["delivery_id", "constraint_name"], "left")
        .select(
            *_TABLE_KEY,
            *aliased_exprs(
                blank_keys="coalesce(blank_rows, 0)",
                duplicated_rows="coalesce(repeated_rows, 0)",
            ),
        )
    )
    return with_columns(
        counts_df, status="if(blank_keys = 0 AND duplicated_rows = 0, 'OK', 'FAIL')"
    )


def find_errors(
    files_df: DataFrame, records_df: DataFrame, period: Period = EXPECTED_PERIOD
) -> DataFrame:
    """Return one row per validation error in each delivery, with its `kind` and a `message` containing the counts.

    Checks run independently of each other. A check whose file or column is missing reports no errors.
    """
    date_expr = f"if(date_mutation IS NULL, NULL, {dates.to_date('date_mutation')})"
    projected_df = materialise(
        records_df.select(*_TABLE_KEY, *_KEY_COLUMNS, *aliased_exprs(day=date_expr))
    )
    projected_df = _with_text_keys(
        with_columns(projected_df, type_cell="code_type_local")
    )
    return union_all(
        [
            _file_errors(files_df),
            _key_errors(files_df, projected_df),
            _scope_errors(files_df, projected_df, period),
        ]
    )


def build_verdicts(files_df: DataFrame, errors_df: DataFrame) -> DataFrame:
    """Return one row per delivery with its error counts by kind and whether it is accepted or rejected."""
    count_exprs = {kind: f"int(count_if(kind = '{kind}'))" for kind in ERROR_KINDS}
    count_exprs["sensitive"] = f"least({count_exprs['sensitive']}, 1)"
    return (
        union_all([errors_df, files_df.select("delivery_id")])
        .groupBy("delivery_id")
        .agg(
            *aliased_exprs(
                **count_exprs,
                verdict=f"if(count(kind) = 0, '{ACCEPTED}', '{REJECTED}')",
            )
        )
    )


def volume_report(files_df: DataFrame) -> DataFrame:
    """Compare actual and declared row counts for each model file. A missing file has 0 rows and fails."""
    status_expr = "if(csv_rows = announced_rows, 'OK', 'FAIL')"
    return files_df.select(
        *_TABLE_KEY,
        "csv_rows",
        *aliased_exprs(expected_rows="announced_rows", status=status_expr),
    ).orderBy(*_TABLE_KEY)


def text_report(files_df: DataFrame, errors_df: DataFrame) -> DataFrame:
    """Return human-readable report lines with each delivery's verdict, row counts, errors and passed checks."""
    passed_exprs = (
        f"if({kind} = 0, {text.literal(f'  passed: {message}')}, NULL)"
        for kind, message in ERROR_KINDS.items()
    )
    heading_expr = "format_string('Delivery %d: %s', delivery_id, verdict)"
    summary_expr = struct_array_sql(
        [
            {"section": "0", "line": heading_expr},
            *({"section": "3", "line": line} for line in passed_exprs),
        ]
    )
    expected_rows_expr = "coalesce(string(announced_rows), 'none')"
    row_count_expr = f"format_string('  %s: %d rows, %s expected', table_name, csv_rows, {expected_rows_expr})"
    sections = [
        build_verdicts(files_df, errors_df)
        .selectExpr("delivery_id", f"inline({summary_expr})")
        .filter("line IS NOT NULL"),
        files_df.select(
            "delivery_id", *aliased_exprs(section="1", line=row_count_expr)
        ),
        errors_df.select(
            "delivery_id",
            *aliased_exprs(
                section="2", line="format_string('  %s: %s', kind, message)"
            ),
        ),
    ]
    return union_all(sections).orderBy("delivery_id", "section", "line").select("line")


def _with_text_keys(records_df: DataFrame) -> DataFrame:
    """Trim key columns and replace nulls with empty strings, so that all blank keys compare equal."""
    return with_columns(
        records_df,
        **{name: f"coalesce({text.trim_cell(name)}, '')" for name in _KEY_COLUMNS},
    )


def _checkable_constraints(files_df: DataFrame) -> DataFrame:
    """Return one row per delivery and constraint whose column is in the header of every file it involves."""
    constraints_expr = struct_array_sql(
        {
            "constraint_name": text.literal(constraint.name),
            "table_name": text.literal(constraint.table.name),
            "column_name": text.literal(constraint.column),
            "parent_table": (
                text.literal(constraint.parent.name)
                if constraint.parent
                else "string(NULL)"
            ),
        }
        for constraint in CONSTRAINTS
    )
    return (
        files_df.groupBy("delivery_id")
        .agg(
            *aliased_exprs(
                headers="map_from_entries(collect_list(struct(table_name, header)))"
            )
        )
        .selectExpr("delivery_id", "headers", f"inline({constraints_expr})")
        .filter("array_contains(headers[table_name], column_name)")
        .filter(
            "array_contains(headers[coalesce(parent_table, table_name)], column_name)"
        )
        .drop("headers")
    )


def _apply_rules(files_df: DataFrame, **rules: _ValidationRule) -> DataFrame:
    """Return one error per input row and violated rule, using the rule's keyword name as the `kind`."""

    def build_message_expr(rule: _ValidationRule) -> str:
        format_args = [
            text.literal(f"%s.csv {rule.message}"),
            "table_name",
            *rule.values,
        ]
        return f"if({rule.is_broken}, format_string({', '.join(format_args)}), NULL)"

    errors_expr = struct_array_sql(
        {"kind": text.literal(kind), "message": build_message_expr(rule)}
        for kind, rule in rules.items()
    )
    return files_df.selectExpr("delivery_id", f"inline({errors_expr})").filter(
        "message IS NOT NULL"
    )


def _file_errors(files_df: DataFrame) -> DataFrame:
    sensitive_columns_expr = f"filter(header, name -> {checks.is_sensitive('name', checks.SENSITIVE_IN_FILES)})"
    return _apply_rules(
        files_df,
        missing_files=_ValidationRule("problem = 'missing_file'", "is missing"),
        bad_layouts=_ValidationRule(
            "problem <> 'missing_file'",
            "has the columns [%s]",
            ("concat_ws(';', header)",),
        ),
        bad_volumes=_ValidationRule(
            "problem IS DISTINCT FROM 'missing_file' AND csv_rows IS DISTINCT FROM announced_rows",
            "has %d records, %s announced",
            ("csv_rows", "coalesce(string(announced_rows), 'none')"),
        ),
        sensitive=_ValidationRule(
            f"size({sensitive_columns_expr}) > 0",
            "names the buyer in %s",
            (f"concat_ws(', ', {sensitive_columns_expr})",),
        ),
    )


def _key_errors(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    metrics_df = keys.key_metrics(records_df, CONSTRAINTS, ["delivery_id"])
    return _apply_rules(
        _checkable_constraints(files_df).join(
            metrics_df, ["delivery_id", "constraint_name"]
        ),
        bad_keys=_ValidationRule(
            "parent_table IS NULL AND blank_rows + repeated_rows > 0",
            "has %d blank and %d repeated %s",
            ("blank_rows", "repeated_rows", "column_name"),
        ),
        bad_relations=_ValidationRule(
            "orphan_rows > 0",
            "has %d records whose %s is not in %s.csv",
            ("orphan_rows", "column_name", "parent_table"),
        ),
    )


def _scope_errors(
    files_df: DataFrame, records_df: DataFrame, period: Period
) -> DataFrame:
    """Return errors for invalid sale dates, or a date range or set of property types that differs from the expected one."""
    type_literals = [f"'{code}'" for code in EXPECTED_TYPES]
    stats_df = records_df.groupBy(*_TABLE_KEY).agg(
        *aliased_exprs(
            undated="count_if(day IS NULL)",
            first_day="string(min(day))",
            last_day="string(max(day))",
            expected_types=" + ".join(
                f"int(count_if(type_cell = {code}) > 0)" for code in type_literals
            ),
            other_types=f"count(*) - count_if(type_cell IN ({', '.join(type_literals)}))",
        )
    )
    spans_period = f"undated = 0 AND first_day <=> '{period.first}' AND last_day <=> '{period.last}'"
    has_expected_types = f"expected_types = {len(type_literals)} AND other_types = 0"
    return _apply_rules(
        files_df.join(stats_df, _TABLE_KEY, "left").fillna(
            0, ["undated", "expected_types", "other_types"]
        ),
        bad_dates=_ValidationRule(
            f"table_name = 'vente' AND array_contains(header, 'date_mutation') AND NOT ({spans_period})",
            "runs from %s to %s and has %d invalid dates",
            ("first_day", "last_day", "undated"),
        ),
        bad_types=_ValidationRule(
            f"table_name = 'bien' AND array_contains(header, 'code_type_local') AND NOT ({has_expected_types})",
            "has %d of the expected types and %d records of another",
            ("expected_types", "other_types"),
        ),
    )
