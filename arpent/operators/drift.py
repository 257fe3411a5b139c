"""Schema drift detection against the model, and data reconciliation between source and target tables."""

from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from arpent.frames import aggregate_into_rows, aliased_exprs, union_all, with_columns
from arpent.functions.text import identifier, literal
from arpent.model import CONSTRAINTS, PRIMARY_KEYS, RELATIONS, TABLES, Model, Table
from arpent.operators import checks, joins
from arpent.session import run_concurrently
from arpent.sources.scratch import materialise

_OBJECT_KEY = ["object_kind", "table_name", "object_name"]
_IS_SHARED_KEY = "(key IS NOT NULL AND least(source_rows, target_rows) > 0)"


def compare_with_model(
    tables: Model,
    constraints: Iterable[tuple],
    unbounded_columns: Collection[tuple[str, str]] = (),
) -> list[tuple]:
    """Return (kind, table, name, state) for every expected or actual table, column and constraint.

    The state is 'missing', 'extra', 'ok' or 'changed'. A column is 'changed' if its type differs or it is in
    `unbounded_columns`; a constraint is 'changed' if its columns or parent table differ. Column order and
    nullability are ignored.
    """
    expected = {("table", table.name, table.name): None for table in TABLES}
    expected |= {
        ("column", table.name, field.name): field.type
        for table in TABLES
        for field in table.fields
    }
    for constraint in CONSTRAINTS:
        expected["constraint", constraint.table.name, constraint.name] = (
            constraint.column,
            constraint.parent and constraint.parent.name,
        )

    actual = {("table", name, name): None for name in tables}
    for name, df in tables.items():
        for column, dtype in df.dtypes:
            actual["column", name, column.lower()] = (
                None if (name, column.lower()) in unbounded_columns else dtype
            )
    for name, _, table, columns, parent in constraints:
        actual["constraint", table.lower(), name.lower()] = (columns, parent)

    def get_state(key: tuple) -> str:
        if key in expected and key in actual:
            return "ok" if expected[key] == actual[key] else "changed"
        return "extra" if key in actual else "missing"

    return [(*key, get_state(key)) for key in expected | actual]


def describe_objects(objects_df: DataFrame, tables: Model) -> DataFrame:
    """Add a name-based `sensitive` flag and `filled`, a table's row count or a column's non-null count."""

    def count_filled(name: str, df: DataFrame) -> DataFrame:
        count_specs = [
            ("table", name, "*"),
            *(("column", column.lower(), identifier(column)) for column in df.columns),
        ]
        records = (
            dict(
                zip(_OBJECT_KEY, map(literal, (kind, name, object_name))),
                filled=f"count({expr})",
            )
            for kind, object_name, expr in count_specs
        )
        return aggregate_into_rows(df, records)

    unioned_df = union_all(
        [
            with_columns(objects_df, filled="bigint(NULL)"),
            *map(count_filled, tables, tables.values()),
        ]
    )
    agg_exprs = aliased_exprs(
        state="max(state)",
        sensitive=checks.is_sensitive("object_name"),
        filled="max(filled)",
    )
    return unioned_df.groupBy(*_OBJECT_KEY).agg(*agg_exprs)


def count_objects(
    tables: Model, constraints: Iterable[tuple]
) -> list[tuple[str, int, int]]:
    """Return the expected and actual counts of tables, columns, primary keys and foreign keys."""
    constraint_counts = Counter(kind for _, kind, *_ in constraints)
    return [
        ("tables", len(TABLES), len(tables)),
        (
            "columns",
            checks.EXPECTED_COLUMN_COUNT,
            sum(len(df.columns) for df in tables.values()),
        ),
        ("primary_keys", len(PRIMARY_KEYS), constraint_counts["PRIMARY KEY"]),
        ("foreign_keys", len(RELATIONS), constraint_counts["FOREIGN KEY"]),
    ]


def reconcile_tables(source: Model, target: Model) -> DataFrame:
    """Return `source_rows`, `target_rows` and the `differing` columns per table and `key`, including null keys.

    A column differs if its set of values for the key differs between source and target. Keys need not be unique.
    """
    comparisons = [
        partial(_compare_table, table, source[table.name], target[table.name])
        for table in TABLES
    ]
    return union_all(run_concurrently(source["vente"].sparkSession, comparisons))


def one_sided_keys(comparison_df: DataFrame) -> DataFrame:
    """Return the keys from `reconcile_tables` that exist on only one `side`."""
    unmatched_df = comparison_df.filter(
        "key IS NOT NULL AND least(source_rows, target_rows) = 0"
    )
    return unmatched_df.select(
        "table_name",
        "key",
        *aliased_exprs(side="if(source_rows > 0, 'source', 'target')"),
    )


def summarise_differences(comparison_df: DataFrame) -> DataFrame:
    """Count the shared keys that differ in each model column, alongside its table's row and key counts."""
    metrics = {
        "source_rows": "sum(source_rows)",
        "target_rows": "sum(target_rows)",
        "source_only": "count(key) FILTER (WHERE target_rows = 0)",
        "target_only": "count(key) FILTER (WHERE source_rows = 0)",
        "shared_keys": "count(key) FILTER (WHERE least(source_rows, target_rows) > 0)",
    }
    per_table_df = comparison_df.groupBy("table_name").agg(*aliased_exprs(**metrics))
    diffs_df = comparison_df.select(
        "table_name", *aliased_exprs(column_name="explode(differing)")
    )
    per_column_df = diffs_df.groupBy(*diffs_df.columns).agg(
        *aliased_exprs(differing_keys="count(*)")
    )
    columns_df = checks.list_columns(
        comparison_df.sparkSession, {table.name: table.columns for table in TABLES}
    )
    return (
        columns_df.join(per_table_df, "table_name", "left")
        .join(per_column_df, diffs_df.columns, "left")
        .fillna(0)
    )


def _compare_table(table: Table, source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare a table's source and target rows by key.

    Keys are counted first so that only duplicate keys present on both sides are exploded into cells. Rows with
    unique keys are shuffled whole.
    """
    matching_dtypes = dict(set(source.dtypes) & set(target.dtypes))
    key_expr, *value_exprs = (
        name if name in matching_dtypes else f"string({name})" for name in table.columns
    )
    columns = table.columns[1:]
    side_dfs = [
        df.select(
            *aliased_exprs(
                key=key_expr,
                in_source=str(in_source),
                **dict(zip(columns, value_exprs)),
            )
        )
        for df, in_source in ((source, True), (target, False))
    ]
    unioned_df = union_all(side_dfs)
    counts_df = unioned_df.groupBy("key").agg(
        *aliased_exprs(
            source_rows="count_if(in_source)", target_rows="count_if(NOT in_source)"
        )
    )
    invalid_keys_df = materialise(
        counts_df.filter("key IS NULL OR greatest(source_rows, target_rows) > 1")
    )

    unique_dfs = (
        joins.lookup_join(
            df.filter("key IS NOT NULL"), invalid_keys_df, ["key"], "left_anti"
        )
        for df in side_dfs
    )
    duplicates_df = joins.lookup_join(
        unioned_df, invalid_keys_df.filter(_IS_SHARED_KEY), ["key"], "left_semi"
    )
    comparison_df = union_all(
        [
            _compare_rows(*unique_dfs, columns),
            _compare_cells(duplicates_df, columns),
            with_columns(
                invalid_keys_df.filter(f"NOT {_IS_SHARED_KEY}"), unmatched="0"
            ),
        ]
    )
    names_expr = f"array({', '.join(map(literal, columns))})"
    differing_expr = (
        f"filter({names_expr}, (name, place) -> getbit(unmatched, place) = 1)"
    )
    return comparison_df.select(
        *aliased_exprs(table_name=literal(table.name), key="string(key)"),
        "source_rows",
        "target_rows",
        *aliased_exprs(
            differing=f"if(unmatched > 0 AND {_IS_SHARED_KEY}, {differing_expr}, array())"
        ),
    )


def _compare_rows(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return row counts and a bitmask of `unmatched` columns for keys with at most one row per side."""
    bit_exprs = (
        f"if(source.{name} <=> target.{name}, 0, {1 << position})"
        for position, name in enumerate(columns)
    )
    count_exprs = {
        f"{side}_rows": f"bigint({side}.in_source IS NOT NULL)"
        for side in ("source", "target")
    }
    joined_df = source.alias("source").join(target.alias("target"), "key", "full")
    return joined_df.select(
        "key", *aliased_exprs(**count_exprs, unmatched=" + ".join(bit_exprs))
    )


def _compare_cells(unioned_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the same columns as `_compare_rows`, allowing duplicate keys.

    Aggregating by cell value first avoids sending all of a key's rows to a single task.
    """
    cells_expr = (
        f"posexplode(array({', '.join(f'string({name})' for name in columns)}))"
    )
    value_counts_df = (
        unioned_df.selectExpr("key", "in_source", cells_expr)
        .groupBy("key", "pos", "col")
        .agg(
            *aliased_exprs(
                in_source="count_if(in_source)", in_target="count_if(NOT in_source)"
            )
        )
    )
    return value_counts_df.groupBy("key").agg(
        *aliased_exprs(
            source_rows="sum(if(pos = 0, in_source, 0))",
            target_rows="sum(if(pos = 0, in_target, 0))",
            unmatched="bit_or(if(least(in_source, in_target) = 0, shiftleft(1, pos), 0))",
        )
    )
