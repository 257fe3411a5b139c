"""Primary and foreign key checks, all derived from a single aggregation of key values.

Each row contains up to three keys: its primary key and its foreign keys. Counting occurrences per value
finds nulls, duplicates and orphans for all thirteen constraints with one scan and one shuffle of narrow rows.
No join is needed, and even a skewed value shared by a third of the rows is pre-aggregated before the shuffle.

The functions take a `unioned_df`: rows from any of the tables, with a `table_name` column.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from arpent.frames import aliased_exprs, struct_array_sql, union_all, with_columns
from arpent.functions import text
from arpent.model import CONSTRAINTS, Constraint, Model
from arpent.operators import joins
from arpent.sources.scratch import materialise

# A key value is stored in one of these two columns, depending on its type; both are null for a null key.
KEY_VALUE_COLUMNS = ("text_key", "number_key")

_IS_NULL_KEY = "(text_key IS NULL AND number_key IS NULL)"
# Predicate for the rows of `key_usage` that violate their constraint.
IS_KEY_VIOLATION = f"orphan OR (startswith(constraint_name, 'pk_') AND holders > 1 AND NOT {_IS_NULL_KEY})"

# Metrics computed per constraint. `holders` is the number of rows with a given key value.
_METRICS = {
    "all_rows": "sum(holders)",
    "null_rows": f"sum(if({_IS_NULL_KEY}, holders, 0))",
    "blank_rows": "sum(if(text_key = '', holders, 0))",
    "missing_rows": f"sum(if(number_key IS NULL AND {text.is_missing('text_key')}, holders, 0))",
    "repeated_values": "count_if(holders > 1)",
    "repeated_rows": f"sum(if(holders > 1 AND NOT {_IS_NULL_KEY}, holders, 0))",
    "surplus_rows": f"sum(if({_IS_NULL_KEY}, 0, holders - 1))",
    "orphan_rows": "sum(if(orphan, holders, 0))",
    "orphan_values": "count_if(orphan AND text_key IS DISTINCT FROM '')",
}


def union_tables(model: Model) -> DataFrame:
    """Union all tables, adding a `table_name` column. Column pruning still applies to each table's scan."""
    return union_all(
        df.withColumn("table_name", lit(name)) for name, df in model.items()
    )


def key_usage(
    unioned_df: DataFrame,
    constraints: Sequence[Constraint] = CONSTRAINTS,
    scope: Sequence[str] = (),
    sift: bool = False,
) -> DataFrame:
    """Return the row count (`holders`) and an `orphan` flag for each constraint and key value.

    Keys are only compared among rows with the same `scope` values. Null keys are never flagged as orphans.
    `sift` prefilters out buckets of adjacent values that have no violations, which is faster if most keys are valid.
    """
    constraint_groups = _group_constraints(constraints)
    slots = range(max(map(len, constraint_groups)))
    keys_df = _explode_keys(unioned_df, constraints, scope)
    counts_df = (
        (_filter_candidate_violations(keys_df, scope) if sift else keys_df)
        .groupBy(*scope, "family", *KEY_VALUE_COLUMNS)
        .agg(
            *aliased_exprs(
                per_slot=f"array({', '.join(f'count_if(slot = {slot})' for slot in slots)})"
            )
        )
    )
    return (
        counts_df.selectExpr("*", "posexplode(per_slot) AS (slot, holders)")
        .filter("holders > 0")
        .select(
            *scope,
            *KEY_VALUE_COLUMNS,
            "holders",
            *aliased_exprs(
                constraint_name=_constraint_name(constraint_groups),
                orphan=f"per_slot[0] = 0 AND NOT {_IS_NULL_KEY}",
            ),
        )
    )


def key_metrics(
    unioned_df: DataFrame,
    constraints: Sequence[Constraint] = CONSTRAINTS,
    scope: Sequence[str] = (),
    sift: bool = False,
) -> DataFrame:
    """Return one row of metrics per constraint on a non-empty table.

    For the keys a, a, a, a, b, null, null there are 2 `repeated_values` (null counts as a value), 4
    `repeated_rows` and 3 `surplus_rows`. `missing_rows` is `null_rows` plus rows with missing-value placeholders.
    With `sift`, only the counts of orphans and of missing or duplicate primary keys are complete.
    """
    return (
        key_usage(unioned_df, constraints, scope, sift)
        .groupBy(*scope, "constraint_name")
        .agg(*aliased_exprs(**_METRICS))
    )


def find_key_violations(model: Model) -> DataFrame:
    """Return each duplicate primary key and orphan foreign key, with its counts of rows and distinct row versions."""
    violations_df = materialise(key_usage(union_tables(model)).filter(IS_KEY_VIOLATION))

    def get_violating_rows(constraint: Constraint) -> DataFrame:
        df = model[constraint.table.name]
        value_column = (
            "text_key"
            if dict(df.dtypes)[constraint.column] == "string"
            else "number_key"
        )
        invalid_keys_df = violations_df.filter(f"constraint_name = '{constraint.name}'")
        invalid_keys_df = invalid_keys_df.select(
            col(value_column).alias(constraint.column)
        )
        return joins.lookup_join(
            df, invalid_keys_df, [constraint.column], "left_semi"
        ).select(
            *aliased_exprs(
                table_name=text.literal(constraint.table.name),
                column_name=text.literal(constraint.column),
                defect="'orphan'" if constraint.parent else "'duplicate'",
                key_value=f"string({constraint.column})",
                version=text.fingerprint(df.columns),
            )
        )

    return (
        union_all(map(get_violating_rows, CONSTRAINTS))
        .groupBy("table_name", "column_name", "defect", "key_value")
        .agg(*aliased_exprs(row_count="count(*)", versions="count(DISTINCT version)"))
    )


def _group_constraints(constraints: Sequence[Constraint]) -> list[list[Constraint]]:
    """Group each primary key with the foreign keys that reference it.

    A constraint's slot is its index in the group, with the primary key at slot 0.
    """
    return [
        [
            primary_key,
            *(
                foreign_key
                for foreign_key in constraints
                if foreign_key.parent == primary_key.table
            ),
        ]
        for primary_key in constraints
        if primary_key.parent is None
    ]


def _explode_keys(
    unioned_df: DataFrame, constraints: Sequence[Constraint], scope: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per key, with its constraint's group index (`family`) and `slot`."""
    dtypes = dict(unioned_df.dtypes)
    keys_by_table = defaultdict(list)
    for group_index, group in enumerate(_group_constraints(constraints)):
        for slot, constraint in enumerate(group):
            is_string = dtypes[constraint.column] == "string"
            keys_by_table[constraint.table.name].append(
                {
                    "family": str(group_index),
                    "slot": str(slot),
                    "text_key": constraint.column if is_string else "string(NULL)",
                    "number_key": (
                        "bigint(NULL)" if is_string else f"bigint({constraint.column})"
                    ),
                }
            )
    when_clauses = " ".join(
        f"WHEN '{table}' THEN {struct_array_sql(keys)}"
        for table, keys in keys_by_table.items()
    )
    key_arrays_df = unioned_df.selectExpr(
        *scope, f"CASE table_name {when_clauses} END AS mentions"
    )
    return key_arrays_df.selectExpr(*scope, "inline_outer(mentions)")


def _filter_candidate_violations(keys_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Keep the keys in buckets that contain an orphan, or a missing or duplicate primary key.

    Each bucket (`word`) is a bitmap of 64 consecutive numeric keys, or a single string key. It has a duplicate if
    its primary key rows outnumber their set bits, and an orphan if a foreign key bit has no matching primary key bit.
    """
    bucket_columns = ["family", "text_key", "number_word"]
    bucketed_df = with_columns(
        keys_df,
        number_word="shiftright(number_key, 6)",
        bit="shiftleft(1L, int(coalesce(number_key, 0) & 63))",
    )
    bitmaps_df = bucketed_df.groupBy(*scope, *bucket_columns).agg(
        *aliased_exprs(
            holders="count_if(slot = 0)",
            held="bit_or(if(slot = 0, bit, 0))",
            wanted="bit_or(if(slot > 0, bit, 0))",
        )
    )
    violation_conditions = (
        "holders > bit_count(held)",
        f"holders > 0 AND number_word IS NULL AND {text.is_missing('text_key')}",
        "(wanted & ~held) <> 0 AND (text_key IS NOT NULL OR number_word IS NOT NULL)",
    )
    # Join on a hash because it is never null. A collision only causes a valid bucket to be counted as well.
    bucket_hash = aliased_exprs(
        word=f"xxhash64({', '.join([*scope, *bucket_columns])})"
    )
    invalid_buckets_df = materialise(
        bitmaps_df.filter(" OR ".join(violation_conditions)).select(*bucket_hash)
    )
    return joins.lookup_join(
        bucketed_df.select("*", *bucket_hash), invalid_buckets_df, ["word"], "left_semi"
    )


def _constraint_name(constraint_groups: list[list[Constraint]]) -> str:
    names_per_group = (
        ", ".join(f"'{constraint.name}'" for constraint in group)
        for group in constraint_groups
    )
    return f"array({', '.join(f'array({names})' for names in names_per_group)})[family][slot]"
