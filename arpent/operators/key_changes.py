"""Update and delete parent keys while preserving referential integrity (ON UPDATE CASCADE, ON DELETE RESTRICT)."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from arpent.frames import aliased_exprs, union_all, with_columns
from arpent.model import Model, Table, get_child_tables
from arpent.operators import joins, keys
from arpent.operators.constraints import value_rules
from arpent.sources.scratch import materialise


class ChangeResult(NamedTuple):
    """The outcome of each request and the updated tables."""

    outcomes: DataFrame
    tables: dict[str, DataFrame]


def remap_keys(model: Model, parent: Table, requests_df: DataFrame) -> ChangeResult:
    """Update primary keys of `parent` from `old_id` to `new_id` and cascade the changes to its child tables.

    All requests are validated against the original model, so remapping is not transitive. A request is refused
    if its new key is already in use, invalid or requested more than once, or if its old key has multiple targets.
    The outcomes report each table's updated row count in a `<table>_rows` column.
    """
    affected_tables = [parent, *get_child_tables(parent)]
    key_usage_df = materialise(_count_key_usage(model, parent))
    is_in_use = " OR ".join(
        f"{table.name}_rows > 0" for table in affected_tables if table.key == parent.key
    )
    unavailable_df = union_all(
        [
            key_usage_df.filter(is_in_use).select(col(parent.key).alias("new_id")),
            requests_df.groupBy("new_id").count().filter("count > 1").select("new_id"),
        ]
    )
    is_invalid = " OR ".join(value_rules(parent.fields[0], "new_id").values())
    outcome_expr = f"""CASE
        WHEN coalesce({parent.name}_rows, 0) = 0 THEN 'unknown_key'
        WHEN unavailable OR targets > 1 OR {is_invalid} THEN 'refused'
        ELSE 'applied'
    END"""
    validated_df = (
        requests_df.join(
            key_usage_df.withColumnRenamed(parent.key, "old_id"), "old_id", "left"
        )
        .join(
            requests_df.groupBy("old_id").agg(count("*").alias("targets")),
            "old_id",
            "left",
        )
        .join(
            unavailable_df.distinct().withColumn("unavailable", lit(True)),
            "new_id",
            "left",
        )
        .withColumn("outcome", expr(outcome_expr))
    )
    count_exprs = {
        f"{table.name}_rows": f"if(outcome = 'applied', {table.name}_rows, 0)"
        for table in affected_tables
    }
    outcomes_df = materialise(
        validated_df.select(
            "old_id", "new_id", "outcome", *aliased_exprs(**count_exprs)
        )
    )

    key_mapping_df = outcomes_df.filter("outcome = 'applied'").selectExpr(
        f"old_id AS {parent.key}", "new_id"
    )
    updated_tables = {
        table.name: joins.lookup_join(
            model[table.name], key_mapping_df, [parent.key], "left"
        )
        .withColumn(parent.key, coalesce("new_id", parent.key))
        .select(*table.columns)
        for table in affected_tables
    }
    return ChangeResult(outcomes_df, updated_tables)


def delete_unreferenced(
    model: Model, parent: Table, requests_df: DataFrame
) -> ChangeResult:
    """Delete the rows of `parent` with the requested keys, unless a child table still references them.

    `requests_df` has the parent's key column. The outcomes count each child's referencing rows in `<table>_rows`.
    """
    child_count_columns = [f"{table.name}_rows" for table in get_child_tables(parent)]
    requested_keys_df = requests_df.select(parent.key).dropna().distinct()
    key_usage_df = requested_keys_df.join(
        _count_key_usage(model, parent), parent.key, "left"
    ).fillna(0)
    validated_df = with_columns(
        key_usage_df,
        blocked=" OR ".join(f"{column} > 0" for column in child_count_columns)
        or "false",
    )
    outcomes_df = materialise(
        validated_df.select(
            parent.key,
            *child_count_columns,
            "blocked",
            *aliased_exprs(deleted_rows=f"if(blocked, 0, {parent.name}_rows)"),
        )
    )
    deleted_keys_df = outcomes_df.filter("NOT blocked").select(parent.key)
    return ChangeResult(
        outcomes_df,
        {
            parent.name: joins.lookup_join(
                model[parent.name], deleted_keys_df, [parent.key], "left_anti"
            )
        },
    )


def _count_key_usage(model: Model, parent: Table) -> DataFrame:
    """Count the rows per parent key value in the parent table and in each child table."""
    tables = [parent, *get_child_tables(parent)]
    keys_df = keys.union_tables(
        {table.name: model[table.name].select(parent.key) for table in tables}
    )
    count_exprs = {
        f"{table.name}_rows": f"count_if(table_name = '{table.name}')"
        for table in tables
    }
    return keys_df.groupBy(parent.key).agg(*aliased_exprs(**count_exprs))
