"""Upserts of new editions and corrections into stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from arpent.frames import aliased_exprs, union_all, with_columns
from arpent.functions import ratios
from arpent.model import COMMUNE, POPULATION, TABLES, VENTE, Model
from arpent.operators import joins, keys
from arpent.sources.scratch import materialise


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    previous_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert `changes` into `target`, replacing all rows with a matching key and inserting new keys.

    `changes` must have one row per key. `merge_action` is 'kept', 'updated' or 'inserted'. `previous_aggs`
    defines named aggregates over the replaced rows, which are added to each updated row. As long as `changes`
    is small, the target table is scanned but never shuffled.
    """
    changed_keys = changes.select(key)
    unchanged = joins.lookup_join(target, changed_keys, [key], "left_anti").withColumn(
        "merge_action", lit("kept")
    )
    matched = joins.lookup_join(target, changed_keys, [key], "left_semi")
    matched = matched.groupBy(key).agg(
        *aliased_exprs(merge_action="'updated'", **(previous_aggs or {}))
    )
    return union_all(
        [
            unchanged,
            changes.join(matched, key, "left").fillna({"merge_action": "inserted"}),
        ]
    )


def merge_sales(vente: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert sales corrections, keeping the latest record per id by delivery, then line number."""
    latest_record = max_by(
        struct(*VENTE.columns, "delivery_id"), struct("delivery_id", "line_no")
    )
    deduplicated = (
        corrections.groupBy(VENTE.key).agg(latest_record.alias("sale")).select("sale.*")
    )
    return upsert(vente, materialise(deduplicated), VENTE.key).select(
        *VENTE.columns, "merge_action", "delivery_id"
    )


def compare_sales(vente: DataFrame, corrections: DataFrame) -> DataFrame:
    """Count the new, repriced, otherwise amended and unchanged sales in each delivery."""
    incoming = materialise(corrections.select("delivery_id", *VENTE.columns))
    existing = materialise(
        joins.lookup_join(
            vente, incoming.select(VENTE.key).distinct(), [VENTE.key], "left_semi"
        )
    )
    match_columns = {
        "same_id": [VENTE.key],
        "same_price": [VENTE.key, "valeur_fonciere"],
        "same_row": VENTE.columns,
    }
    for match_flag, columns in match_columns.items():
        # Compare structs so that field equality is null-safe.
        lookup = existing.select(
            struct(*columns).alias("compared"), lit(True).alias(match_flag)
        ).distinct()
        incoming = joins.lookup_join(
            incoming.withColumn("compared", struct(*columns)),
            lookup,
            ["compared"],
            "left",
        )
    return incoming.groupBy("delivery_id").agg(
        *aliased_exprs(
            new_sales="count(*) - count(same_id)",
            repriced_sales="count(same_id) - count(same_price)",
            amended_sales="count(same_price) - count(same_row)",
            unchanged_sales="count(same_row)",
        )
    )


def merge_directory(commune: DataFrame, edition: DataFrame) -> DataFrame:
    """Upsert a directory edition, marking rows as 'inserted', 'updated', 'unchanged' or 'absent' from it."""
    row_struct = f"struct({', '.join(COMMUNE.columns)})"
    merged = upsert(
        commune,
        edition,
        COMMUNE.key,
        {"only_row": f"if(count(*) = 1, min({row_struct}), NULL)"},
    )
    action_expr = f"if(merge_action = 'kept', 'absent', if(only_row = {row_struct}, 'unchanged', merge_action))"
    return merged.select(*COMMUNE.columns, *aliased_exprs(merge_action=action_expr))


def merge_census(population: DataFrame, edition: DataFrame) -> DataFrame:
    """Upsert a census edition, adding each updated municipality's previous total and percentage change."""
    merged = upsert(
        population,
        edition,
        POPULATION.key,
        {"previous_totale": "max(population_totale)"},
    )
    percent_change = ratios.percent_change(
        "previous_totale", "population_totale", precision=30
    )
    return with_columns(
        merged, change_pourcentage=f"if(previous_totale > 0, {percent_change}, NULL)"
    )


def flag_superseded(model: Model) -> dict[str, DataFrame]:
    """Add a `superseded` flag to each table, true when a later delivery has a row with the same primary key."""
    keyed_tables = {
        table.name: with_columns(model[table.name], primary_key=f"string({table.key})")
        for table in TABLES
    }
    overlapping_keys = materialise(
        keys.union_tables(keyed_tables)
        .groupBy("table_name", "primary_key")
        .agg(
            *aliased_exprs(
                first_delivery="min(delivery_id)", last_delivery="max(delivery_id)"
            )
        )
        .filter("primary_key IS NOT NULL AND first_delivery < last_delivery")
    )

    def flag_table(name: str) -> DataFrame:
        latest_deliveries = overlapping_keys.filter(f"table_name = '{name}'").select(
            "primary_key", "last_delivery"
        )
        joined = joins.lookup_join(
            keyed_tables[name], latest_deliveries, ["primary_key"], "left"
        )
        return joined.select(
            *model[name].columns,
            *aliased_exprs(superseded="coalesce(delivery_id < last_delivery, false)"),
        )

    return {name: flag_table(name) for name in keyed_tables}
