"""Pre-load validation of deliveries. Each delivery is accepted or rejected as a whole."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    element_at,
    lit,
    min_by,
    struct,
)

from arpent.frames import (
    broadcast_if_small,
    in_order,
    is_small,
    aliased_exprs,
    create_small_df,
    union_all,
    with_columns,
)
from arpent.model import BIEN, COMMUNE, FACT_TABLES, TABLES, VENTE, Model, Table
from arpent.operators import joins, keys
from arpent.operators.constraints import has_invalid_value
from arpent.operators.deliveries import list_files, build_typed_tables
from arpent.operators.numbering import running_total
from arpent.sources.scratch import materialise

# Delivery outcomes in order of precedence; the first that applies is reported.
OUTCOMES = ("bad_layout", "bad_record", "violation", "loaded")

_TABLES_BY_ADDED_COLUMN = {
    "communes_added": COMMUNE,
    "biens_added": BIEN,
    "ventes_added": VENTE,
}
_CONFLICT_KEY = ["id", "table_name"]


def stage_deliveries(records: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Materialise and return the file listing, and the typed tables of deliveries with all seven headers valid."""
    files = materialise(list_files(records))
    bad_layout_ids = broadcast_if_small(
        files.filter("problem IS NOT NULL").select("delivery_id")
    )
    return files, build_typed_tables(
        records, files.join(bad_layout_ids, "delivery_id", "left_anti")
    )


def filter_by_deliveries(tables: Model, deliveries: DataFrame) -> dict[str, DataFrame]:
    """Filter each table to the rows that belong to the given deliveries."""
    ids = deliveries.select("delivery_id")
    return {
        name: joins.lookup_join(df, ids, ["delivery_id"], "left_semi")
        for name, df in tables.items()
    }


def validate_deliveries(
    files: DataFrame, staged: Model, existing: Model | None = None
) -> DataFrame:
    """Validate each delivery independently and return its `outcome`.

    `existing` holds rows already stored for the deliveries, which are included in the primary and foreign key checks.
    """
    invalid_rows = union_all(
        staged[table.name]
        .filter(f"fault IS NOT NULL OR {has_invalid_value(table)}")
        .select("delivery_id", "fault")
        for table in TABLES
    )
    all_rows = union_all(
        keys.union_tables(tables) for tables in (staged, existing) if tables
    )
    key_violations = keys.key_usage(all_rows, scope=["delivery_id"]).filter(
        keys.IS_KEY_VIOLATION
    )
    results = union_all(
        [
            files.selectExpr(
                "delivery_id", "if(problem IS NULL, 'loaded', 'bad_layout') AS outcome"
            ),
            invalid_rows.selectExpr(
                "delivery_id", "nvl2(fault, 'bad_record', 'violation') AS outcome"
            ),
            key_violations.selectExpr("delivery_id", "'violation' AS outcome"),
        ]
    )
    precedence = lit(list(OUTCOMES))
    min_rank = F.min(array_position(precedence, col("outcome"))).cast("int")
    return results.groupBy("delivery_id").agg(
        element_at(precedence, min_rank).alias("outcome")
    )


def resolve_append_outcomes(
    files: DataFrame, staged: Model, warehouse: Model
) -> DataFrame:
    """Return the materialised `outcome` of appending each delivery to the warehouse in ascending id order.

    A valid delivery is 'appended', or rejected as 'duplicate_key' if one of its property or sale ids is already
    in the warehouse at that point. Geography rows repeat in every delivery and don't count as conflicts.
    """
    validated = materialise(validate_deliveries(files, staged))
    rejected = _find_conflicting_deliveries(
        filter_by_deliveries(staged, validated.filter("outcome = 'loaded'")), warehouse
    )
    outcome = "if(outcome = 'loaded', coalesce(refusal, 'appended'), outcome)"
    flagged = validated.join(
        rejected.withColumn("refusal", lit("duplicate_key")), "delivery_id", "left"
    )
    return materialise(flagged.select("delivery_id", *aliased_exprs(outcome=outcome)))


def get_new_rows(appended: Model, warehouse: Model) -> dict[str, DataFrame]:
    """Return the rows to insert into each table, each with the earliest `delivery_id` that contains it."""

    def get_inserts(table: Table) -> DataFrame:
        df = appended[table.name].select(*table.columns, "delivery_id")
        if table in FACT_TABLES:
            return df
        new_rows = joins.lookup_join(
            df, warehouse[table.name].select(table.key), [table.key], "left_anti"
        )
        return (
            new_rows.groupBy(table.key)
            .agg(min_by(struct("*"), "delivery_id").alias("row"))
            .select("row.*")
        )

    return {table.name: get_inserts(table) for table in TABLES}


def count_additions(
    outcomes: DataFrame, new_rows: Model, initial_sales_count: int
) -> DataFrame:
    """Add each delivery's inserted row counts and `ventes_after`, the running total of sales in the warehouse."""
    counts = (
        keys.union_tables(
            {
                table.name: new_rows[table.name]
                for table in _TABLES_BY_ADDED_COLUMN.values()
            }
        )
        .groupBy("delivery_id")
        .agg(
            *aliased_exprs(
                **{
                    name: f"count_if(table_name = '{table.name}')"
                    for name, table in _TABLES_BY_ADDED_COLUMN.items()
                }
            )
        )
    )
    delivery_counts = outcomes.join(counts, "delivery_id", "left").fillna(0)
    totals = running_total(
        delivery_counts, "ventes_after", "ventes_added", order_by=["delivery_id"]
    )
    return with_columns(totals, ventes_after=f"ventes_after + {initial_sales_count:d}")


def _find_conflicting_deliveries(valid_tables: Model, warehouse: Model) -> DataFrame:
    """Return the valid deliveries whose keys collide with the warehouse or an earlier accepted delivery.

    One shuffle reduces the keys to distinct conflicts: sets of deliveries of which at most one can be accepted.
    A rejected delivery doesn't block later ones, so each decision depends on all earlier decisions, and the
    deliveries with conflicts are resolved sequentially on the driver.
    """
    fact_keys = union_all(
        _get_delivery_keys(table, valid_tables[table.name], warehouse[table.name])
        for table in FACT_TABLES
    )
    conflicts = (
        fact_keys.groupBy(*_CONFLICT_KEY)
        .agg(
            *aliased_exprs(
                rivals="sort_array(collect_set(delivery_id))",
                is_stored="any(delivery_id IS NULL)",
            )
        )
        .filter("size(rivals) + int(is_stored) > 1")
        .select("rivals", "is_stored")
        .distinct()
    )
    conflicts_by_delivery = (
        conflicts.select(
            "is_stored",
            *aliased_exprs(conflict="xxhash64(rivals)", delivery_id="explode(rivals)"),
        )
        .groupBy("delivery_id")
        .agg(
            *aliased_exprs(
                is_stored="any(is_stored)", conflicts="collect_set(conflict)"
            )
        )
    )
    resolved_conflicts, rejected = set(), []
    for delivery in in_order(
        materialise(conflicts_by_delivery), "delivery_id"
    ).toLocalIterator():
        if delivery.is_stored or not resolved_conflicts.isdisjoint(delivery.conflicts):
            rejected.append((delivery.delivery_id,))
        else:
            resolved_conflicts.update(delivery.conflicts)
    return create_small_df(fact_keys.sparkSession, rejected, "delivery_id bigint")


def _get_delivery_keys(
    table: Table, incoming: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return incoming and existing keys by `delivery_id`. Warehouse keys have a null one and take precedence."""
    incoming = incoming.select(table.key, "delivery_id")
    existing = existing.select(table.key)
    if is_small(incoming):
        existing = existing.join(broadcast(incoming), table.key, "left_semi")
    all_keys = union_all([incoming, existing.distinct()])
    return all_keys.select(
        lit(table.name).alias("table_name"), col(table.key).alias("id"), "delivery_id"
    )
