"""Jobs that load deliveries of CSV files into typed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from arpent.errors import InvalidOptionError
from arpent.frames import aliased_exprs, create_small_df, union_all
from arpent.model import TABLES, Model
from arpent.operators import admission, deliveries, drift, keys, merge, profile
from arpent.operators.admission import filter_by_deliveries
from arpent.registry import job
from arpent.session import run_concurrently
from arpent.sources import catalog, csv_files
from arpent.sources.scratch import materialise
from arpent.sources.store import Store
from arpent.sources.tables import Warehouse


@job
def import_clean_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: str = "replace",
) -> DataFrame:
    """Load each delivery atomically into seven typed tables, enforcing their constraints.

    Deliveries are kept separate by `delivery_id`. Mode 'replace' overwrites a delivery's previous load; 'append'
    adds to it and checks constraints across existing and new rows. A rejected delivery leaves stored data
    unchanged. Other jobs can use an output directory containing a single delivery as their warehouse.
    """
    if mode not in ("replace", "append"):
        raise InvalidOptionError(
            f"The mode must be 'replace' or 'append', not {mode!r}."
        )
    files_df, typed_tables = admission.stage_deliveries(
        csv_files.read_records(spark, data_dir)
    )
    store = Store.for_job(spark, output_dir, "import_clean_files")

    def read_stored_tables() -> dict[str, DataFrame]:
        return {
            table.name: store.read(table.name)
            for table in TABLES
            if table.name in store
        }

    existing_tables = (
        filter_by_deliveries(read_stored_tables(), files_df)
        if mode == "append"
        else None
    )
    outcomes_df = materialise(
        admission.validate_deliveries(files_df, typed_tables, existing_tables)
    )
    accepted_ids_df = outcomes_df.filter("outcome = 'loaded'").select("delivery_id")
    if mode == "replace":
        run_concurrently(
            spark,
            [
                partial(store.delete, name, accepted_ids_df)
                for name in read_stored_tables()
            ],
        )
    accepted_tables = filter_by_deliveries(typed_tables, accepted_ids_df)
    new_rows_by_table = {
        table.name: accepted_tables[table.name].select(*table.columns, "delivery_id")
        for table in TABLES
    }
    store.write_all(new_rows_by_table, append=True)
    store.commit()

    join_keys = ["delivery_id", "table_name"]
    stored_counts_df = (
        keys.union_tables(read_stored_tables())
        .groupBy(*join_keys)
        .agg(count("*").alias("stored_rows"))
    )
    summary_df = (
        files_df.join(outcomes_df, "delivery_id")
        .join(stored_counts_df, join_keys, "left")
        .fillna(0, ["stored_rows"])
    )
    return summary_df.select(*join_keys, "outcome", "csv_rows", "stored_rows")


@job
def append_clean_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries_dir: str | None = None,
) -> DataFrame:
    """Append deliveries to a warehouse copy, rejecting any that is invalid or duplicates a stored sale or property id.

    Deliveries are processed in id order. Existing geography and property type rows are not updated. The first run
    copies the warehouse into `output_dir`; later runs only append to it.
    """
    files_df, typed_tables = admission.stage_deliveries(
        csv_files.read_records(spark, deliveries_dir or data_dir)
    )
    store = Store.for_job(spark, output_dir, "append_clean_files")
    is_copied = bool(store.version)
    warehouse = Warehouse(spark, store.folder if is_copied else data_dir)

    outcomes_df = admission.resolve_append_outcomes(files_df, typed_tables, warehouse)
    new_rows_by_table = admission.get_new_rows(
        filter_by_deliveries(typed_tables, outcomes_df.filter("outcome = 'appended'")),
        warehouse,
    )
    output_tables = {
        name: df.drop("delivery_id") for name, df in new_rows_by_table.items()
    }
    if not is_copied:
        output_tables = {
            name: warehouse[name].unionByName(df) for name, df in output_tables.items()
        }
    summary_df, _ = run_concurrently(
        spark,
        [
            lambda: admission.count_additions(
                outcomes_df, new_rows_by_table, warehouse["vente"].count()
            ),
            lambda: store.write_all(output_tables, append=True),
        ],
    )
    store.commit()
    return summary_df


@job
def publish_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
    reset: bool = False,
) -> DataFrame:
    """Combine all files with a valid layout into seven typed catalog tables that can be queried with SQL.

    For keys found in several deliveries, keeps the latest delivery's rows. Records with the wrong field count or a
    cast failure are quarantined in `set_aside`. With `reset`, the schema is dropped and recreated. If `schema` is
    omitted, reuses the name in the store metadata or generates and records a new one.
    """
    typed_tables, valid_tables = _load_pooled_deliveries(spark, data_dir)
    malformed_df = keys.union_tables(typed_tables).filter("fault IS NOT NULL")

    store = Store.for_job(spark, output_dir, "publish_warehouse")
    store.write_all(
        {
            **_drop_superseded(valid_tables),
            "set_aside": malformed_df.select(*deliveries.RECORD_COLUMNS),
        }
    )
    store.commit(
        schema=schema or store.notes.get("schema") or catalog.new_schema_name()
    )
    published_tables = catalog.publish(store, store.notes["schema"], reset)

    column_counts = [(name, len(df.columns)) for name, df in published_tables.items()]
    count_exprs = aliased_exprs(
        csv_rows="count(*)", set_aside="count(fault)", superseded="count_if(superseded)"
    )
    return (
        create_small_df(spark, column_counts, "table_name string, column_count int")
        .join(
            union_all([malformed_df, keys.union_tables(valid_tables)])
            .groupBy("table_name")
            .agg(*count_exprs),
            "table_name",
            "left",
        )
        .join(profile.row_counts(published_tables, "stored_rows"), "table_name")
        .fillna(0)
    )


@job
def reconcile_model_copies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_dir: str | None = None,
) -> DataFrame:
    """Reconcile two copies of the seven tables by key and count the mismatches per column.

    The target is the warehouse in `data_dir`. The source is the warehouse in `source_dir`, or by default the tables
    `publish_warehouse` would build from the deliveries in `data_dir`. Writes `one_sided_keys` and `differing_keys`.
    """
    source_tables = (
        Warehouse(spark, source_dir)
        if source_dir
        else _drop_superseded(_load_pooled_deliveries(spark, data_dir)[1])
    )
    comparison_df = materialise(
        drift.reconcile_tables(source_tables, Warehouse(spark, data_dir))
    )
    mismatches_df = comparison_df.filter("size(differing) > 0").select(
        "table_name", "key", "differing"
    )
    store = Store.for_job(spark, output_dir, "reconcile_model_copies")
    store.write_all(
        {
            "one_sided_keys": drift.one_sided_keys(comparison_df),
            "differing_keys": mismatches_df,
        }
    )
    store.commit()
    return drift.summarise_differences(comparison_df)


def _load_pooled_deliveries(spark: SparkSession, data_dir: str) -> tuple[Model, Model]:
    """Return all typed rows from files with a valid layout, and the well-formed subset with a `superseded` flag."""
    records_df = csv_files.read_records(spark, data_dir)
    typed_tables = deliveries.build_typed_tables(
        records_df, materialise(deliveries.read_headers(records_df))
    )
    return typed_tables, merge.flag_superseded(
        {name: df.filter("fault IS NULL") for name, df in typed_tables.items()}
    )


def _drop_superseded(tables: Model) -> dict[str, DataFrame]:
    return {
        table.name: tables[table.name].filter("NOT superseded").select(*table.columns)
        for table in TABLES
    }
