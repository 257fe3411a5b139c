"""Data quality jobs that audit a warehouse without modifying it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from arpent.errors import CatalogError
from arpent.frames import create_small_df, union_all
from arpent.model import EXPECTED_PERIOD, EXPECTED_ROWS, TABLES, Model, Period
from arpent.operators import checks, constraints, deliveries, drift, keys, profile
from arpent.registry import job
from arpent.sheets import SHEETS
from arpent.sources import catalog, csv_files, database
from arpent.sources.database import Database
from arpent.sources.store import Store
from arpent.sources.tables import Warehouse, read_table


@job
def audit_warehouse(
    spark: SparkSession, data_dir: str, expected_rows: Mapping[str, int] = EXPECTED_ROWS
) -> DataFrame:
    """Audit the warehouse for row counts, null and duplicate keys, orphan rows and buyer PII columns."""
    return checks.run_audit_checks(*_load_stored_model(spark, data_dir), expected_rows)


@job
def verify_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected_rows: Mapping[str, int] | None = None,
    period: Period = EXPECTED_PERIOD,
    schema: str | None = None,
    target: Database | None = None,
) -> DataFrame:
    """Run post-load acceptance checks: structure, row counts, primary and foreign keys, date range, types and PII.

    Writes `checks`, `type_distribution` and the declared `constraints`, which by default come from the schema
    the data directory was published to. If `schema` or `target` is given, everything is read from that schema
    or database. For a database, expected row counts default to those of the data directory.
    """
    model, columns_by_table = _load_stored_model(spark, data_dir, schema, target)
    declared_constraints = _declared_constraints(
        spark, schema or Store(spark, data_dir).notes.get("schema"), target
    )
    if target and not expected_rows:
        expected_rows = dict(
            profile.row_counts(Warehouse(spark, data_dir), "rows").collect()
        )
    report = {
        "checks": checks.run_acceptance_checks(
            model, columns_by_table, expected_rows or EXPECTED_ROWS, period
        ),
        "type_distribution": checks.type_distribution(model),
        "constraints": create_small_df(
            spark, declared_constraints, catalog.CONSTRAINT_SCHEMA
        ),
    }
    store = Store.for_job(spark, output_dir, "verify_database")
    output_tables = store.write_all(report)
    store.commit()
    return output_tables["checks"]


@job
def audit_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
    target: Database | None = None,
) -> DataFrame:
    """Report schema drift by comparing the tables, columns and keys of a schema or database with the model.

    Defaults to the schema the data directory was published to. In a `target` database, an integer column whose
    range isn't enforced counts as changed. Writes `objects`, plus expected and observed object counts as `totals`.
    """
    schema = schema or Store(spark, data_dir).notes.get("schema")
    if not schema and not target:
        raise CatalogError(
            f"{data_dir} was never published; name a schema or a database."
        )
    tables = (
        database.read_tables(spark, target)
        if target
        else catalog.stored_tables(spark, schema)
    )
    declared_constraints = _declared_constraints(spark, schema, target)
    object_states = drift.compare_with_model(
        tables,
        declared_constraints,
        database.unbounded_integers(spark, target) if target else (),
    )
    objects_df = create_small_df(
        spark,
        object_states,
        "object_kind string, table_name string, object_name string, state string",
    )
    totals_df = create_small_df(
        spark,
        drift.count_objects(tables, declared_constraints),
        "subject string, expected int, observed int",
    )
    report = {
        "objects": drift.describe_objects(objects_df, tables),
        "totals": checks.with_status(totals_df, "observed = expected"),
    }
    store = Store.for_job(spark, output_dir, "audit_schema")
    output_tables = store.write_all(report)
    store.commit()
    return output_tables["objects"]


@job
def integrity_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pre-write checks for empty keys, duplicate keys and orphans, flagging the first failure as blocking."""
    return constraints.integrity_gate(Warehouse(spark, data_dir))


@job
def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the model's not-null, length, range and key constraints. Valid data returns no rows."""
    return constraints.violations(Warehouse(spark, data_dir))


@job
def list_key_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate and orphan key values so that they can be repaired."""
    return keys.find_key_violations(Warehouse(spark, data_dir))


@job
def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count properties by property type."""
    return checks.type_distribution(Warehouse(spark, data_dir))


@job
def check_sensitive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List columns whose names suggest buyer PII in delivered files, source sheets and the warehouse."""
    columns_by_table = {
        sheet.name: read_table(spark, data_dir, sheet.name).columns for sheet in SHEETS
    }
    columns_by_table |= Warehouse(spark, data_dir).stored_columns()
    table_columns_df = checks.list_columns(spark, columns_by_table).withColumnRenamed(
        "table_name", "source_name"
    )
    headers_df = deliveries.read_headers(csv_files.read_records(spark, data_dir))
    file_columns_df = headers_df.selectExpr(
        "file_name AS source_name", "delivery_id", "explode(header) AS column_name"
    )
    return (
        union_all([file_columns_df, table_columns_df])
        .filter(checks.is_sensitive("column_name"))
        .distinct()
    )


@job
def check_structure(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    target: Database | None = None,
) -> DataFrame:
    """Check that the warehouse's table and column counts match the model, and count empty columns.

    Extra tables in a data directory are ignored. In a `schema` or a `target` database, every table is counted.
    """
    return checks.check_structure(*_load_stored_model(spark, data_dir, schema, target))


@job
def check_row_counts(
    spark: SparkSession, data_dir: str, expected_rows: Mapping[str, int] = EXPECTED_ROWS
) -> DataFrame:
    """Compare each table's actual and expected row counts."""
    return checks.check_row_counts(Warehouse(spark, data_dir), expected_rows)


@job
def check_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a null primary key in each table."""
    return checks.check_null_keys(Warehouse(spark, data_dir))


@job
def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicated primary key values in each table."""
    return checks.check_duplicate_keys(Warehouse(spark, data_dir))


@job
def check_surplus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would need to be removed from each table to satisfy its primary key constraint."""
    return checks.check_surplus_rows(Warehouse(spark, data_dir))


@job
def check_orphan_rows(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count orphan rows for each foreign key. With `strict`, also count properties with a null type."""
    return checks.check_orphan_rows(Warehouse(spark, data_dir), strict)


@job
def check_orphan_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each foreign key's distinct values that are missing from the parent table."""
    return checks.check_orphan_values(Warehouse(spark, data_dir))


@job
def check_date_coverage(
    spark: SparkSession,
    data_dir: str,
    period: Period = EXPECTED_PERIOD,
    expected_sales: int = EXPECTED_ROWS["vente"],
) -> DataFrame:
    """Check that sales have no null dates, span exactly `period` and match the expected row count."""
    return checks.check_date_coverage(
        Warehouse(spark, data_dir)["vente"], period, expected_sales
    )


@job
def check_code_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that property type codes include both house and apartment, and no other values."""
    return checks.check_code_domain(Warehouse(spark, data_dir)["bien"])


@job
def check_label_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the type table has only one house label and one apartment label, and count properties per label."""
    return checks.check_label_domain(Warehouse(spark, data_dir))


def _load_stored_model(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    target: Database | None = None,
) -> tuple[Model, checks.ColumnsByTable]:
    """Return the seven model tables and the stored columns. Missing tables load as empty so audits can continue."""
    if target or schema:
        stored_tables = (
            database.read_tables(spark, target)
            if target
            else catalog.stored_tables(spark, schema)
        )
        columns_by_table = {name: df.columns for name, df in stored_tables.items()}
    else:
        stored_tables = Warehouse(spark, data_dir)
        columns_by_table = stored_tables.stored_columns()
    model = {
        table.name: (
            stored_tables[table.name]
            if table.name in columns_by_table
            else create_small_df(spark, [], table.ddl)
        )
        for table in TABLES
    }
    return model, columns_by_table


def _declared_constraints(
    spark: SparkSession, schema: str | None, target: Database | None
) -> list[tuple]:
    if target:
        return database.declared_constraints(spark, target)
    return catalog.declared_constraints(spark, schema) if schema else []
