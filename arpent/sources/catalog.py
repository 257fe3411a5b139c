"""Register stored tables and their key constraints in the Spark catalog.

The tables are external, so dropping one removes its metadata but keeps its files. Parquet tables don't support
constraint clauses, so key and NOT NULL constraints are stored as table properties and are informational only.
"""

import json
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from arpent.errors import CatalogError
from arpent.frames import create_small_df
from arpent.functions.text import identifier, literal
from arpent.model import CONSTRAINTS, TABLES, Model
from arpent.sources import files
from arpent.sources.store import Store

CONSTRAINT_SCHEMA = "constraint_name string, constraint_type string, table_name string, column_name string, parent_table string"

_PUBLISHED_PROPERTY = "arpent.published"
_NOT_NULL_PROPERTY = "arpent.not_null"
_CONSTRAINT_PROPERTY_PREFIX = "arpent.constraint."


def new_schema_name() -> str:
    return f"arpent_{uuid4().hex[:12]}"


def publish(store: Store, schema: str, reset: bool = False) -> Model:
    """Register the store's seven tables as `schema.table`, without declaring constraints.

    If `reset` is set, the schema is dropped and recreated first. Schemas and tables that this function didn't
    create are never replaced.
    """
    spark = store.spark
    if reset and spark.catalog.databaseExists(_quote(schema)):
        _drop_own_schema(spark, schema)
    if not spark.catalog.databaseExists(_quote(schema)):
        _drop_published_schema(store, schema)

    existing = published_tables(spark, schema)
    conflicts = [
        name
        for name in existing
        if _PUBLISHED_PROPERTY not in table_properties(spark, schema, name)
    ]
    if conflicts:
        raise CatalogError(
            f"Tables of {schema} that this job didn't create are in the way: {', '.join(conflicts)}"
        )
    for table in TABLES:
        name, location = _quote(schema, table.name), literal(store.path(table.name))
        if table.name in existing:
            spark.sql(f"DROP TABLE {name}")
        properties_clause = f"TBLPROPERTIES ('{_PUBLISHED_PROPERTY}' = {location})"
        spark.sql(
            f"CREATE TABLE {name} ({table.ddl}) USING parquet LOCATION {location} {properties_clause}"
        )
    return read_schema(spark, schema)


def is_version_published(store: Store, schema: str) -> bool:
    """Return whether all seven tables in the schema point to this version of the store."""
    spark = store.spark
    locations = {
        name: table_properties(spark, schema, name).get(_PUBLISHED_PROPERTY)
        for name in published_tables(spark, schema)
    }
    return locations == {table.name: store.path(table.name) for table in TABLES}


def published_tables(spark: SparkSession, schema: str) -> list[str]:
    """Return the names of the model tables that exist in the schema."""
    return [
        table.name
        for table in TABLES
        if spark.catalog.tableExists(_quote(schema, table.name))
    ]


def read_schema(spark: SparkSession, schema: str) -> Model:
    """Read the seven model tables from a published schema."""
    return {table.name: spark.table(_quote(schema, table.name)) for table in TABLES}


def stored_tables(spark: SparkSession, schema: str) -> Model:
    """Return all base tables in a schema, including those outside the model, keyed by lowercase name."""
    if not spark.catalog.databaseExists(_quote(schema)):
        raise CatalogError(f"This session's catalog has no schema {schema}.")
    return {
        name.lower(): spark.table(_quote(schema, name))
        for name in _table_names(spark, schema)
    }


def record_constraints(spark: SparkSession, schema: str) -> None:
    """Store primary keys, their NOT NULL flags and foreign keys as table properties. Fails if already declared."""
    if declared_constraints(spark, schema):
        raise CatalogError(
            f"The constraints of {schema} are already declared; publish its tables again first."
        )
    for table in TABLES:
        properties = {_NOT_NULL_PROPERTY: table.key}
        for constraint in CONSTRAINTS:
            if constraint.table == table:
                details = {
                    "type": constraint.kind,
                    "column": constraint.column,
                    "parent": constraint.parent and constraint.parent.name,
                }
                properties[_CONSTRAINT_PROPERTY_PREFIX + constraint.name] = json.dumps(
                    details
                )
        assignments = ", ".join(
            f"{literal(key)} = {literal(value)}" for key, value in properties.items()
        )
        spark.sql(
            f"ALTER TABLE {_quote(schema, table.name)} SET TBLPROPERTIES ({assignments})"
        )


def declared_constraints(spark: SparkSession, schema: str) -> list[tuple]:
    """Read constraints from the schema's table properties as tuples matching `CONSTRAINT_SCHEMA`."""
    constraints = []
    for table in _table_names(spark, schema):
        for key, value in table_properties(spark, schema, table).items():
            if key.startswith(_CONSTRAINT_PROPERTY_PREFIX):
                name = key.removeprefix(_CONSTRAINT_PROPERTY_PREFIX)
                details = json.loads(value)
                constraints.append(
                    (name, details["type"], table, details["column"], details["parent"])
                )
    return constraints


def list_constraints(spark: SparkSession, schema: str | None) -> DataFrame:
    """Return the declared constraints as a DataFrame, which is empty if there is no schema."""
    return create_small_df(
        spark, declared_constraints(spark, schema) if schema else [], CONSTRAINT_SCHEMA
    )


def table_properties(spark: SparkSession, schema: str, table: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {_quote(schema, table)}").collect())


def _table_names(spark: SparkSession, schema: str) -> list[str]:
    if not spark.catalog.databaseExists(_quote(schema)):
        return []
    views = {
        row.viewName
        for row in spark.sql(f"SHOW VIEWS IN {_quote(schema)}").collect()
        if not row.isTemporary
    }
    tables = spark.sql(f"SHOW TABLES IN {_quote(schema)}").collect()
    return [
        row.tableName
        for row in tables
        if not row.isTemporary and row.tableName not in views
    ]


def _drop_published_schema(store: Store, schema: str) -> None:
    """Create a schema and remove the empty directory Spark creates for it, so a later drop deletes no files."""
    location = f"{store.folder}/_schemas/{uuid4().hex}"
    store.spark.sql(
        f"CREATE SCHEMA {_quote(schema)} LOCATION {literal(location)} WITH PROPERTIES ('{_PUBLISHED_PROPERTY}' = 'true')"
    )
    files.remove_run_folder(store.spark, location)


def _drop_own_schema(spark: SparkSession, schema: str) -> None:
    """Drop a schema created by `publish`. Raises `CatalogError` for other schemas or if data would be deleted."""
    description = dict(
        spark.sql(f"DESCRIBE SCHEMA EXTENDED {_quote(schema)}").collect()
    )
    if f"({_PUBLISHED_PROPERTY},true)" not in description.get("Properties", ""):
        raise CatalogError(
            f"Schema {schema} was not created by this job and won't be reset."
        )
    managed = [
        table.name
        for table in spark.catalog.listTables(_quote(schema))
        if table.tableType == "MANAGED"
    ]
    if managed:
        raise CatalogError(
            f"Resetting {schema} would delete the files of its tables {', '.join(managed)}."
        )
    if files.exists(spark, description["Location"]):
        raise CatalogError(
            f"Resetting {schema} would delete the folder {description['Location']}."
        )
    spark.sql(f"DROP SCHEMA {_quote(schema)} CASCADE")


def _quote(schema: str, *table: str) -> str:
    return ".".join(map(identifier, (*schema.split("."), *table)))
