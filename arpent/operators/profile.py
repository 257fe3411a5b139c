"""Table and column profiling metrics for a model, used to reconcile exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from arpent.frames import aggregate_into_rows, aliased_exprs, create_small_df, union_all
from arpent.functions.text import literal
from arpent.model import TABLES, TEXT, Model, Table


def row_counts(model: Model, count_column: str) -> DataFrame:
    """Return one row per table, with its row count in `count_column`."""
    # Add a zero-count row per table so that empty tables still appear in the result.
    zero_counts = create_small_df(
        model["vente"].sparkSession,
        [(name, 0) for name in model],
        "table_name string, counted int",
    )
    rows = union_all(
        df.selectExpr(f"'{name}' AS table_name", "1 AS counted")
        for name, df in model.items()
    )
    return (
        rows.unionByName(zero_counts)
        .groupBy("table_name")
        .agg(F.sum("counted").alias(count_column))
    )


def profile_completeness(model: Model) -> DataFrame:
    """Return each column's `ordinal`, table row count (`rows_written`) and non-empty value count (`filled`)."""

    def build_metric_exprs(table: Table) -> list[dict[str, str]]:
        return [
            {
                "table_name": literal(table.name),
                "column_name": literal(field.name),
                "ordinal": str(ordinal),
                "rows_written": "count(*)",
                "filled": (
                    f"count_if({field.name} <> '')"
                    if field.type == TEXT
                    else f"count({field.name})"
                ),
            }
            for ordinal, field in enumerate(table.fields, 1)
        ]

    return union_all(
        aggregate_into_rows(model[table.name], build_metric_exprs(table))
        for table in TABLES
    )


def profile_text_columns(model: Model) -> DataFrame:
    """Profile each column of a model read as text: row count, empty fields, distinct values and total length."""
    unpivoted = union_all(
        model[table.name].selectExpr(
            f"{table_no} AS table_no",
            f"posexplode(array({', '.join(table.columns)})) AS (column_no, value)",
        )
        for table_no, table in enumerate(TABLES)
    )
    value_counts = unpivoted.groupBy("table_no", "column_no", "value").agg(
        count("*").alias("fields")
    )
    metrics = value_counts.groupBy("table_no", "column_no").agg(
        *aliased_exprs(
            rows_read="sum(fields)",
            empty_fields="sum(if(value IS NULL, fields, 0))",
            distinct_values="count(value)",
            text_length="sum(fields * length(value))",
        )
    )
    column_metadata = create_small_df(
        unpivoted.sparkSession,
        [
            (table_no, column_no, table.name, field.name, field.type == TEXT)
            for table_no, table in enumerate(TABLES)
            for column_no, field in enumerate(table.fields)
        ],
        "table_no int, column_no int, table_name string, column_name string, is_text boolean",
    )
    return (
        column_metadata.join(metrics, ["table_no", "column_no"], "left")
        .fillna(0)
        .withColumn("text_length", when(col("is_text"), col("text_length")))
        .drop("table_no", "column_no", "is_text")
    )
