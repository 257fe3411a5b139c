"""Data quality checks on a typed model. Failures are reported, never raised, so one doesn't hide the next."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit

from arpent.frames import (
    aggregate_into_rows,
    broadcast_if_small,
    aliased_exprs,
    create_small_df,
    union_all,
    with_columns,
)
from arpent.functions.text import literal
from arpent.model import (
    CONSTRAINTS,
    EXPECTED_PERIOD,
    EXPECTED_ROWS,
    EXPECTED_TYPES,
    PRIMARY_KEYS,
    RELATIONS,
    TABLES,
    TYPE_LABELS,
    Constraint,
    Model,
    Period,
)
from arpent.operators import keys, profile

PASSED = "OK"
NEEDS_REVIEW = "A CONTROLER"

# Column name substrings that suggest buyer PII. Plain 'nom' would also match nom_region.
SENSITIVE_NAMES = ("acqu", "prenom", "acheteur", "buyer")
# Narrower lists used by file verification, the warehouse audit and the acceptance checks.
SENSITIVE_IN_FILES = ("acqu",)
SENSITIVE_IN_AUDIT = ("acqu", "prenom")
SENSITIVE_IN_ACCEPTANCE = ("acquereur", "acheteur", "buyer")

EXPECTED_LABELS = tuple(TYPE_LABELS[code] for code in EXPECTED_TYPES)
EXPECTED_COLUMN_COUNT = sum(len(table.fields) for table in TABLES)

# Maps each key check to the constraints it covers and a SQL expression over the key metrics. An empty
# table has no metrics row; if that makes the expression null, the check fails.
_KEY_CHECKS = {
    "rows": (PRIMARY_KEYS, "coalesce(all_rows, 0)"),
    "null_keys": (PRIMARY_KEYS, "null_rows"),
    "duplicate_keys": (PRIMARY_KEYS, "coalesce(repeated_values, 0)"),
    "surplus_rows": (PRIMARY_KEYS, "surplus_rows"),
    "orphan_rows": (RELATIONS, "coalesce(orphan_rows + if(required, null_rows, 0), 0)"),
}
_DAY_FORMAT = "dd/MM/yyyy"

ColumnsByTable = Mapping[str, Sequence[str]]


def with_status(df: DataFrame, pass_condition: str) -> DataFrame:
    """Add the `statut` column. A null condition counts as a failure."""
    return with_columns(
        df, statut=f"if({pass_condition}, '{PASSED}', '{NEEDS_REVIEW}')"
    )


def is_sensitive(name: str, patterns: Iterable[str] = SENSITIVE_NAMES) -> str:
    """Return a SQL predicate testing whether a column name contains any of `patterns`, ignoring case."""
    return f"({name} RLIKE {literal('(?i)' + '|'.join(patterns))})"


def check_row_counts(
    model: Model, expected_rows: Mapping[str, int] = EXPECTED_ROWS
) -> DataFrame:
    """Compare each table's row count with the expected count."""
    expected = create_small_df(
        model["vente"].sparkSession,
        [(table.name, expected_rows.get(table.name)) for table in TABLES],
        "table_name string, expected_rows bigint",
    )
    counts = expected.join(profile.row_counts(model, "actual_rows"), "table_name")
    return with_status(counts, "actual_rows = expected_rows")


def check_null_keys(model: Model) -> DataFrame:
    """Count null primary keys per table. An empty table yields null and fails the check."""
    counts = union_all(
        model[table.name].agg(
            *aliased_exprs(
                table_name=literal(table.name),
                null_keys=f"sum(int({table.key} IS NULL))",
            )
        )
        for table in TABLES
    )
    return with_status(counts, "null_keys = 0")


def check_duplicate_keys(model: Model) -> DataFrame:
    """Count duplicated primary key values per table, treating null as a value."""
    counts = _compute_key_metrics(model, PRIMARY_KEYS).selectExpr(
        "subject AS table_name", "duplicate_keys"
    )
    return with_status(counts, "duplicate_keys = 0")


def check_surplus_rows(model: Model) -> DataFrame:
    """Count null keys and duplicate rows (all but the first for each key) per table."""
    counts = _compute_key_metrics(model, PRIMARY_KEYS).selectExpr(
        "subject AS table_name", "null_keys", "surplus_rows"
    )
    return with_status(counts, "null_keys = 0 AND surplus_rows = 0")


def check_orphan_rows(model: Model, strict: bool = False) -> DataFrame:
    """Count orphan rows per foreign key. Nulls count as orphans if the column is required or `strict` is set."""
    metrics = _compute_key_metrics(model, CONSTRAINTS, strict).filter("is_relation")
    return with_status(
        metrics.selectExpr("subject AS check_name", "orphan_rows"), "orphan_rows = 0"
    )


def check_orphan_values(model: Model) -> DataFrame:
    """Count distinct orphan values per foreign key, ignoring nulls and empty strings."""
    metrics = _compute_key_metrics(model, CONSTRAINTS).filter("is_relation")
    counts = metrics.selectExpr(
        "subject AS check_name", "coalesce(orphan_values, 0) AS orphan_values"
    )
    return with_status(counts, "orphan_values = 0")


def check_date_coverage(
    vente: DataFrame,
    period: Period = EXPECTED_PERIOD,
    expected_sales: int | None = EXPECTED_ROWS["vente"],
) -> DataFrame:
    """Return one row checking that sales are all dated, span exactly `period` and total `expected_sales`, if given."""
    coverage = vente.agg(
        *aliased_exprs(
            premiere_date=f"date_format(min(date_mutation), '{_DAY_FORMAT}')",
            derniere_date=f"date_format(max(date_mutation), '{_DAY_FORMAT}')",
            nombre_ventes="count(*)",
            ventes_sans_date="count_if(date_mutation IS NULL)",
        )
    )
    conditions = [
        f"premiere_date = '{period.first:%d/%m/%Y}'",
        f"derniere_date = '{period.last:%d/%m/%Y}'",
        "ventes_sans_date = 0",
    ]
    if expected_sales is not None:
        conditions.append(f"nombre_ventes = {expected_sales:d}")
    return with_status(coverage, " AND ".join(conditions))


def check_code_domain(
    bien: DataFrame, expected_codes: Sequence[int] = EXPECTED_TYPES
) -> DataFrame:
    """Return one row checking that the type codes in use are exactly `expected_codes`. Null counts as unexpected."""
    is_expected = coalesce(col("code_type_local").isin(*expected_codes), lit(False))
    domain = (
        bien.select("code_type_local")
        .distinct()
        .agg(
            (len(set(expected_codes)) - count_if(is_expected)).alias("missing_codes"),
            count_if(~is_expected).alias("unexpected_codes"),
        )
    )
    return with_status(domain, "missing_codes = 0 AND unexpected_codes = 0")


def check_label_domain(
    model: Model, labels: Sequence[str] = EXPECTED_LABELS
) -> DataFrame:
    """Check that each expected label has one type and 'other' has none, and count their properties as `biens`."""
    counts_by_code = model["bien"].groupBy("code_type_local").count()
    types = model["type_local"].join(counts_by_code, "code_type_local", "left")
    return with_status(
        _aggregate_by_label(types, labels, biens="count").fillna(0, ["biens"]),
        "observed = expected",
    )


def list_columns(spark: SparkSession, columns: ColumnsByTable) -> DataFrame:
    """Return the column names as a DataFrame of `table_name` and `column_name`."""
    rows = [(table, name) for table, names in columns.items() for name in names]
    return create_small_df(spark, rows, "table_name string, column_name string")


def check_structure(model: Model, columns: ColumnsByTable) -> DataFrame:
    """Return one row checking that the stored table and column counts match the schema.

    `colonnes_vides` counts the stored columns with no values, which may indicate data lost during the load.
    """
    stored_columns = list_columns(model["vente"].sparkSession, columns)
    counts = stored_columns.join(
        profile.profile_completeness(model), ["table_name", "column_name"], "left"
    ).selectExpr(
        "count(DISTINCT table_name) AS tables_presentes",
        "count(*) AS colonnes_presentes",
        "count_if(filled = 0) AS colonnes_vides",
    )
    pass_condition = f"tables_presentes = {len(TABLES)} AND colonnes_presentes = {EXPECTED_COLUMN_COUNT}"
    return with_status(counts, pass_condition)


def check_constraint_counts(constraints: DataFrame) -> DataFrame:
    """Return one row checking that the primary and foreign key counts in `constraints` match the schema."""
    counts = constraints.selectExpr(
        "count_if(constraint_type = 'PRIMARY KEY') AS pk_count",
        "count_if(constraint_type = 'FOREIGN KEY') AS fk_count",
    )
    return with_status(
        counts, f"pk_count = {len(PRIMARY_KEYS)} AND fk_count = {len(RELATIONS)}"
    )


def run_audit_checks(
    model: Model,
    columns: ColumnsByTable,
    expected_rows: Mapping[str, int] = EXPECTED_ROWS,
) -> DataFrame:
    """Check row counts, null and duplicate keys, orphans and PII columns. Return one row per check and subject."""
    spark = model["vente"].sparkSession
    pii_check = list_columns(spark, columns).agg(
        *aliased_exprs(
            check_name="'sensitive_columns'",
            subject="'all'",
            expected="0L",
            observed=f"count_if({is_sensitive('column_name', SENSITIVE_IN_AUDIT)})",
        )
    )
    key_checks = _run_key_checks(
        model, ("rows", "null_keys", "duplicate_keys", "orphan_rows"), expected_rows
    )
    return with_status(key_checks.unionByName(pii_check), "observed = expected")


def run_acceptance_checks(
    model: Model,
    columns: ColumnsByTable,
    expected_rows: Mapping[str, int] = EXPECTED_ROWS,
    period: Period = EXPECTED_PERIOD,
) -> DataFrame:
    """Check schema, row counts, keys, orphans, date range, labels and PII, reporting observed values as strings."""
    spark = model["vente"].sparkSession
    schema_checks = _compute_observed_values(
        list_columns(spark, columns),
        "structure",
        tables=(len(TABLES), "count(DISTINCT table_name)"),
        columns=(EXPECTED_COLUMN_COUNT, "count(*)"),
        sensitive=(
            0,
            f"count_if({is_sensitive('column_name', SENSITIVE_IN_ACCEPTANCE)})",
        ),
    )
    period_checks = _compute_observed_values(
        model["vente"],
        "period",
        first=(
            f"{period.first:%d/%m/%Y}",
            f"date_format(min(date_mutation), '{_DAY_FORMAT}')",
        ),
        last=(
            f"{period.last:%d/%m/%Y}",
            f"date_format(max(date_mutation), '{_DAY_FORMAT}')",
        ),
    )
    key_checks = _run_key_checks(
        model, ("rows", "null_keys", "surplus_rows", "orphan_rows"), expected_rows
    )
    label_checks = _aggregate_by_label(model["type_local"], EXPECTED_LABELS).withColumn(
        "check_name", lit("labels")
    )
    results = union_all(
        df.selectExpr(
            "check_name",
            "subject",
            "string(expected) AS expected",
            "string(observed) AS observed",
        )
        for df in (schema_checks, key_checks, period_checks, label_checks)
    )
    return with_status(results, "observed = expected").drop("expected")


def type_distribution(model: Model) -> DataFrame:
    """Count properties per type, in descending order of count. Null and unknown type codes are excluded."""
    counts_by_code = model["bien"].groupBy("code_type_local").count()
    return (
        counts_by_code.join(broadcast_if_small(model["type_local"]), "code_type_local")
        .groupBy("code_type_local", "libelle_type_local")
        .agg(F.sum("count").alias("nombre_biens"))
        .select("libelle_type_local", "nombre_biens")
        .orderBy(desc("nombre_biens"), "libelle_type_local")
    )


def _compute_key_metrics(
    model: Model, constraints: Sequence[Constraint], strict: bool = False
) -> DataFrame:
    """Return one row per constraint, including those on empty tables, with a column for each key check."""
    constraints_df = create_small_df(
        model["vente"].sparkSession,
        [
            (item.name, item.subject, bool(item.parent), strict or item.field.required)
            for item in constraints
        ],
        "constraint_name string, subject string, is_relation boolean, required boolean",
    )
    metrics = constraints_df.join(
        keys.key_metrics(keys.union_tables(model), constraints),
        "constraint_name",
        "left",
    )
    return with_columns(
        metrics, **{check: expr for check, (_, expr) in _KEY_CHECKS.items()}
    )


def _run_key_checks(
    model: Model, checks: Sequence[str], expected_rows: Mapping[str, int]
) -> DataFrame:
    """Run the given key checks and return rows of `check_name`, `subject`, `expected` and `observed`."""
    expectations = create_small_df(
        model["vente"].sparkSession,
        [
            (
                check,
                constraint.subject,
                expected_rows.get(constraint.subject) if check == "rows" else 0,
            )
            for check in checks
            for constraint in _KEY_CHECKS[check][0]
        ],
        "check_name string, subject string, expected bigint",
    )
    metrics = _compute_key_metrics(model, CONSTRAINTS).unpivot(
        "subject", list(checks), "check_name", "observed"
    )
    return expectations.join(metrics, ["check_name", "subject"])


def _aggregate_by_label(
    types: DataFrame, labels: Sequence[str], **measures: str
) -> DataFrame:
    """Return expected and observed type counts and summed `measures` per label or 'other', ignoring case and accents."""
    label = "collate(libelle_type_local, 'UNICODE_CI_AI')"
    label_rules = [(name, 1, f"{label} = {literal(name)}") for name in labels]
    label_rules.append(
        ("other", 0, f"{label} NOT IN ({', '.join(map(literal, labels))})")
    )
    row_exprs = (
        {
            "subject": literal(subject),
            "expected": f"{expected}L",
            **{
                name: f"sum(if({condition}, {expr}, 0))"
                for name, expr in {"observed": "1", **measures}.items()
            },
        }
        for subject, expected, condition in label_rules
    )
    return aggregate_into_rows(types, row_exprs)


def _compute_observed_values(
    df: DataFrame, check_name: str, **subjects: tuple[object, str]
) -> DataFrame:
    """Compute one row per subject in a single pass, from (expected value, SQL aggregate) pairs."""
    row_exprs = (
        {
            "subject": literal(subject),
            "expected": literal(str(expected)),
            "observed": f"string({observed})",
        }
        for subject, (expected, observed) in subjects.items()
    )
    return aggregate_into_rows(df, row_exprs).withColumn("check_name", lit(check_name))
