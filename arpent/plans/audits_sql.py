"""DuckDB reference queries for the jobs in `audits`."""

from collections.abc import Callable, Iterable

from arpent.functions import rules_sql as rule
from arpent.model import (
    EXPECTED_ROWS,
    INTEGER,
    RELATIONS,
    TABLES,
    TEXT,
    Constraint,
    Field,
    Table,
)


def view(table: Table) -> str:
    return "admin_region" if table.name == "region" else table.name


def union_all(items: Iterable, build_query: Callable[..., str]) -> str:
    return " UNION ALL ".join(f"({build_query(item)})" for item in items)


def violation_conditions(field: Field) -> dict[str, str]:
    """Map each validation rule that applies to `field` to the SQL condition that detects a violation."""
    rules = {
        "not_null": field.required and f"{field.name} IS NULL",
        "too_long": field.type == TEXT and f"length({field.name}) > {field.limit}",
        "out_of_range": field.type == INTEGER
        and f"({field.name} < 0 OR {field.name} > {field.limit or 'NULL'})",
    }
    return {name: condition for name, condition in rules.items() if condition}


def _orphans(foreign_key: Constraint) -> str:
    return f"(FROM {view(foreign_key.table)} ANTI JOIN {view(foreign_key.parent)} USING ({foreign_key.column}))"


def _duplicate_keys(table: Table) -> str:
    return f"(SELECT {table.key}, count(*) AS holders FROM {view(table)} GROUP BY ALL HAVING count(*) > 1)"


def _with_status(query: str, pass_condition: str) -> str:
    return (
        f"SELECT *, if({pass_condition}, 'OK', 'A CONTROLER') AS statut FROM ({query})"
    )


STORED_COLUMNS = union_all(
    TABLES,
    lambda t: f"SELECT '{t.name}' AS table_name, column_name FROM (DESCRIBE {view(t)})",
)

_EMPTY_COLUMNS = " + ".join(
    f"(SELECT count({name}) = 0 FROM {view(table)})::BIGINT"
    for table in TABLES
    for name in table.columns
)

STRUCTURE = _with_status(
    f"""SELECT count(DISTINCT table_name) AS tables_presentes, count(*) AS colonnes_presentes,
    {_EMPTY_COLUMNS} AS colonnes_vides FROM ({STORED_COLUMNS})""",
    "(tables_presentes, colonnes_presentes) = (7, 33)",
)

ROW_COUNTS = _with_status(
    union_all(
        TABLES,
        lambda t: f"""SELECT '{t.name}' AS table_name, {EXPECTED_ROWS[t.name]}::BIGINT AS expected_rows,
        count(*) AS actual_rows FROM {view(t)}""",
    ),
    "actual_rows = expected_rows",
)

_KEY_COUNTS = union_all(
    TABLES,
    lambda t: f"""SELECT '{t.name}' AS table_name, nullif(count(*), 0) - count({t.key}) AS null_keys,
    count(*) - null_keys - count(DISTINCT {t.key}) AS surplus_rows FROM {view(t)}""",
)

NULL_KEYS = _with_status(
    f"SELECT table_name, null_keys FROM ({_KEY_COUNTS})", "null_keys = 0"
)

SURPLUS_ROWS = _with_status(_KEY_COUNTS, "null_keys + surplus_rows = 0")

DUPLICATE_KEYS = _with_status(
    union_all(
        TABLES,
        lambda t: f"SELECT '{t.name}' AS table_name, count(*) AS duplicate_keys FROM {_duplicate_keys(t)}",
    ),
    "duplicate_keys = 0",
)

ORPHAN_ROWS = _with_status(
    union_all(
        RELATIONS,
        lambda fk: f"""SELECT '{fk.subject}' AS check_name,
        count({fk.column if fk.column == "code_type_local" else "*"}) AS orphan_rows FROM {_orphans(fk)}""",
    ),
    "orphan_rows = 0",
)

ORPHAN_VALUES = _with_status(
    union_all(
        RELATIONS,
        lambda fk: f"""SELECT '{fk.subject}' AS check_name,
        count(DISTINCT nullif({fk.column}::VARCHAR, '')) AS orphan_values FROM {_orphans(fk)}""",
    ),
    "orphan_values = 0",
)

DATE_COVERAGE = _with_status(
    """SELECT strftime(min(date_mutation), '%d/%m/%Y') AS premiere_date,
    strftime(max(date_mutation), '%d/%m/%Y') AS derniere_date,
    count(*) AS nombre_ventes, count(*) - count(date_mutation) AS ventes_sans_date FROM vente""",
    "(premiere_date, derniere_date, nombre_ventes, ventes_sans_date) = ('02/01/2020', '30/06/2020', 34169, 0)",
)

CODE_DOMAIN = _with_status(
    """SELECT
    (SELECT count(*) FROM (FROM range(1, 3) EXCEPT SELECT code_type_local FROM bien)) AS missing_codes,
    (SELECT count(*) FROM (SELECT code_type_local FROM bien EXCEPT FROM range(1, 3))) AS unexpected_codes""",
    "missing_codes + unexpected_codes = 0",
)

LABEL_DOMAIN = _with_status(
    """WITH labels AS (
        SELECT code_type_local, lower(strip_accents(libelle_type_local)) AS plain,
            if(plain NOT IN ('maison', 'appartement'), 'other', plain) AS label
        FROM type_local
    )
    SELECT subject, expected::BIGINT AS expected,
        (SELECT sum(if(label = lower(subject), 1, 0)) FROM labels)::BIGINT AS observed,
        (SELECT count(*) FROM labels JOIN bien USING (code_type_local) WHERE label = lower(subject)) AS biens
    FROM (VALUES ('Maison', 1), ('Appartement', 1), ('other', 0)) AS wanted (subject, expected)""",
    "observed = expected",
)

_SHARED_CHECKS = f"""
SELECT 'rows' AS check_name, table_name AS subject, expected_rows AS expected, actual_rows AS observed
FROM ({ROW_COUNTS})
UNION ALL SELECT 'null_keys', table_name, 0, null_keys FROM ({NULL_KEYS})
UNION ALL SELECT 'orphan_rows', check_name, 0, orphan_rows FROM ({ORPHAN_ROWS})
"""

AUDIT = _with_status(
    f"""{_SHARED_CHECKS}
    UNION ALL SELECT 'duplicate_keys', table_name, 0, duplicate_keys FROM ({DUPLICATE_KEYS})
    UNION ALL SELECT 'sensitive_columns', 'all', 0, count(*) FROM ({STORED_COLUMNS})
        WHERE regexp_matches(column_name, 'acqu|prenom', 'i')""",
    "observed = expected",
)

ACCEPTANCE = f"""
WITH
    counted AS (
        {_SHARED_CHECKS}
        UNION ALL SELECT 'surplus_rows', table_name, 0, surplus_rows FROM ({SURPLUS_ROWS})
        UNION ALL SELECT 'labels', subject, expected, observed FROM ({LABEL_DOMAIN})
        UNION ALL SELECT 'structure', unnest(['tables', 'columns', 'sensitive']), unnest([7, 33, 0]), unnest([
            count(DISTINCT table_name),
            count(*),
            count(*) FILTER (regexp_matches(column_name, 'acquereur|acheteur|buyer', 'i'))
        ]) FROM ({STORED_COLUMNS})
    ),
    findings AS (
        SELECT check_name, subject, expected::VARCHAR AS expected, observed::VARCHAR AS observed FROM counted
        UNION ALL SELECT 'period', unnest(['first', 'last']), unnest(['02/01/2020', '30/06/2020']),
            unnest([premiere_date, derniere_date]) FROM ({DATE_COVERAGE})
    )
SELECT * EXCLUDE (expected) FROM ({_with_status("FROM findings", "observed = expected")})
"""

_GATE_CHECKS = [
    *(
        f"'{check}', '{table.name}', '{table.key}', count(*) FROM {source}"
        for table in TABLES
        for check, source in (
            (
                "empty_key",
                f"{view(table)} WHERE {rule.cleaned(table.key + '::VARCHAR')} IS NULL",
            ),
            ("duplicate_key", _duplicate_keys(table)),
        )
    ),
    *(
        f"""'orphan_values', '{fk.table.name}', '{fk.column}', count(DISTINCT nullif({fk.column}::VARCHAR, ''))
        FROM {_orphans(fk)}"""
        for fk in RELATIONS
    ),
]

INTEGRITY_GATE = f"""
SELECT *, problems > 0 AND sum(problems) OVER (ORDER BY ordinal) = problems AS blocks
FROM ({union_all(enumerate(_GATE_CHECKS, 1), lambda check: f"SELECT {check[0]}, {check[1]}")})
    AS checks (ordinal, check_name, table_name, column_name, problems)
"""

_VIOLATION_COUNTS = [
    *(
        f"'{table.name}', '{field.name}', '{name}', count(*) FROM {view(table)} WHERE {condition}"
        for table in TABLES
        for field in table.fields
        for name, condition in violation_conditions(field).items()
    ),
    *(
        f"'{t.name}', '{t.key}', 'duplicate_key', sum(holders)::BIGINT FROM {_duplicate_keys(t)} WHERE {t.key} NOT NULL"
        for t in TABLES
    ),
    *(
        f"'{fk.table.name}', '{fk.column}', 'orphan', count({fk.column}) FROM {_orphans(fk)}"
        for fk in RELATIONS
    ),
]

VIOLATIONS = f"""
FROM ({union_all(_VIOLATION_COUNTS, "SELECT {}".format)}) AS breaches (table_name, column_name, rule_name, violations)
WHERE violations > 0
"""


def _key_violations(
    table: Table, column: str, violation_type: str, source: str, min_rows: int
) -> str:
    return f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, '{violation_type}' AS defect,
        {column}::VARCHAR AS key_value, count(*) AS row_count, count(DISTINCT whole_row) AS versions
    FROM {source} AS whole_row WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) >= {min_rows}
    """


KEY_VIOLATIONS = f"""
{union_all(TABLES, lambda t: _key_violations(t, t.key, "duplicate", view(t), 2))}
UNION ALL {union_all(RELATIONS, lambda fk: _key_violations(fk.table, fk.column, "orphan", _orphans(fk), 1))}
"""

TYPE_DISTRIBUTION = """
FROM type_local JOIN bien USING (code_type_local)
SELECT libelle_type_local, count(*) AS nombre_biens
GROUP BY code_type_local, libelle_type_local
"""
