"""DuckDB SQL queries for the expected output of the jobs that process delivered files."""

from arpent.functions import rules_sql as rule
from arpent.model import (
    BIEN,
    DATE,
    INTEGER,
    RELATIONS,
    TABLES,
    TEXT,
    VENTE,
    Field,
    Table,
)
from arpent.plans.audits_sql import STORED_COLUMNS, violation_conditions, union_all
from arpent.sheets import SHEETS


def _fields(record_expr: str) -> str:
    return f"""[
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all({record_expr} || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
    ]"""


def _cast_field(field: Field) -> str:
    text_expr = rule.present(field.name)
    patterns = {INTEGER: r"[+-]?\d+", DATE: r"\d{4}-\d\d-\d\d"}
    if field.type in patterns:
        return f"try_cast(regexp_extract({text_expr}, '^{patterns[field.type]}$') AS {field.type})"
    return (
        text_expr if field.type == TEXT else rule.parse_decimal(text_expr, field.type)
    )


def _staging_ctes(table: Table) -> str:
    """Build the `text_<table>` and `typed_<table>` CTEs for the table's records."""
    text_columns = ", ".join(
        f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
        for name in table.columns
    )
    typed_columns = ", ".join(
        f"{_cast_field(field)} AS {field.name}" for field in table.fields
    )
    cast_failure_count = " + ".join(
        f"({rule.present(f.name)} IS NOT NULL AND {_cast_field(f)} IS NULL)::INTEGER"
        for f in table.fields
    )
    return f"""
    text_{table.name} AS (
        SELECT delivery_id, line_no, {text_columns}, len(fields) <> coalesce(len(header), 0) AS ragged, problem
        FROM records JOIN files USING (delivery_id, file_name) WHERE table_name = '{table.name}'
    ),
    typed_{table.name} AS (
        SELECT delivery_id, line_no, {typed_columns}, {cast_failure_count} AS bad_cells, ragged OR bad_cells > 0 AS faulty, problem
        FROM text_{table.name}
    )"""


_LAYOUTS = ", ".join(
    f"('{table.name}', '{table.file_name}', {table.columns})" for table in TABLES
)

_DELIVERIES = f"""
WITH RECURSIVE
    headers AS (
        SELECT delivery_id, file_name, announced_rows,
            [{rule.trim_whitespace("name")} FOR name IN {_fields("replace(record_text, chr(65279), '')")}] AS header
        FROM csv_record WHERE line_no = 1
    ),
    records AS (
        SELECT delivery_id, file_name, line_no, {_fields("record_text")} AS fields
        FROM csv_record WHERE line_no > 1 AND record_text <> ''
    ),
    volumes AS (
        SELECT delivery_id, file_name, count(*) FILTER (line_no > 1 AND record_text <> '') AS found
        FROM csv_record GROUP BY ALL
    ),
    files AS (
        SELECT delivery_id, file_name, table_name, header, announced_rows, coalesce(found, 0) AS csv_rows,
            CASE
                WHEN found IS NULL THEN 'missing_file'
                WHEN header = layout THEN NULL
                WHEN list_sort(header) = list_sort(layout) THEN 'wrong_order'
                ELSE 'wrong_columns'
            END AS problem
        FROM (SELECT DISTINCT delivery_id, unnest({[table.file_name for table in TABLES]}) AS file_name FROM csv_record)
        JOIN (VALUES {_LAYOUTS}) AS model (table_name, file_name, layout) USING (file_name)
        LEFT JOIN volumes USING (delivery_id, file_name)
        LEFT JOIN headers USING (delivery_id, file_name)
    ),
    {",".join(map(_staging_ctes, TABLES))}
"""

DELIVERED_PROPERTIES = f"{_DELIVERIES} SELECT * EXCLUDE (problem) FROM text_bien"

TYPED_SALES = f"{_DELIVERIES} SELECT * EXCLUDE (faulty, problem) FROM typed_vente"

LAYOUTS = f"""{_DELIVERIES}
SELECT delivery_id, table_name, problem, array_to_string(header, ';') AS found_columns FROM files
"""

SENSITIVE_COLUMNS = f"""{_DELIVERIES}
SELECT DISTINCT * FROM (
    SELECT file_name AS source_name, delivery_id, unnest(header) AS column_name FROM headers
    UNION ALL SELECT table_name, NULL, column_name FROM ({STORED_COLUMNS})
    UNION ALL {union_all(SHEETS, lambda sheet: f"SELECT '{sheet.name}', NULL, column_name FROM (DESCRIBE {sheet.name})")}
)
WHERE regexp_matches(column_name, 'acqu|prenom|acheteur|buyer', 'i')
"""


def _has_column(table: Table, column: str) -> str:
    return f"(SELECT delivery_id FROM files WHERE table_name = '{table.name}' AND list_contains(header, '{column}'))"


def _text_keys(table: Table, column: str) -> str:
    return f"(SELECT delivery_id, coalesce({rule.trim_whitespace(column)}, '') AS key FROM text_{table.name})"


_KEY_COUNTS = union_all(
    TABLES,
    lambda t: f"""
    SELECT delivery_id, '{t.name}' AS table_name, count(*) FILTER (key = '') AS blank_keys,
        count(*) FILTER (holders > 1) AS duplicated_rows, if(blank_keys + duplicated_rows = 0, 'OK', 'FAIL') AS status
    FROM {_has_column(t, t.key)}
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY delivery_id, key) AS holders FROM {_text_keys(t, t.key)})
        USING (delivery_id)
    GROUP BY delivery_id""",
)

DUPLICATED_ROWS = f"{_DELIVERIES} FROM ({_KEY_COUNTS})"

_BROKEN_RELATIONS = union_all(
    RELATIONS,
    lambda r: f"""
    SELECT delivery_id FROM ({_text_keys(r.table, r.column)} EXCEPT {_text_keys(r.parent, r.column)})
    INTERSECT {_has_column(r.table, r.column)} INTERSECT {_has_column(r.parent, r.column)}""",
)

_FAILED_CHECKS = {
    "missing_files": "FROM files WHERE problem = 'missing_file'",
    "bad_layouts": "FROM files WHERE problem LIKE 'wrong%'",
    "bad_volumes": "FROM files NATURAL JOIN volumes WHERE announced_rows IS DISTINCT FROM found",
    "bad_keys": f"FROM ({_KEY_COUNTS}) WHERE status = 'FAIL'",
    "bad_relations": _BROKEN_RELATIONS,
    "sensitive": "SELECT DISTINCT delivery_id FROM files WHERE array_to_string(header, ';') ILIKE '%acqu%'",
    "bad_dates": f"""{_has_column(VENTE, "date_mutation")} EXCEPT
        SELECT delivery_id FROM (SELECT delivery_id, {rule.to_date("date_mutation")} AS sold FROM text_vente) GROUP BY ALL
        HAVING count(*) = count(sold) AND min(sold) = '2020-01-02' AND max(sold) = '2020-06-30'""",
    "bad_types": f"""{_has_column(BIEN, "code_type_local")} EXCEPT
        SELECT delivery_id FROM text_bien GROUP BY ALL
        HAVING list_sort(list(DISTINCT coalesce(code_type_local, ''))) = ['1', '2']""",
}
_ERROR_COUNTS = ", ".join(
    f"(SELECT count(*) FROM ({query}) AS failed WHERE failed.delivery_id = delivery.delivery_id)::INTEGER AS {check_name}"
    for check_name, query in _FAILED_CHECKS.items()
)

VERDICTS = f"""{_DELIVERIES}
SELECT *, if({" + ".join(_FAILED_CHECKS)} = 0, 'VALIDÉ', 'ÉCHEC') AS verdict
FROM (SELECT delivery_id, {_ERROR_COUNTS} FROM (SELECT DISTINCT delivery_id FROM csv_record) AS delivery)
"""


def _invalid_rows(table: Table) -> str:
    violation_predicates = [
        condition
        for field in table.fields
        for condition in violation_conditions(field).values()
    ]
    return f"""SELECT delivery_id FROM typed_{table.name}
    QUALIFY count(*) OVER (PARTITION BY delivery_id, {table.key}) > 1 OR {" OR ".join(violation_predicates)}"""


_ORPHAN_ROWS = union_all(
    RELATIONS,
    lambda r: f"""SELECT delivery_id FROM typed_{r.table.name}
    ANTI JOIN typed_{r.parent.name} USING (delivery_id, {r.column}) WHERE {r.column} IS NOT NULL""",
)

_VALIDATED_DELIVERIES = f"""{_DELIVERIES},
    unreadable AS ({union_all(TABLES, lambda t: f"SELECT delivery_id FROM typed_{t.name} WHERE faulty")}),
    violating AS ({union_all(TABLES, _invalid_rows)} UNION ALL {_ORPHAN_ROWS}),
    assessed AS (
        SELECT delivery_id, row_number() OVER (ORDER BY delivery_id) AS turn, CASE
            WHEN count(problem) > 0 THEN 'bad_layout'
            WHEN delivery_id IN (FROM unreadable) THEN 'bad_record'
            WHEN delivery_id IN (FROM violating) THEN 'violation'
            ELSE 'loaded'
        END AS outcome
        FROM files GROUP BY delivery_id
    )
"""

IMPORT_OUTCOMES = f"""{_VALIDATED_DELIVERIES}
SELECT delivery_id, table_name, outcome, csv_rows, if(outcome = 'loaded', csv_rows, 0) AS stored_rows
FROM files JOIN assessed USING (delivery_id)
"""

APPEND_OUTCOMES = f"""{_VALIDATED_DELIVERIES},
    claims AS (
        SELECT delivery_id, 'b' || id_bien AS id FROM typed_bien
        UNION SELECT delivery_id, 'v' || id_vente FROM typed_vente
    ),
    stored AS (SELECT 'b' || id_bien AS id FROM bien UNION SELECT 'v' || id_vente FROM vente),
    candidates AS MATERIALIZED (
        SELECT assessed.*, coalesce(rivals, []) AS rivals,
            outcome = 'loaded' AND delivery_id NOT IN (SELECT delivery_id FROM claims JOIN stored USING (id)) AS fresh
        FROM assessed LEFT JOIN (
            SELECT own.delivery_id, list(DISTINCT other.delivery_id) AS rivals
            FROM claims AS own JOIN claims AS other USING (id) GROUP BY ALL
        ) USING (delivery_id)
    ),
    turns (done, appended) AS (
        SELECT 0::BIGINT, []::BIGINT[]
        UNION ALL
        SELECT turn, if(fresh AND NOT list_has_any(appended, rivals), list_append(appended, delivery_id), appended)
        FROM turns JOIN candidates ON turn = done + 1
    ),
    winners AS MATERIALIZED (SELECT DISTINCT unnest(appended) AS delivery_id FROM turns),
    added AS (
        SELECT min(delivery_id) AS delivery_id, 'commune' AS target
        FROM typed_commune JOIN winners USING (delivery_id) ANTI JOIN commune USING (id_commune) GROUP BY id_commune
        UNION ALL SELECT delivery_id, 'bien' FROM typed_bien JOIN winners USING (delivery_id)
        UNION ALL SELECT delivery_id, 'vente' FROM typed_vente JOIN winners USING (delivery_id)
    )
SELECT
    delivery_id,
    if(delivery_id IN (FROM winners), 'appended', replace(any_value(outcome), 'loaded', 'duplicate_key')) AS outcome,
    count(*) FILTER (target = 'commune') AS communes_added,
    count(*) FILTER (target = 'bien') AS biens_added,
    count(*) FILTER (target = 'vente') AS ventes_added,
    (sum(ventes_added) OVER (ORDER BY delivery_id) + (SELECT count(*) FROM vente))::BIGINT AS ventes_after
FROM assessed LEFT JOIN added USING (delivery_id)
GROUP BY delivery_id
"""

PUBLISHED_COUNTS = _DELIVERIES + union_all(
    TABLES,
    lambda t: f"""
    SELECT '{t.name}' AS table_name, {len(t.fields)} AS column_count, count(*) AS csv_rows,
        count(*) FILTER (faulty) AS set_aside,
        count(*) FILTER (NOT faulty AND {t.key} IS NOT NULL AND delivery_id < latest) AS superseded,
        csv_rows - set_aside - superseded AS stored_rows
    FROM (
        SELECT *, max(delivery_id) OVER (PARTITION BY {t.key}, faulty) AS latest
        FROM typed_{t.name} WHERE problem IS NULL
    )""",
)

CORRECTED_SALES = f"""{_DELIVERIES},
    winners AS (
        FROM typed_vente WHERE id_vente IS NOT NULL AND NOT faulty AND problem IS NULL
        QUALIFY row_number() OVER (PARTITION BY id_vente ORDER BY delivery_id DESC, line_no DESC) = 1
    )
SELECT {", ".join(VENTE.columns)},
    if(id_vente IN (SELECT id_vente FROM vente), 'updated', 'inserted') AS merge_action, delivery_id
FROM winners
UNION ALL SELECT *, 'kept', NULL FROM vente ANTI JOIN winners USING (id_vente)
"""

CORRECTION_COUNTS = f"""{_DELIVERIES},
    compared AS (
        SELECT offered.delivery_id, max(CASE
            WHEN stored.id_vente IS NULL THEN 0
            WHEN stored.valeur_fonciere IS DISTINCT FROM offered.valeur_fonciere THEN 1
            WHEN {" OR ".join(f"stored.{name} IS DISTINCT FROM offered.{name}" for name in VENTE.columns)} THEN 2
            ELSE 3
        END) AS likeness
        FROM typed_vente AS offered LEFT JOIN vente AS stored ON stored.id_vente = offered.id_vente
        WHERE offered.id_vente IS NOT NULL AND NOT faulty AND problem IS NULL
        GROUP BY offered.delivery_id, line_no
    )
SELECT delivery_id, count(*) FILTER (likeness = 0) AS new_sales, count(*) FILTER (likeness = 1) AS repriced_sales,
    count(*) FILTER (likeness = 2) AS amended_sales, count(*) FILTER (likeness = 3) AS unchanged_sales
FROM compared GROUP BY delivery_id
"""
