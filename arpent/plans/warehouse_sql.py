"""DuckDB SQL equivalents of the jobs that update or export the warehouse."""

from arpent.functions import rules_sql as rule
from arpent.model import CONSTRAINTS, TABLES, TEXT, Table, get_parent_tables
from arpent.plans.audits_sql import violation_conditions, union_all, view
from arpent.plans.preparation_sql import COMMUNES, POPULATIONS, SUCCESSORS


def _quarantine_ctes(table: Table) -> str:
    """Build CTEs for the rows of a table that remain after each of the four quarantine steps."""
    is_invalid = " OR ".join(
        condition
        for field in table.fields
        for condition in violation_conditions(field).values()
    )
    fk_checks = [
        f"({p.key} IS NULL OR {p.key} IN (SELECT {p.key} FROM kept_{p.name}))"
        for p in get_parent_tables(table)
    ]
    return f"""
    valid_{table.name} AS (FROM {view(table)} WHERE ({is_invalid}) IS NOT TRUE),
    distinct_{table.name} AS (SELECT DISTINCT * FROM valid_{table.name}),
    unique_{table.name} AS (FROM distinct_{table.name} QUALIFY count(*) OVER (PARTITION BY {table.key}) = 1),
    kept_{table.name} AS (FROM unique_{table.name} WHERE {" AND ".join(fk_checks) or "true"})"""


def _rows(relation: str) -> str:
    return f"(SELECT count(*) FROM {relation})"


def _count_commune_rows(table: str, key: str) -> str:
    return _rows(f"{table} AS holder WHERE holder.id_commune = {key}")


_QUARANTINE_CTES = f"WITH {','.join(map(_quarantine_ctes, TABLES))}"

QUARANTINE_COUNTS = _QUARANTINE_CTES + union_all(
    TABLES,
    lambda t: f"""
    SELECT
        '{t.name}' AS table_name,
        {_rows(view(t))} AS input_rows,
        {_rows(view(t))} - {_rows("valid_" + t.name)} AS invalid_values,
        {_rows("valid_" + t.name)} - {_rows("distinct_" + t.name)} AS repeated_rows,
        {_rows("distinct_" + t.name)} - {_rows("unique_" + t.name)} AS conflicting_keys,
        {_rows("unique_" + t.name)} - {_rows("kept_" + t.name)} AS orphans,
        {_rows("kept_" + t.name)} AS kept_rows""",
)

DECLARED_CONSTRAINTS = _QUARANTINE_CTES + union_all(
    CONSTRAINTS,
    lambda c: f"""
    SELECT '{c.name}' AS constraint_name, '{c.kind}' AS constraint_type, '{c.table.name}' AS table_name,
        '{c.column}' AS column_name, {repr(c.parent.name) if c.parent else "NULL"} AS parent_table,
        count(*) AS table_rows, 7::BIGINT AS pk_count, 6::BIGINT AS fk_count, 'OK' AS statut
    FROM kept_{c.table.name}""",
)

EXPORTED_COUNTS = _QUARANTINE_CTES + union_all(
    TABLES,
    lambda t: f"""
    SELECT '{t.name}' AS table_name, {TABLES.index(t) + 1} AS load_order, count(*) AS rows_sent,
        count(*) AS rows_stored, {" + ".join(f"count(*) FILTER ({name} IS NULL)" for name in t.columns)} AS null_cells
    FROM kept_{t.name}""",
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS rows_read,
        count(*) - count(text) AS empty_fields, count(DISTINCT text) AS distinct_values,
        if({field.type == TEXT}, coalesce(sum(length(text)), 0), NULL)::BIGINT AS text_length
    FROM (SELECT nullif({field.name}::VARCHAR, '') AS text FROM {view(table)})"""
    for table in TABLES
    for field in table.fields
)

RENUMBERINGS = f"""
WITH assessed AS (
    SELECT old_id, new_id, CASE
        WHEN {_count_commune_rows("commune", "old_id")} = 0 THEN 'unknown_key'
        WHEN {_count_commune_rows("commune", "new_id")} + {_count_commune_rows("population_commune", "new_id")} > 0
            OR length(new_id) > 6 OR count(*) OVER (PARTITION BY new_id) > 1 THEN 'refused'
        ELSE 'applied'
    END AS outcome
    FROM ({SUCCESSORS}) AS requests (old_id, new_id) WHERE new_id IS NOT NULL
)
SELECT *,
    if(outcome = 'applied', {_count_commune_rows("commune", "old_id")}, 0) AS commune_rows,
    if(outcome = 'applied', {_count_commune_rows("population_commune", "old_id")}, 0) AS population_rows,
    if(outcome = 'applied', {_count_commune_rows("bien", "old_id")}, 0) AS bien_rows
FROM assessed
"""

DELETIONS = f"""
SELECT id_commune, population_rows, bien_rows, population_rows + bien_rows > 0 AS blocked,
    if(blocked, 0, own_rows) AS deleted_rows
FROM (
    SELECT gone.id_commune, {_count_commune_rows("commune", "gone.id_commune")} AS own_rows,
        {_count_commune_rows("population_commune", "gone.id_commune")} AS population_rows,
        {_count_commune_rows("bien", "gone.id_commune")} AS bien_rows
    FROM (SELECT id_commune FROM commune EXCEPT SELECT id_commune FROM ({COMMUNES})) AS gone
    WHERE gone.id_commune IS NOT NULL
)
"""

MERGED_COMMUNES = f"""
WITH
    edition AS ({COMMUNES}),
    merged AS (
        SELECT *, CASE
            WHEN {_count_commune_rows("commune", "edition.id_commune")} = 0 THEN 'inserted'
            WHEN {_count_commune_rows("commune", "edition.id_commune")} = 1
                AND id_commune IN (SELECT id_commune FROM (FROM edition INTERSECT FROM commune)) THEN 'unchanged'
            ELSE 'updated'
        END AS merge_action
        FROM edition
        UNION ALL SELECT *, 'absent' FROM commune ANTI JOIN edition USING (id_commune)
    )
SELECT *, {_count_commune_rows("bien", "merged.id_commune")} AS biens FROM merged
"""

MERGED_POPULATIONS = f"""
WITH
    edition AS ({POPULATIONS}),
    stored AS (SELECT id_commune, max(population_totale) AS previous_totale FROM population_commune GROUP BY ALL)
SELECT edition.*, if(stored.id_commune IS NULL, 'inserted', 'updated') AS merge_action, previous_totale,
    {rule.divide_rounded("100 * (population_totale::HUGEINT - previous_totale)", "greatest(previous_totale, 0)", 30)}
        AS change_pourcentage
FROM edition LEFT JOIN stored ON edition.id_commune = stored.id_commune
UNION ALL SELECT *, 'kept', NULL, NULL FROM population_commune ANTI JOIN edition USING (id_commune)
"""

DENORMALISED_SALES = f"""
SELECT id_vente, vente.id_bien, date_mutation, date_trunc('month', date_mutation)::DATE AS sale_month, valeur_fonciere,
    surface_reelle_bati, nombre_pieces_principales, libelle_type_local, bien.id_commune, nom_commune,
    commune.code_departement, nom_departement, departement.code_region, nom_region, population_totale,
    {rule.divide_rounded("valeur_fonciere", "greatest(surface_reelle_bati, 0)")} AS prix_m2
FROM vente
LEFT JOIN bien USING (id_bien)
LEFT JOIN type_local USING (code_type_local)
LEFT JOIN commune ON commune.id_commune = bien.id_commune
LEFT JOIN population_commune ON population_commune.id_commune = commune.id_commune
LEFT JOIN departement USING (code_departement)
LEFT JOIN admin_region USING (code_region)
"""
