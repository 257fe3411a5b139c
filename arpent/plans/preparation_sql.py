"""DuckDB SQL equivalents of the `preparation`, `incremental` and `flow` jobs."""

from arpent.functions import rules_sql as rule
from arpent.model import BIEN, TABLES, VENTE
from arpent.plans.cells_sql import CONVERTED, IS_NON_BLANK_ROW, SALE_COMMUNE_KEY


def _first_row_per_key(key: str, columns: str, sheet: str = "raw_geographie") -> str:
    return f"""
    SELECT * EXCLUDE (src_row) FROM (SELECT {columns}, src_row FROM {sheet})
    WHERE {key} IS NOT NULL
    QUALIFY src_row = min(src_row) OVER (PARTITION BY {key})
    """


REGIONS = _first_row_per_key(
    "code_region", f"{rule.padded('reg_code', 2)} AS code_region, reg_nom AS nom_region"
)

DEPARTMENTS = _first_row_per_key(
    "code_departement",
    f"""{rule.padded("dep_code", 2)} AS code_departement, dep_nom AS nom_departement,
    {rule.padded("reg_code", 2)} AS code_region""",
)

COMMUNES = _first_row_per_key(
    "id_commune",
    f"""{rule.padded("com_code", 5)} AS id_commune, {rule.padded("dep_code", 2)} AS code_departement,
    right(id_commune, 3) AS code_commune, com_nom AS nom_commune""",
)

SUCCESSORS = _first_row_per_key(
    "id_commune",
    f"""{rule.padded("com_code", 5)} AS id_commune,
    nullif({rule.padded("com_code_suivant", 5)}, id_commune) AS successor""",
)

_CENSUS = _first_row_per_key(
    "id_commune",
    f"""{rule.build_commune_key("coddep", "codcom")} AS id_commune, {rule.to_integer("pmun")} AS population_municipale,
    {rule.to_integer("pcap")} AS population_comptee_a_part, {rule.to_integer("ptot")} AS population_totale""",
    "raw_population",
)

POPULATIONS = f"FROM ({_CENSUS}) SEMI JOIN ({COMMUNES}) USING (id_commune)"

ROUTED_ROWS = f"""
SELECT *, if(kept, count(*) FILTER (kept) OVER (ORDER BY src_row), NULL) AS id_vente
FROM (
    SELECT *, coalesce(id_commune IN (SELECT id_commune FROM ({COMMUNES})), false) AS kept
    FROM (SELECT *, {SALE_COMMUNE_KEY} AS id_commune FROM raw_mutation WHERE {IS_NON_BLANK_ROW})
)
"""

CLEAN_ROWS = f"""
SELECT
    src_row, src_file, received_at, kept, id_vente, id_vente AS id_bien, id_commune,
    {CONVERTED["no_voie"]} AS numero_voie,
    {rule.cleaned("btq")} AS btq,
    {rule.cleaned("type_de_voie")} AS type_voie,
    {rule.cleaned("voie")} AS voie,
    {rule.padded("code_postal", 5)} AS code_postal,
    {CONVERTED["surface_carrez_du_1er_lot"]} AS surface_carrez,
    {CONVERTED["surface_reelle_bati"]} AS surface_reelle_bati,
    {CONVERTED["nombre_pieces_principales"]} AS nombre_pieces_principales,
    {CONVERTED["code_type_local"]} AS code_type_local,
    {rule.cleaned("type_local")} AS label,
    {CONVERTED["no_disposition"]} AS numero_disposition,
    {CONVERTED["date_mutation"]} AS date_mutation,
    {rule.cleaned("nature_mutation")} AS nature_mutation,
    {CONVERTED["valeur_fonciere"]} AS valeur_fonciere,
    {CONVERTED["nombre_de_lots"]} AS nombre_lots
FROM ({ROUTED_ROWS})
"""

KEPT_ROWS = f"FROM ({CLEAN_ROWS}) WHERE kept"

ROUTED_SALES = f"SELECT src_row, id_commune, kept, id_vente FROM ({ROUTED_ROWS})"

SALE_IDS = f"SELECT src_row, src_file, id_vente {KEPT_ROWS}"

PROPERTIES = f"SELECT {', '.join(BIEN.columns)} {KEPT_ROWS}"

SALES = f"SELECT {', '.join(VENTE.columns)} {KEPT_ROWS}"

_DEFAULT_LABEL = """CASE code_type_local
    WHEN 1 THEN 'Maison' WHEN 2 THEN 'Appartement' WHEN 3 THEN 'Dépendance'
    WHEN 4 THEN 'Local industriel et commercial ou assimilé' ELSE 'Non renseigné'
END"""

PROPERTY_TYPES = f"""
SELECT code_type_local, coalesce(max(label), {_DEFAULT_LABEL}) AS libelle_type_local
{KEPT_ROWS} AND code_type_local IS NOT NULL
GROUP BY code_type_local
"""

SALES_PER_LABEL = f"""
SELECT code_type_local, coalesce(label, {_DEFAULT_LABEL}) AS libelle_type_local, count(*) AS nombre_ventes
{KEPT_ROWS} AND code_type_local IS NOT NULL
GROUP BY ALL
"""

_WRITTEN_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal,
    count(*) AS rows_written, count(nullif({name}::VARCHAR, '')) AS filled FROM new_{table.name}"""
    for table in TABLES
    for ordinal, name in enumerate(table.columns, 1)
)

PREPARED_COLUMNS = f"""
WITH
    new_region AS MATERIALIZED ({REGIONS}),
    new_departement AS MATERIALIZED ({DEPARTMENTS}),
    new_commune AS MATERIALIZED ({COMMUNES}),
    new_population_commune AS MATERIALIZED ({POPULATIONS}),
    new_type_local AS MATERIALIZED ({PROPERTY_TYPES}),
    new_bien AS MATERIALIZED ({PROPERTIES}),
    new_vente AS MATERIALIZED ({SALES}),
    rejected AS (SELECT count(*) FROM ({ROUTED_ROWS}) WHERE NOT kept)
SELECT *, if(table_name IN ('bien', 'vente'), (FROM rejected), NULL) AS rejected_rows FROM ({_WRITTEN_COLUMNS})
"""

SALES_BY_ARRIVAL_MONTH = f"""
SELECT
    row_number() OVER (ORDER BY date_trunc('month', received_at), src_row) AS id_vente,
    date_trunc('month', received_at)::DATE AS batch_month,
    src_row, id_commune, date_mutation, valeur_fonciere
{KEPT_ROWS}
"""

_BARE_NAME = (
    r"regexp_replace(strip_accents(upper(nom_commune)), '[^\p{L}\p{N}]', '', 'g')"
)

PROPOSED_COMMUNES = f"""
WITH
    known AS (SELECT id_commune, upper(code_departement) AS department, {_BARE_NAME} AS name FROM ({COMMUNES})),
    rejected AS (
        SELECT src_row, id_commune AS rejected_key, upper({rule.padded("code_departement", 2)}) AS department,
            nullif({_BARE_NAME}, '') AS name
        FROM ({ROUTED_ROWS}) WHERE NOT kept
    ),
    matched AS (
        SELECT
            *,
            (
                SELECT min(id_commune) FROM known
                WHERE length(rejected_key) = 6 AND rejected_key[:2] = '97' AND id_commune = '97' || rejected_key[4:]
            ) AS by_key,
            (
                SELECT if(count(*) = 1, min(id_commune), NULL) FROM known
                WHERE known.department = rejected.department AND known.name = rejected.name
            ) AS by_name
        FROM rejected
    )
SELECT
    src_row, rejected_key,
    CASE WHEN by_key IS NOT NULL THEN 'overseas' WHEN by_name IS NOT NULL THEN 'name' END AS matched_by,
    coalesce(by_key, by_name) AS proposed_id
FROM matched
"""

DEEDS = f"""
SELECT
    min(id_vente) AS first_id_vente, id_commune, date_mutation, valeur_fonciere, count(*) AS properties,
    (sum(surface_reelle_bati) FILTER (surface_reelle_bati > 0))::DECIMAL(20, 2) AS surface_totale,
    {rule.divide_rounded("valeur_fonciere", "surface_totale")} AS prix_m2
FROM (SELECT min(id_vente) AS id_vente, {", ".join(BIEN.columns[1:] + VENTE.columns[2:])} {KEPT_ROWS} GROUP BY ALL)
WHERE date_mutation IS NOT NULL AND valeur_fonciere IS NOT NULL
GROUP BY id_commune, date_mutation, numero_disposition, valeur_fonciere
"""

PRICE_RANKING_FROM_SHEETS = f"""
SELECT
    code_departement,
    {rule.present("any_value(nom_departement)")} AS nom_departement,
    {rule.divide_rounded("sum(valeur_fonciere)", "sum(surface_reelle_bati)")} AS prix_moyen_m2
FROM ({KEPT_ROWS}) JOIN ({COMMUNES}) USING (id_commune) JOIN ({DEPARTMENTS}) USING (code_departement)
WHERE valeur_fonciere IS NOT NULL AND surface_reelle_bati > 0
GROUP BY code_departement
ORDER BY prix_moyen_m2 DESC, code_departement
LIMIT 10
"""
