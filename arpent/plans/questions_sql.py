"""DuckDB SQL equivalents of the `questions` jobs. Natural joins are safe: related tables share only the join key."""

from arpent.functions.rules_sql import divide_rounded

SALES_WITH_PROPERTY = "vente NATURAL JOIN bien"
SALES_WITH_COMMUNE = f"{SALES_WITH_PROPERTY} NATURAL JOIN commune"
SALES_WITH_DEPARTMENT = f"{SALES_WITH_COMMUNE} NATURAL JOIN departement"
SALES_WITH_REGION = f"{SALES_WITH_DEPARTMENT} NATURAL JOIN admin_region"
HAS_PRICE_AND_AREA = "(valeur_fonciere IS NOT NULL AND surface_reelle_bati > 0)"
PRICE_PER_M2 = divide_rounded("sum(valeur_fonciere)", "sum(surface_reelle_bati)")
FIRST_HALF = "year(date_mutation) = 2020 AND quarter(date_mutation) <= 2"

_APARTMENTS = "NATURAL JOIN (FROM type_local WHERE libelle_type_local = 'Appartement')"
_HOUSES = "NATURAL JOIN (FROM type_local WHERE libelle_type_local = 'Maison')"

SALES_COUNT = f"SELECT count(*) AS nombre_appartements_vendus FROM {SALES_WITH_PROPERTY} {_APARTMENTS} WHERE {FIRST_HALF}"

SALES_BY_REGION = f"""
SELECT nom_region, count(*) AS nombre_ventes_appartements
FROM {SALES_WITH_REGION} {_APARTMENTS} WHERE {FIRST_HALF} GROUP BY code_region, nom_region ORDER BY 2 DESC
"""

ROOM_SHARE = f"""
SELECT *, {divide_rounded("100 * nombre_ventes", f"({SALES_COUNT})")} AS proportion_pourcentage
FROM (
    SELECT nombre_pieces_principales AS nombre_pieces, count(*) AS nombre_ventes
    FROM {SALES_WITH_PROPERTY} {_APARTMENTS} WHERE {FIRST_HALF} GROUP BY ALL
)
ORDER BY 1 NULLS FIRST
"""

TOP_DEPARTMENTS = f"""
SELECT code_departement, nom_departement, {PRICE_PER_M2} AS prix_moyen_m2
FROM {SALES_WITH_DEPARTMENT} WHERE {HAS_PRICE_AND_AREA} GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 10
"""

REGIONAL_PRICE = f"""
SELECT {PRICE_PER_M2} AS prix_moyen_m2_maison_idf FROM {SALES_WITH_REGION} {_HOUSES} WHERE {HAS_PRICE_AND_AREA} AND code_region = '11'
"""

TOP_SALES = f"""
SELECT id_vente, nom_commune, nom_region, surface_reelle_bati AS surface_m2, valeur_fonciere
FROM {SALES_WITH_REGION} {_APARTMENTS} WHERE valeur_fonciere IS NOT NULL ORDER BY 5 DESC, 1, 2, 3, 4 LIMIT 10
"""

QUARTER_GROWTH = f"""
SELECT
    count_if(month(date_mutation) <= 3)::BIGINT AS ventes_t1,
    count(*) - ventes_t1 AS ventes_t2,
    {divide_rounded("100 * (ventes_t2 - ventes_t1)", "ventes_t1")} AS taux_evolution_pourcentage
FROM vente WHERE {FIRST_HALF}
"""

LARGE_HOME_PRICES = f"""
SELECT nom_region, count(*) AS nombre_ventes, {PRICE_PER_M2} AS prix_moyen_m2
FROM {SALES_WITH_REGION} {_APARTMENTS} WHERE {HAS_PRICE_AND_AREA} AND nombre_pieces_principales >= 5
GROUP BY code_region, nom_region ORDER BY 3 DESC
"""

ACTIVE_COMMUNES = f"""
SELECT id_commune, nom_commune, count(*) AS nombre_ventes_t1
FROM {SALES_WITH_COMMUNE} WHERE date_trunc('quarter', date_mutation) = '2020-01-01'
GROUP BY ALL HAVING count(*) >= 50 ORDER BY 3 DESC
"""

ROOM_PRICE_GAP = f"""
SELECT
    {divide_rounded("price_2", "area_2")} AS prix_m2_2_pieces,
    {divide_rounded("price_3", "area_3")} AS prix_m2_3_pieces,
    {divide_rounded("100 * (price_3 * area_2 - price_2 * area_3)", "price_2 * area_3")} AS difference_pourcentage
FROM (
    SELECT
        sum(valeur_fonciere) FILTER (nombre_pieces_principales = 2) AS price_2,
        sum(valeur_fonciere) FILTER (nombre_pieces_principales = 3) AS price_3,
        sum(surface_reelle_bati) FILTER (nombre_pieces_principales = 2) AS area_2,
        sum(surface_reelle_bati) FILTER (nombre_pieces_principales = 3) AS area_3
    FROM {SALES_WITH_PROPERTY} {_APARTMENTS} WHERE {HAS_PRICE_AND_AREA}
)
"""

TOP_COMMUNES = f"""
SELECT
    code_departement,
    nom_departement,
    row_number() OVER dearest::INTEGER AS rang,
    nom_commune,
    {divide_rounded("sum(valeur_fonciere)", "count(*)")} AS valeur_fonciere_moyenne
FROM {SALES_WITH_DEPARTMENT}
WHERE valeur_fonciere IS NOT NULL AND code_departement IN ('06', '13', '33', '59', '69')
GROUP BY code_departement, nom_departement, id_commune, nom_commune
WINDOW dearest AS (
    PARTITION BY code_departement
    ORDER BY (sum(valeur_fonciere) * 1e16::HUGEINT)::HUGEINT // count(*) DESC, id_commune, nom_commune, nom_departement
)
QUALIFY rang <= 3
ORDER BY 1, 3
"""

SALES_PER_THOUSAND = f"""
SELECT id_commune, nom_commune, population_totale, nombre_transactions,
    {divide_rounded("1000 * nombre_transactions", "population_totale")} AS transactions_pour_1000_habitants
FROM (FROM population_commune WHERE population_totale > 10000)
NATURAL JOIN (SELECT id_commune, nom_commune, count(*) AS nombre_transactions FROM {SALES_WITH_COMMUNE} GROUP BY ALL)
ORDER BY 5 DESC, 1, 2, 3 LIMIT 20
"""

# The twelve queries in report order, each with the 1-based position of its last column.
REPORT_QUERIES = {
    "sales_count": (SALES_COUNT, 1),
    "sales_by_region": (SALES_BY_REGION, 2),
    "room_share": (ROOM_SHARE, 3),
    "top_departments_by_price_m2": (TOP_DEPARTMENTS, 3),
    "regional_price_m2": (REGIONAL_PRICE, 1),
    "top_sales": (TOP_SALES, 5),
    "quarter_growth": (QUARTER_GROWTH, 3),
    "large_home_price_by_region": (LARGE_HOME_PRICES, 3),
    "active_communes": (ACTIVE_COMMUNES, 3),
    "room_price_gap": (ROOM_PRICE_GAP, 3),
    "top_communes_per_department": (TOP_COMMUNES, 5),
    "sales_per_thousand": (SALES_PER_THOUSAND, 5),
}

REPORT_SUMMARY = " UNION ALL ".join(
    f"""SELECT {query_number} AS question, '{name}' AS query_name, count(*) AS result_rows,
    max(#{last_col})::DECIMAL(20, 2) AS headline, sum(#{last_col})::DECIMAL(30, 2) AS control_total FROM ({query})"""
    for query_number, (name, (query, last_col)) in enumerate(REPORT_QUERIES.items(), 1)
)
