"""DuckDB reference queries for the exact (non-approximate) jobs in `analyses` and `resolution`."""

from arpent.functions.rules_sql import normalize_name, padded, divide_rounded
from arpent.plans.preparation_sql import ROUTED_SALES, SUCCESSORS
from arpent.plans.questions_sql import (
    FIRST_HALF,
    SALES_WITH_COMMUNE,
    SALES_WITH_REGION,
    PRICE_PER_M2,
    HAS_PRICE_AND_AREA,
    SALES_WITH_PROPERTY,
)

PRICE_ROLLUP = f"""
SELECT
    CASE grouping(code_region, code_departement, id_commune)
        WHEN 0 THEN 'commune' WHEN 1 THEN 'departement' WHEN 3 THEN 'region' ELSE 'pays'
    END AS geo_level,
    code_region, code_departement, id_commune, count(*) AS nombre_ventes,
    sum(valeur_fonciere)::DECIMAL(30, 2) AS valeur_totale, sum(surface_reelle_bati)::DECIMAL(30, 2) AS surface_totale,
    {PRICE_PER_M2} AS prix_moyen_m2
FROM {SALES_WITH_REGION} WHERE {HAS_PRICE_AND_AREA}
GROUP BY ROLLUP (code_region, code_departement, id_commune)
"""

MONTHLY_PRICE_TREND = f"""
WITH
    active AS (
        SELECT code_departement, date_trunc('month', date_mutation)::DATE AS sale_month, count(*) AS sales,
            sum(valeur_fonciere) AS price, sum(surface_reelle_bati) AS area
        FROM {SALES_WITH_COMMUNE} WHERE {HAS_PRICE_AND_AREA} AND date_mutation IS NOT NULL AND code_departement IS NOT NULL GROUP BY ALL
    ),
    calendar AS (
        SELECT code_departement,
            unnest(generate_series(min(sale_month), max(sale_month), INTERVAL 1 MONTH))::DATE AS sale_month
        FROM active GROUP BY code_departement
    ),
    months AS (
        SELECT *, {divide_rounded("price", "area")} AS prix_moyen_m2, lag(prix_moyen_m2) OVER recent AS previous,
            sum(price) OVER recent AS recent_price, sum(area) OVER recent AS recent_area
        FROM calendar NATURAL LEFT JOIN active
        WINDOW recent AS (PARTITION BY code_departement ORDER BY sale_month ROWS 2 PRECEDING)
    )
SELECT code_departement, sale_month, coalesce(sales, 0) AS nombre_ventes, prix_moyen_m2,
    {divide_rounded("recent_price", "recent_area")} AS prix_m2_3_mois,
    {divide_rounded("100 * (prix_moyen_m2 - previous)", "previous")} AS evolution_pourcentage
FROM months
"""

DEPARTMENT_GROWTH = f"""
SELECT *,
    if(ventes_t1 > 0, rank() OVER (ORDER BY taux_evolution_pourcentage DESC NULLS LAST), NULL)::INTEGER AS rang
FROM (
    SELECT code_departement, count(*) FILTER (month(date_mutation) <= 3) AS ventes_t1,
        count(*) - ventes_t1 AS ventes_t2,
        {divide_rounded("100 * (ventes_t2 - ventes_t1)", "ventes_t1")} AS taux_evolution_pourcentage
    FROM {SALES_WITH_COMMUNE} WHERE {FIRST_HALF} AND code_departement IS NOT NULL GROUP BY code_departement
)
"""

COMMUNE_PROFILES = f"""
SELECT
    id_commune,
    count(id_bien) AS nombre_ventes,
    count(*) FILTER (code_type_local = 1) AS ventes_maisons,
    count(*) FILTER (code_type_local = 2) AS ventes_appartements,
    count(DISTINCT id_bien) AS biens_vendus,
    {divide_rounded(f"sum(valeur_fonciere) FILTER {HAS_PRICE_AND_AREA}", f"sum(surface_reelle_bati) FILTER {HAS_PRICE_AND_AREA}")} AS prix_moyen_m2,
    residents AS population_totale,
    {divide_rounded("1000 * nombre_ventes", "greatest(residents, 0)")} AS ventes_pour_1000
FROM (
    SELECT id_commune, max(population_totale) AS residents
    FROM commune NATURAL LEFT JOIN population_commune WHERE id_commune IS NOT NULL GROUP BY ALL
)
NATURAL LEFT JOIN (FROM {SALES_WITH_PROPERTY})
GROUP BY id_commune, residents
"""

COMMUNE_QUARTILES = f"""
SELECT id_commune, code_type_local, count(*) AS nombre_ventes, quantile_cont(unit_price, 0.25) AS q1_m2,
    quantile_cont(unit_price, 0.5) AS median_m2, quantile_cont(unit_price, 0.75) AS q3_m2
FROM (SELECT *, valeur_fonciere / surface_reelle_bati AS unit_price FROM {SALES_WITH_PROPERTY} WHERE {HAS_PRICE_AND_AREA})
WHERE id_commune IS NOT NULL
GROUP BY ALL
"""

PRICE_OUTLIERS = f"""
SELECT id_vente, code_departement, code_type_local, prix_m2, quantile_disc(prix_m2, 0.5) OVER peers AS median_m2,
    CASE WHEN prix_m2 > 5 * median_m2 THEN 'high' WHEN 5 * prix_m2 < median_m2 THEN 'low' END AS side
FROM (SELECT *, {divide_rounded("valeur_fonciere", "surface_reelle_bati")} AS prix_m2 FROM {SALES_WITH_COMMUNE} WHERE {HAS_PRICE_AND_AREA})
WHERE code_departement IS NOT NULL AND code_type_local IS NOT NULL
WINDOW peers AS (PARTITION BY code_departement, code_type_local)
QUALIFY count(*) OVER peers >= 5 AND side IS NOT NULL
"""

RESALE_GAINS = f"""
WITH sales AS (
    SELECT id_bien, date_mutation AS sold, max(valeur_fonciere) AS price
    FROM vente WHERE valeur_fonciere >= 1000 GROUP BY ALL
)
SELECT later.id_bien, later.sold AS date_mutation, later.price AS valeur_fonciere, earlier.sold AS previous_date,
    earlier.price AS previous_price, (later.sold - earlier.sold)::INTEGER AS days_held,
    {divide_rounded("100 * (later.price - earlier.price)", "earlier.price")} AS gain_pourcentage
FROM sales AS later ASOF JOIN sales AS earlier ON later.id_bien = earlier.id_bien AND later.sold > earlier.sold
"""

COMPARABLE_VALUES = f"""
SELECT id_vente, id_bien, date_mutation, valeur_fonciere, comparables,
    {divide_rounded("surface_reelle_bati * their_price", "their_area", 30)} AS estimated_value
FROM (
    SELECT *, count(valeur_fonciere) OVER peers AS comparables, sum(valeur_fonciere) OVER peers AS their_price,
        sum(surface_reelle_bati) FILTER (valeur_fonciere IS NOT NULL) OVER peers AS their_area
    FROM {SALES_WITH_PROPERTY}
    WHERE surface_reelle_bati > 0
        AND COLUMNS(['date_mutation', 'id_commune', 'code_type_local', 'nombre_pieces_principales']) IS NOT NULL
    WINDOW peers AS (
        PARTITION BY id_commune, code_type_local, nombre_pieces_principales ORDER BY date_mutation
        RANGE BETWEEN INTERVAL 180 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
"""

BUSIEST_STREETS = f"""
SELECT id_commune, street_name, count(*) AS estimated_sales, sum(count(*)) OVER ()::BIGINT AS total_sales
FROM (SELECT id_commune, {normalize_name("voie")} AS street_name FROM {SALES_WITH_PROPERTY})
WHERE id_commune IS NOT NULL AND street_name <> ''
GROUP BY id_commune, street_name
QUALIFY 2000 * estimated_sales >= total_sales
"""

COMMUNE_SUCCESSORS = f"""
WITH RECURSIVE
    directory AS MATERIALIZED ({SUCCESSORS}),
    walks (origin, reached, visited) AS (
        SELECT id_commune, id_commune, []::VARCHAR[] FROM directory
        UNION ALL
        SELECT origin, successor, list_append(visited, reached) FROM walks JOIN directory ON id_commune = reached
        WHERE successor IS NOT NULL AND NOT list_contains(visited, reached)
    ),
    ends AS (
        SELECT origin, reached AS final_id, len(visited)::INTEGER AS hops,
            CASE WHEN hops = 0 THEN 'current' WHEN id_commune IS NULL THEN 'dangling' ELSE 'replaced' END AS ending
        FROM walks LEFT JOIN directory ON id_commune = reached WHERE successor IS NULL
    )
SELECT id_commune, coalesce(ending, 'loop') AS outcome, final_id, hops, coalesce(sales, 0) AS own_sales,
    if(final_id IS NULL, NULL, sum(own_sales) OVER (PARTITION BY final_id))::BIGINT AS pooled_sales
FROM directory
LEFT JOIN ends ON origin = id_commune
LEFT JOIN (SELECT id_commune, count(*) AS sales FROM ({ROUTED_SALES}) GROUP BY ALL) USING (id_commune)
"""

SAME_PROPERTIES = f"""
WITH RECURSIVE
    located AS (SELECT DISTINCT *, nullif({normalize_name("voie")}, '') AS street FROM bien WHERE id_bien IS NOT NULL),
    links AS MATERIALIZED (
        SELECT DISTINCT one.id_bien AS here, other.id_bien AS there
        FROM located AS one JOIN located AS other USING (id_commune, numero_voie, code_type_local, street)
        WHERE one.btq IS NOT DISTINCT FROM other.btq AND (
            one.surface_carrez > 0 AND one.surface_carrez = other.surface_carrez
            OR one.surface_reelle_bati > 0 AND one.surface_reelle_bati = other.surface_reelle_bati
                AND one.nombre_pieces_principales = other.nombre_pieces_principales
        )
    ),
    reach (id_bien, reached) AS (
        SELECT id_bien, id_bien FROM located
        UNION SELECT id_bien, there FROM reach JOIN links ON here = reached
    )
SELECT id_bien, min(reached) AS property_id, count(DISTINCT reached) AS group_size FROM reach GROUP BY id_bien
"""

PROPOSED_COMMUNE_KEYS = f"""
WITH
    orphans AS (
        SELECT id_commune, code_postal, count(*) AS biens FROM bien
        WHERE NOT EXISTS (FROM commune WHERE commune.id_commune = bien.id_commune) GROUP BY 1, 2
    ),
    tidied AS (SELECT *, upper({padded("id_commune", 5)}) AS form FROM orphans),
    candidates AS (
        SELECT *,
            (SELECT any_value(id_commune) FROM commune WHERE id_commune = form) AS by_form,
            (
                SELECT if(count(DISTINCT id_commune) = 1, any_value(id_commune), NULL)
                FROM bien NATURAL JOIN commune WHERE bien.code_postal = tidied.code_postal
            ) AS by_postcode
        FROM tidied
    )
SELECT id_commune, code_postal, biens,
    CASE WHEN by_form IS NOT NULL THEN 'form' WHEN by_postcode IS NOT NULL THEN 'postcode' END AS matched_by,
    coalesce(by_form, by_postcode) AS proposed_id
FROM candidates
"""


def _assign_publication_level(level: str, source: str, *partition_columns: str) -> str:
    """Build SQL that assigns `level` to unassigned rows whose group passes the minimum count and dominance rules."""
    return f"""
    SELECT * REPLACE (coalesce(geo_level, if(
        count(*) OVER cell >= 5 AND max(price) OVER cell <= 0.85 * sum(price) OVER cell, '{level}', NULL
    )) AS geo_level)
    FROM {source} WINDOW cell AS (PARTITION BY {", ".join(["geo_level", "code_type_local", *partition_columns])})
    """


PUBLISHABLE_PRICES = f"""
WITH
    items AS (
        SELECT DISTINCT code_departement, id_commune, date_mutation, numero_disposition, valeur_fonciere, id_bien,
            code_type_local, surface_reelle_bati
        FROM {SALES_WITH_PROPERTY} NATURAL JOIN (SELECT id_commune, min(code_departement) AS code_departement FROM commune GROUP BY 1)
        WHERE valeur_fonciere >= 1000 AND surface_reelle_bati > 0
    ),
    sold AS (
        SELECT NULL::VARCHAR AS geo_level, code_departement, id_commune, count(*) AS biens,
            first(code_type_local ORDER BY surface_reelle_bati DESC, code_type_local DESC) AS code_type_local,
            valeur_fonciere::DECIMAL(30, 2) AS price, sum(surface_reelle_bati) AS area
        FROM items GROUP BY code_departement, id_commune, date_mutation, numero_disposition, valeur_fonciere
    ),
    in_communes AS ({_assign_publication_level("commune", "sold", "id_commune")}),
    in_departments AS ({_assign_publication_level("departement", "in_communes", "code_departement")}),
    in_country AS ({_assign_publication_level("pays", "in_departments")})
SELECT coalesce(geo_level, 'withheld') AS geo_level,
    if(geo_level IN ('commune', 'departement'), code_departement, NULL) AS code_departement,
    if(geo_level = 'commune', id_commune, NULL) AS id_commune,
    code_type_local, count(*) AS actes, sum(biens) AS biens,
    if(count(geo_level) > 0, {divide_rounded("sum(price)", "sum(area)")}, NULL) AS prix_moyen_m2
FROM in_country GROUP BY 1, 2, 3, 4
"""
