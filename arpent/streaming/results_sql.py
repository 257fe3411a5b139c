"""DuckDB reference queries for the results of the streaming jobs once all input has been processed."""

from arpent.functions.rules_sql import divide_rounded
from arpent.plans.cells_sql import CLEANED_ROWS, CONVERTED, SALE_COMMUNE_KEY
from arpent.plans.preparation_sql import CLEAN_ROWS, COMMUNES, KEPT_ROWS
from arpent.plans.questions_sql import HAS_PRICE_AND_AREA, SALES_WITH_PROPERTY
from arpent.sheets import SALES

CLEAN_SALES = f"""
SELECT src_row, kept, id_commune, date_mutation, valeur_fonciere, surface_reelle_bati, code_type_local,
    nombre_pieces_principales, voie
FROM ({CLEAN_ROWS})
"""

MONTHLY_PRICES = f"""
SELECT code_departement, date_trunc('month', date_mutation)::DATE AS sale_month, count(*) AS nombre_ventes,
    count(*) FILTER {HAS_PRICE_AND_AREA} AS ventes_avec_prix,
    {divide_rounded(f"sum(valeur_fonciere) FILTER {HAS_PRICE_AND_AREA}", f"sum(surface_reelle_bati) FILTER {HAS_PRICE_AND_AREA}")} AS prix_moyen_m2
FROM ({KEPT_ROWS}) JOIN ({COMMUNES}) USING (id_commune)
WHERE date_mutation IS NOT NULL
GROUP BY 1, 2
"""

# Excludes `src_row`, whose value depends on which duplicate arrived first.
DISTINCT_SALES = f"""
SELECT {SALE_COMMUNE_KEY} AS id_commune, {CONVERTED["date_mutation"]} AS date_mutation,
    {CONVERTED["valeur_fonciere"]} AS valeur_fonciere, {CONVERTED["surface_reelle_bati"]} AS surface_reelle_bati, voie
FROM (SELECT DISTINCT {", ".join(SALES.cells)} {CLEANED_ROWS})
"""

DAILY_INTAKE = f"""
SELECT
    received_day,
    count(*) AS received_rows,
    count(*) FILTER (kept IS NULL) AS blank_rows,
    count(*) FILTER (NOT kept) AS rejected_rows,
    count(*) FILTER (kept) AS kept_rows,
    count(*) FILTER (kept AND date_mutation IS NULL) AS undated_rows,
    count(*) FILTER (kept AND valeur_fonciere IS NULL) AS unpriced_rows,
    count(*) FILTER (kept AND date_mutation < received_day - 60) AS late_rows
FROM (SELECT src_row, received_at::DATE AS received_day FROM raw_mutation) LEFT JOIN ({CLEAN_ROWS}) USING (src_row)
GROUP BY received_day
"""

ACTIVE_QUARTERS = f"""
SELECT id_commune, date_trunc('quarter', date_mutation)::DATE AS quarter_start, count(*) AS nombre_ventes,
    list(date_mutation ORDER BY date_mutation)[50] AS reached_on
FROM {SALES_WITH_PROPERTY} SEMI JOIN commune USING (id_commune)
WHERE date_mutation IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 50
"""

LATEST_SALES = """
SELECT id_bien, id_vente, date_mutation, valeur_fonciere,
    count(*) OVER property AS nombre_ventes, min(date_mutation) OVER property AS first_date
FROM vente
WHERE id_bien IS NOT NULL AND date_mutation IS NOT NULL
WINDOW property AS (PARTITION BY id_bien)
QUALIFY row_number() OVER (
    property ORDER BY date_mutation DESC, id_vente DESC NULLS LAST, valeur_fonciere DESC NULLS LAST
) = 1
"""
