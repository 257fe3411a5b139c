"""DuckDB SQL queries for the expected output of the `cells` jobs."""

from collections.abc import Callable, Iterable

from arpent.functions import rules_sql as rule
from arpent.operators.normalise import (
    CODE_CELLS,
    DECIMAL_CELLS,
    INTEGER_CELLS,
    TEXT_CELLS,
)
from arpent.sheets import SALES


def select_list(columns: Iterable[str], build_expr: Callable[[str], str]) -> str:
    return ", ".join(f"{build_expr(column)} AS {column}" for column in columns)


IS_NON_BLANK_ROW = (
    f"coalesce({', '.join(SALES.cells)}, nom_commune, nom_acquereur) IS NOT NULL"
)
SALE_COMMUNE_KEY = rule.build_commune_key("code_departement", "code_commune")
CONVERTED = {
    **{column: rule.to_integer(column) for column in INTEGER_CELLS},
    **{
        column: rule.to_decimal(column, decimal_type)
        for column, decimal_type in DECIMAL_CELLS.items()
    },
    "date_mutation": rule.to_date("date_mutation"),
}
CLEANED_ROWS = f"""
FROM (SELECT src_row, src_file, received_at, {select_list(SALES.cells, rule.cleaned)} FROM raw_mutation)
WHERE coalesce({", ".join(SALES.cells)}) IS NOT NULL
"""

MINIMISED_SALES = f"SELECT src_row, {', '.join(SALES.cells)} FROM raw_mutation WHERE {IS_NON_BLANK_ROW}"

NON_BLANK_ROWS = (
    f"SELECT src_row, src_file, received_at FROM raw_mutation WHERE {IS_NON_BLANK_ROW}"
)

CLEAN_TEXT = (
    f"SELECT src_row, {select_list(TEXT_CELLS, rule.cleaned)} FROM raw_mutation"
)

TEXT_WITHOUT_BLANKS = (
    f"SELECT src_row, {select_list(TEXT_CELLS, rule.present)} FROM raw_mutation"
)

PADDED_CODES = f"""
SELECT src_row, {select_list(CODE_CELLS, lambda column: rule.padded(column, CODE_CELLS[column]))}, {SALE_COMMUNE_KEY} AS id_commune
FROM raw_mutation
"""

CENSUS_KEYS = f"""
SELECT src_row, coddep, codcom, {rule.build_commune_key("coddep", "codcom")} AS id_commune FROM raw_population
"""

DIRECTORY_KEYS = f"""
SELECT src_row, com_code, {rule.padded("com_code", 5)} AS id_commune, right(id_commune, 3) AS code_commune
FROM raw_geographie
"""

INTEGERS = (
    f"SELECT src_row, {select_list(INTEGER_CELLS, CONVERTED.get)} FROM raw_mutation"
)

DECIMALS = (
    f"SELECT src_row, {select_list(DECIMAL_CELLS, CONVERTED.get)} FROM raw_mutation"
)

DATES = f"""
SELECT src_row, {rule.to_date("cell")} AS date_mutation, {rule.is_ambiguous_date("cell")} AS ambiguous
FROM (SELECT src_row, date_mutation AS cell FROM raw_mutation)
"""

_DATE_CANDIDATE_SUPPORT = f"""
WITH
    dated AS (FROM ({DATES}) JOIN (SELECT src_row, received_at::DATE AS arrival FROM raw_mutation) USING (src_row)),
    delays AS (SELECT floor((arrival - date_mutation) / 7) AS weeks FROM dated WHERE NOT ambiguous),
    readings AS (
        SELECT src_row, arrival, date_mutation AS month_first,
            try_strptime(date_mutation::VARCHAR, '%Y-%d-%m')::DATE AS day_first
        FROM dated WHERE ambiguous
    )
SELECT src_row, month_first, day_first,
    (SELECT count(*) FROM delays WHERE weeks = floor((arrival - month_first) / 7)) AS month_first_support,
    (SELECT count(*) FROM delays WHERE weeks = floor((arrival - day_first) / 7)) AS day_first_support
FROM readings
"""

RESOLVED_DATES = f"""
SELECT *, if(month_first_support < day_first_support, day_first, month_first) AS date_mutation
FROM ({_DATE_CANDIDATE_SUPPORT})
"""

_CELL_OUTCOMES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {rule.cleaned(column)} AS text, {cast_expr} IS NULL AS failed
    FROM raw_mutation WHERE {IS_NON_BLANK_ROW}"""
    for column, cast_expr in CONVERTED.items()
)

COERCION_LOSSES = f"""
WITH texts AS (SELECT *, count(*) AS cells FROM ({_CELL_OUTCOMES}) GROUP BY ALL)
SELECT
    column_name,
    coalesce(sum(cells) FILTER (text IS NULL), 0)::BIGINT AS missing_cells,
    coalesce(sum(cells) FILTER (NOT failed), 0)::BIGINT AS converted_cells,
    coalesce(sum(cells) FILTER (failed AND text IS NOT NULL), 0)::BIGINT AS lost_cells,
    count(text) FILTER (failed) AS distinct_lost,
    first(text ORDER BY cells DESC, text) FILTER (failed AND text IS NOT NULL) AS commonest_lost
FROM (SELECT unnest({list(CONVERTED)}) AS column_name) LEFT JOIN texts USING (column_name)
GROUP BY column_name
"""

DUPLICATE_ROWS = f"""
SELECT
    min(src_row) AS first_src_row,
    max(src_row) AS last_src_row,
    count(*) AS copies,
    count(DISTINCT src_file) AS files,
    (max(received_at)::DATE - min(received_at)::DATE)::INTEGER AS days_between
{CLEANED_ROWS}
GROUP BY {", ".join(SALES.cells)}
HAVING count(*) > 1
"""

BUYER_LEAKS = " UNION ALL ".join(
    f"""SELECT src_row, '{column}' AS column_name, src_file FROM raw_mutation
    WHERE contains({rule.normalize_name(rule.cleaned(column))}, {rule.normalize_name(rule.cleaned("nom_acquereur"))})"""
    for column in TEXT_CELLS
)
