"""The twelve market report queries. See `arpent.operators.market` for how sales are joined and priced."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, row_number

from arpent.frames import is_small, aliased_exprs, create_small_df, union_all
from arpent.functions.ratios import (
    exact_ratio,
    percent_change,
    safe_divide,
    to_hundredths,
)
from arpent.model import (
    APARTMENT,
    COMMUNE,
    DEPARTEMENT,
    HOUSE,
    POPULATION,
    REGION,
    TYPE_LABELS,
    Period,
)
from arpent.operators.market import PRICE_PER_M2, Market, SalesSelection, sum_totals
from arpent.sources.scratch import materialise

APARTMENTS = TYPE_LABELS[APARTMENT]
HOUSES = TYPE_LABELS[HOUSE]
CAPITAL_REGION = "11"
TARGET_DEPARTMENTS = ("06", "13", "33", "59", "69")
REPORT_YEAR = 2020

# Number of candidates `top_sales` shortlists by price, across all property types, per requested result row.
_SHORTLIST_FACTOR = 20


def first_quarter(year: int) -> Period:
    return Period(date(year, 1, 1), date(year, 3, 31))


def first_half(year: int) -> Period:
    return Period(date(year, 1, 1), date(year, 6, 30))


FIRST_QUARTER = first_quarter(REPORT_YEAR)
FIRST_HALF = first_half(REPORT_YEAR)


def sales_count(
    market: SalesSelection, kind: str = APARTMENTS, period: Period = FIRST_HALF
) -> DataFrame:
    """Return a single row with the sales count for a property type and period."""
    return (
        market.of_kind(kind)
        .during(period)
        .totals()
        .selectExpr("coalesce(sales, 0) AS nombre_appartements_vendus")
    )


def sales_by_region(
    market: SalesSelection, kind: str = APARTMENTS, period: Period = FIRST_HALF
) -> DataFrame:
    """Count sales per region for a property type and period, highest count first."""
    communes = (
        market.of_kind(kind).during(period).by_place(COMMUNE, DEPARTEMENT, REGION)
    )
    regions = sum_totals(communes, "code_region", "nom_region").orderBy(
        *_ranking_order("sales", "code_region")
    )
    return regions.selectExpr("nom_region", "sales AS nombre_ventes_appartements")


def room_share(
    market: SalesSelection, kind: str = APARTMENTS, period: Period = FIRST_HALF
) -> DataFrame:
    """Compute the share of sales by room count for a property type and period. Nulls form their own group."""
    room_totals = (
        market.of_kind(kind).during(period).totals("nombre_pieces_principales")
    )
    return (
        room_totals.withColumn("all_sales", F.sum("sales").over(Window.partitionBy()))
        .selectExpr(
            "nombre_pieces_principales AS nombre_pieces",
            "sales AS nombre_ventes",
            f"{safe_divide('100 * sales', 'all_sales')} AS proportion_pourcentage",
        )
        .orderBy("nombre_pieces")
    )


def top_departments_by_price_m2(market: SalesSelection, count: int = 10) -> DataFrame:
    """Return the top departments by price per square metre, over priced sales of any type and date."""
    department_cols = ("code_departement", "nom_departement")
    departments = sum_totals(
        market.priced().by_place(COMMUNE, DEPARTEMENT), *department_cols
    )
    prices = departments.select(
        *department_cols, *aliased_exprs(prix_moyen_m2=PRICE_PER_M2)
    )
    return prices.orderBy(*_ranking_order("prix_moyen_m2", *department_cols)).limit(
        count
    )


def regional_price_m2(
    market: SalesSelection, kind: str = HOUSES, region: str = CAPITAL_REGION
) -> DataFrame:
    """Return a single row with the price per square metre for a property type and region (null if no sales)."""
    in_region = col("code_region") == region
    communes = (
        market.within(in_region)
        .of_kind(kind)
        .priced()
        .by_place(COMMUNE, DEPARTEMENT, REGION)
    )
    return sum_totals(communes.filter(in_region)).select(
        *aliased_exprs(prix_moyen_m2_maison_idf=PRICE_PER_M2)
    )


def top_sales(market: Market, kind: str = APARTMENTS, count: int = 10) -> DataFrame:
    """Return the highest-priced sales of a property type, regardless of area or date.

    For large inputs, a shortlist of the highest-priced sales is joined first to avoid shuffling either table.
    If it yields `count` rows, the result is exact; otherwise the query falls back to joining all sales.
    """

    def get_top_sales(candidates: Market) -> DataFrame:
        joined = candidates.join_to(
            candidates.sales(), COMMUNE, DEPARTEMENT, REGION
        ).withColumnRenamed("area", "surface_m2")
        cols = ("id_vente", "nom_commune", "nom_region", "surface_m2")
        return (
            joined.select(*cols, "valeur_fonciere")
            .orderBy(*_ranking_order("valeur_fonciere", *cols))
            .limit(count)
        )

    market = market.of_kind(kind).with_price()
    vente = market.model["vente"].select("id_vente", "id_bien", "valeur_fonciere")
    if not is_small(vente):
        shortlist = materialise(
            vente.orderBy(desc("valeur_fonciere")).limit(count * _SHORTLIST_FACTOR)
        )
        # Exclude the lowest shortlisted price, since the limit may have cut off sales tied at that price.
        above_cutoff = shortlist.filter(
            col("valeur_fonciere") > shortlist.agg(F.min("valeur_fonciere")).scalar()
        )
        result = materialise(get_top_sales(market.replacing("vente", above_cutoff)))
        if result.count() == count:
            return result.orderBy(
                *_ranking_order("valeur_fonciere", *result.columns[:-1])
            )
    return get_top_sales(market)


def quarter_growth(market: Market, year: int = REPORT_YEAR) -> DataFrame:
    """Return a single row with a year's Q1 and Q2 sales counts and their percent change (null if no sales)."""
    sales = market.during(first_half(year)).model["vente"]
    quarters = sales.agg(
        *aliased_exprs(
            ventes_t1="sum(int(quarter(date_mutation) = 1))",
            ventes_t2="sum(int(quarter(date_mutation) = 2))",
        )
    )
    return quarters.select(
        "*",
        *aliased_exprs(
            taux_evolution_pourcentage=percent_change("ventes_t1", "ventes_t2")
        ),
    )


def large_home_price_by_region(
    market: SalesSelection, kind: str = APARTMENTS, rooms_over: int = 4
) -> DataFrame:
    """Rank regions by the price per square metre of homes with more than `rooms_over` rooms, highest first."""
    large_homes = (
        market.of_kind(kind)
        .priced()
        .where_property(f"nombre_pieces_principales > {rooms_over:d}")
    )
    regions = sum_totals(
        large_homes.by_place(COMMUNE, DEPARTEMENT, REGION), "code_region", "nom_region"
    )
    prices = regions.select(
        "nom_region", *aliased_exprs(nombre_ventes="sales", prix_moyen_m2=PRICE_PER_M2)
    )
    return prices.orderBy(*_ranking_order("prix_moyen_m2", "nom_region"))


def active_communes(
    market: SalesSelection, period: Period = FIRST_QUARTER, min_sales: int = 50
) -> DataFrame:
    """Return the municipalities with at least `min_sales` sales in a period, highest count first."""
    return (
        sum_totals(market.during(period).by_place(COMMUNE), "id_commune", "nom_commune")
        .filter(f"sales >= {min_sales:d}")
        .selectExpr("id_commune", "nom_commune", "sales AS nombre_ventes_t1")
        .orderBy(*_ranking_order("nombre_ventes_t1", "id_commune"))
    )


def room_price_gap(
    market: SalesSelection, kind: str = APARTMENTS, rooms: int = 2, other_rooms: int = 3
) -> DataFrame:
    """Return a single row with the price per square metre for two room counts and the percent change from the first."""
    room_filter = f"nombre_pieces_principales IN ({rooms:d}, {other_rooms:d})"
    room_totals = (
        market.of_kind(kind)
        .priced()
        .where_property(room_filter)
        .totals("nombre_pieces_principales")
    )
    sum_exprs = {
        f"{prefix}{measure}": f"sum({measure}) FILTER (WHERE nombre_pieces_principales = {count})"
        for prefix, count in (("", rooms), ("other_", other_rooms))
        for measure in ("price", "area")
    }
    price, area, other_price, other_area = room_totals.agg(
        *aliased_exprs(**sum_exprs)
    ).first()
    # Multiplying the totals would overflow Spark's decimals, so compute this row on the driver with exact fractions.
    first = exact_ratio(price, area)
    second = exact_ratio(other_price, other_area)
    gap_pct = (
        exact_ratio(100 * (second - first), first)
        if None not in (first, second)
        else None
    )
    row = {
        f"prix_m2_{rooms}_pieces": first,
        f"prix_m2_{other_rooms}_pieces": second,
        "difference_pourcentage": gap_pct,
    }
    schema = ", ".join(f"`{name}` decimal(20,2)" for name in row)
    return create_small_df(
        room_totals.sparkSession, [list(map(to_hundredths, row.values()))], schema
    )


def top_communes_per_department(
    market: SalesSelection,
    departments: Sequence[str] = TARGET_DEPARTMENTS,
    count: int = 3,
) -> DataFrame:
    """Return each department's top municipalities by mean sale price, ranked before rounding."""
    is_target = col("code_departement").isin(*departments)
    geo_totals = (
        market.within(is_target)
        .with_price()
        .by_place(COMMUNE, DEPARTEMENT)
        .filter(is_target)
    )
    communes = sum_totals(
        geo_totals, "code_departement", "nom_departement", "id_commune", "nom_commune"
    )
    rank_window = Window.partitionBy("code_departement").orderBy(
        *_ranking_order(
            "CAST(price AS DECIMAL(38, 18)) / sales",
            "id_commune",
            "nom_commune",
            "nom_departement",
        )
    )
    ranked = communes.select(
        "code_departement",
        "nom_departement",
        row_number().over(rank_window).alias("rang"),
        "nom_commune",
        *aliased_exprs(valeur_fonciere_moyenne=safe_divide("price", "sales")),
    )
    return ranked.filter(f"rang <= {count:d}").orderBy("code_departement", "rang")


def sales_per_thousand(
    market: SalesSelection, population_over: int = 10_000, count: int = 20
) -> DataFrame:
    """Return the top municipalities by sales per thousand residents, among those larger than `population_over`."""
    communes = sum_totals(market.by_place(COMMUNE), "id_commune", "nom_commune")
    commune_cols = ("id_commune", "nom_commune", "population_totale")
    rate = safe_divide("1000 * sales", "population_totale")
    return (
        market.join_to(communes, POPULATION)
        .filter(f"population_totale > {population_over:d}")
        .select(
            *commune_cols,
            *aliased_exprs(
                nombre_transactions="sales", transactions_pour_1000_habitants=rate
            ),
        )
        .orderBy(*_ranking_order("transactions_pour_1000_habitants", *commune_cols))
        .limit(count)
    )


def run_report_queries(market: Market, year: int = REPORT_YEAR) -> dict[str, DataFrame]:
    """Return the twelve query results in report order. Ten of them share one join of sales and properties."""
    summary = market.by_quarter()
    return {
        "sales_count": sales_count(summary, period=first_half(year)),
        "sales_by_region": sales_by_region(summary, period=first_half(year)),
        "room_share": room_share(summary, period=first_half(year)),
        "top_departments_by_price_m2": top_departments_by_price_m2(summary),
        "regional_price_m2": regional_price_m2(summary),
        "top_sales": top_sales(market),
        "quarter_growth": quarter_growth(market, year),
        "large_home_price_by_region": large_home_price_by_region(summary),
        "active_communes": active_communes(summary, first_quarter(year)),
        "room_price_gap": room_price_gap(summary),
        "top_communes_per_department": top_communes_per_department(summary),
        "sales_per_thousand": sales_per_thousand(summary),
    }


def summarise_results(results: dict[str, DataFrame]) -> DataFrame:
    """Return one row per query result with its row count and the maximum and sum of its last column."""
    spark = next(iter(results.values())).sparkSession
    # Add a zero-count placeholder row per query so that empty results still appear in the summary.
    query_rows = [(number, name, 0) for number, name in enumerate(results, 1)]
    value_dfs = [
        create_small_df(
            spark, query_rows, "question int, query_name string, counted int"
        )
    ]
    for number, name, _ in query_rows:
        value_expr = f"CAST({results[name].columns[-1]} AS DECIMAL(20, 2))"
        columns = aliased_exprs(
            question=f"{number}", query_name=f"'{name}'", counted="1", value=value_expr
        )
        value_dfs.append(results[name].select(*columns))
    return (
        union_all(value_dfs)
        .groupBy("question", "query_name")
        .agg(
            *aliased_exprs(
                result_rows="sum(counted)",
                headline="max(value)",
                control_total="sum(value)",
            )
        )
    )


def _ranking_order(score: str, *tie_breakers: str) -> list[Column]:
    return [expr(score).desc(), *map(asc_nulls_last, tie_breakers)]
