"""Geographic and time-series market analyses that supplement the twelve report queries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lag, lead, when

from arpent.frames import (
    broadcast_if_small,
    aliased_exprs,
    create_small_df,
    union_all,
    with_columns,
)
from arpent.functions.ratios import percent_change, safe_divide, unit_price
from arpent.model import (
    APARTMENT,
    COMMUNE,
    DEPARTEMENT,
    HOUSE,
    POPULATION,
    REGION,
    Model,
)
from arpent.operators.joins import lookup_join
from arpent.operators.market import (
    IS_DATED,
    PRICE_PER_M2,
    SALE_MONTH,
    Market,
    sum_totals,
    commune_populations,
)
from arpent.operators.report import REPORT_YEAR, first_half
from arpent.sources.scratch import materialise_unless_small


def build_geography(model: Model) -> DataFrame:
    """Left-join each municipality to its population, department and region."""
    geography = model["commune"]
    for table in (POPULATION, DEPARTEMENT, REGION):
        geography = geography.join(
            broadcast_if_small(model[table.name]), table.key, "left"
        )
    return geography


def denormalise_sales(model: Model) -> DataFrame:
    """Left-join each sale to its property, property type, geography and population.

    Rows are repartitioned by month before the lookups widen them, so that each month is written as a few large
    files. The rebalance hint splits any month that is too large for one task.
    """
    sales = with_columns(Market(model).sales("left"), sale_month=SALE_MONTH).hint(
        "rebalance", "sale_month"
    )
    with_type = lookup_join(sales, model["type_local"], ["code_type_local"], "left")
    return lookup_join(
        with_type,
        materialise_unless_small(build_geography(model)),
        ["id_commune"],
        "left",
    ).selectExpr(
        "id_vente",
        "id_bien",
        "date_mutation",
        "sale_month",
        "valeur_fonciere",
        "surface_reelle_bati",
        "nombre_pieces_principales",
        "libelle_type_local",
        "id_commune",
        "nom_commune",
        "code_departement",
        "nom_departement",
        "code_region",
        "nom_region",
        "population_totale",
        f"{unit_price('valeur_fonciere', 'surface_reelle_bati')} AS prix_m2",
    )


def price_rollup(market: Market) -> DataFrame:
    """Roll up priced sales, turnover and price per square metre by municipality, department, region and country."""
    geo_totals = market.priced().by_place(COMMUNE, DEPARTEMENT, REGION)
    # A rollup over empty input returns no rows, so add a zero-sales placeholder to guarantee a country total.
    placeholder = create_small_df(geo_totals.sparkSession, [(0,)], "sales bigint")
    geo_cols = ("code_region", "code_departement", "id_commune")
    measures = {
        "nombre_ventes": "sum(sales)",
        "valeur_totale": "CAST(sum(price) AS DECIMAL(30, 2))",
        "surface_totale": "CAST(sum(area) AS DECIMAL(30, 2))",
    }
    level_expr = (
        "array('commune', 'departement', 'region', 'pays')[bit_count(grouping_id())]"
    )
    return (
        union_all([geo_totals, placeholder])
        .rollup(*geo_cols)
        .agg(*aliased_exprs(geo_level=level_expr, **measures))
        .filter("nombre_ventes > 0 OR geo_level = 'pays'")
        .select(
            "geo_level",
            *geo_cols,
            *measures,
            *aliased_exprs(
                prix_moyen_m2=safe_divide("valeur_totale", "surface_totale")
            ),
        )
    )


def monthly_price_trend(market: Market) -> DataFrame:
    """Compute gap-filled monthly price per square metre by department, with monthly change and 3-month rolling price."""
    communes = (
        market.priced()
        .where_sale(IS_DATED)
        .totals("id_commune", active_month=SALE_MONTH)
    )
    geo_totals = market.join_to(communes, COMMUNE).filter(
        "code_departement IS NOT NULL"
    )
    monthly_totals = sum_totals(geo_totals, "code_departement", "active_month")

    # Fill gaps by exploding each month with sales into one row per month until the next month with sales.
    department_window = Window.partitionBy("code_departement")
    gap_end = add_months(
        lead("active_month").over(department_window.orderBy("active_month")), -1
    )
    months = monthly_totals.withColumn("gap_end", gap_end).selectExpr(
        "*",
        "explode(sequence(0, coalesce(int(months_between(gap_end, active_month)), 0))) AS step",
    )
    months = with_columns(
        months,
        sale_month="add_months(active_month, step)",
        **{
            measure: f"if(step = 0, {measure}, 0)"
            for measure in ("sales", "price", "area")
        },
    )

    month_window = department_window.orderBy("sale_month")
    rolling_window = month_window.rowsBetween(-2, 0)
    trend = with_columns(months, prix_moyen_m2=PRICE_PER_M2).withColumns(
        {
            "previous": lag("prix_moyen_m2").over(month_window),
            "rolling_price": F.sum("price").over(rolling_window),
            "rolling_area": F.sum("area").over(rolling_window),
        }
    )
    return trend.selectExpr(
        "code_departement",
        "sale_month",
        "sales AS nombre_ventes",
        "prix_moyen_m2",
        f"{safe_divide('rolling_price', 'rolling_area')} AS prix_m2_3_mois",
        f"{percent_change('previous', 'prix_moyen_m2')} AS evolution_pourcentage",
    )


def quarter_growth_by_department(market: Market, year: int = REPORT_YEAR) -> DataFrame:
    """Compute each department's Q1-to-Q2 sales growth for a year and rank the departments by it."""
    communes = market.during(first_half(year)).totals(
        "id_commune", quarter="quarter(date_mutation)"
    )
    quarters = (
        market.join_to(communes, COMMUNE)
        .filter("code_departement IS NOT NULL")
        .groupBy("code_departement")
        .agg(
            *aliased_exprs(
                ventes_t1="sum(if(quarter = 1, sales, 0))",
                ventes_t2="sum(if(quarter = 2, sales, 0))",
            )
        )
    )
    rates = with_columns(
        quarters, taux_evolution_pourcentage=percent_change("ventes_t1", "ventes_t2")
    )
    rate = col("taux_evolution_pourcentage")
    rank = F.rank().over(Window.partitionBy(rate.isNull()).orderBy(rate.desc()))
    return rates.withColumn("rang", when(rate.isNotNull(), rank))


def commune_market_profile(market: Market) -> DataFrame:
    """Compute sales counts, unit price and sales per thousand residents for all municipalities, even without sales."""
    count_exprs = {
        "nombre_ventes": "sum(sales * copies)",
        "ventes_maisons": "sum(sales * houses)",
        "ventes_appartements": "sum(sales * apartments)",
        "biens_vendus": "count(*)",
    }
    # Pre-aggregate both sides of the join to one row per property, which also avoids a distinct count.
    property_sales = (
        market.model["vente"]
        .groupBy("id_bien")
        .agg(
            *aliased_exprs(
                sales="count(*)",
                priced_sales="count(valeur_fonciere)",
                price="sum(valeur_fonciere)",
            )
        )
    )
    properties = (
        market.model["bien"]
        .groupBy("id_bien", "id_commune")
        .agg(
            *aliased_exprs(
                copies="count(*)",
                houses=f"count_if(code_type_local = {HOUSE})",
                apartments=f"count_if(code_type_local = {APARTMENT})",
                measured="count_if(surface_reelle_bati > 0)",
                area="sum(greatest(surface_reelle_bati, 0))",
            )
        )
    )
    commune_totals = (
        property_sales.join(properties, "id_bien")
        .groupBy("id_commune")
        .agg(
            *aliased_exprs(
                **count_exprs,
                price="sum(price * measured)",
                area="sum(area * priced_sales)",
            )
        )
    )
    communes = market.model["commune"].select("id_commune").dropna().distinct()
    rate = safe_divide("1000 * nombre_ventes", "population_totale")
    return (
        communes.join(commune_totals, "id_commune", "left")
        .join(commune_populations(market.model), "id_commune", "left")
        .fillna(0, list(count_exprs))
        .selectExpr(
            "id_commune",
            *count_exprs,
            f"{PRICE_PER_M2} AS prix_moyen_m2",
            "population_totale",
            f"if(population_totale > 0, {rate}, NULL) AS ventes_pour_1000",
        )
    )
