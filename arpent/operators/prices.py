"""Sale-level price analysis: quartiles, outliers, resales and comparables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, unix_date

from arpent.frames import aliased_exprs, with_columns
from arpent.functions.ratios import safe_divide, unit_price
from arpent.model import COMMUNE
from arpent.operators import joins, quantiles
from arpent.operators.market import HAS_MARKET_PRICE, IS_DATED, Market
from arpent.sources.scratch import materialise

# Scaling to whole hundredths makes both operands exact doubles, so equal unit prices compare equal.
UNROUNDED_UNIT_PRICE = "rint(double(price) * 100) / rint(double(area) * 100)"


def median_price_by_commune(market: Market) -> DataFrame:
    """Compute exact quartiles of the price per square metre by municipality and property type."""
    group_keys = ["id_commune", "code_type_local"]
    sales = market.priced().where_property("id_commune IS NOT NULL").sales()
    prices = materialise(
        sales.select(*group_keys, *aliased_exprs(unit_price=UNROUNDED_UNIT_PRICE))
    )
    quartiles = quantiles.exact_quantiles(
        prices,
        group_keys,
        "unit_price",
        {"q1_m2": 0.25, "median_m2": 0.5, "q3_m2": 0.75},
    )
    return quartiles.withColumnRenamed("group_rows", "nombre_ventes")


def price_outliers(market: Market, factor: int = 5, min_sales: int = 5) -> DataFrame:
    """Return sales more than `factor` times above or below the median unit price of their department and type."""
    group_keys = ["code_departement", "code_type_local"]
    sales = market.join_to(market.priced().sales(), COMMUNE).filter(
        _all_not_null(group_keys)
    )
    prices = materialise(
        sales.select(
            "id_vente", *group_keys, *aliased_exprs(prix_m2=unit_price("price", "area"))
        )
    )
    medians = quantiles.lower_median(prices, group_keys, "prix_m2").filter(
        f"group_rows >= {min_sales:d}"
    )
    medians = materialise(medians.select(*group_keys, col("median").alias("median_m2")))
    side = f"if(prix_m2 > median_m2 * {factor:d}, 'high', if(prix_m2 * {factor:d} < median_m2, 'low', NULL))"
    joined = joins.lookup_join(prices, medians, group_keys)
    return joined.select(
        "id_vente", *group_keys, "prix_m2", "median_m2", *aliased_exprs(side=side)
    ).filter("side IS NOT NULL")


def resale_gains(vente: DataFrame) -> DataFrame:
    """Pair each resale with the property's previous sale and compute the days held and percentage gain.

    Sales are first deduplicated by property and day, keeping the highest price. This limits each window
    partition to one row per calendar day, even if a single property accounts for a third of the rows.
    """
    sales = (
        vente.filter(f"id_bien IS NOT NULL AND {IS_DATED} AND {HAS_MARKET_PRICE}")
        .groupBy("id_bien", "date_mutation")
        .agg(F.max("valeur_fonciere").alias("valeur_fonciere"))
    )
    property_window = Window.partitionBy("id_bien").orderBy("date_mutation")
    sale_pairs = sales.select(
        "*",
        lag("date_mutation").over(property_window).alias("previous_date"),
        lag("valeur_fonciere").over(property_window).alias("previous_price"),
    )
    return with_columns(
        sale_pairs.filter("previous_date IS NOT NULL"),
        days_held="datediff(date_mutation, previous_date)",
        gain_pourcentage="CAST(100 * (valeur_fonciere - previous_price) / previous_price AS DECIMAL(20, 2))",
    )


def comparable_sales_value(market: Market, lookback_days: int = 180) -> DataFrame:
    """Estimate each sale's value from comparable sales in the preceding `lookback_days`.

    Comparables share the same municipality, type and room count. To avoid a pairwise self-join, sales are
    aggregated by day and each lookback total is the difference between two running totals.
    """
    peer_keys = ["id_commune", "code_type_local", "nombre_pieces_principales"]
    daily_keys = [*peer_keys, "date_mutation"]
    sales = (
        market.with_area()
        .where_sale(IS_DATED)
        .where_property(_all_not_null(peer_keys))
        .sales()
    )
    sales = materialise(
        sales.select("id_vente", "id_bien", *daily_keys, "price", "area")
    )

    measures = {
        "comparables": "count(price)",
        "peer_price": "sum(price)",
        "peer_area": "sum(nvl2(price, area, NULL))",
    }
    daily_totals = sales.groupBy(*daily_keys).agg(*aliased_exprs(**measures))
    peer_window = Window.partitionBy(*peer_keys).orderBy("day_number")

    def cumulative_sum(measure: str, days_before: int) -> Column:
        total = F.sum(measure).over(
            peer_window.rangeBetween(Window.unboundedPreceding, -days_before)
        )
        return coalesce(total, lit(0))

    rolling_totals = daily_totals.withColumn(
        "day_number", unix_date("date_mutation")
    ).select(
        *daily_keys,
        *(
            (cumulative_sum(name, 1) - cumulative_sum(name, lookback_days + 1)).alias(
                name
            )
            for name in measures
        ),
    )
    return joins.lookup_join(sales, rolling_totals, daily_keys).selectExpr(
        "id_vente",
        "id_bien",
        "date_mutation",
        "price AS valeur_fonciere",
        "comparables",
        f"{safe_divide('area * peer_price', 'peer_area', precision=30)} AS estimated_value",
    )


def _all_not_null(columns: list[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)
