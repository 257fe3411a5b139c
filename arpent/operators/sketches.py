"""Approximate market aggregates that accept a bounded error to keep shuffle size independent of sales volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, percentile_approx

from arpent.frames import aliased_exprs
from arpent.functions.text import normalize_name, has_text
from arpent.model import COMMUNE
from arpent.operators.market import IS_DATED, SALE_QUARTER, Market, join_properties
from arpent.operators.prices import UNROUNDED_UNIT_PRICE
from arpent.sources.scratch import materialise

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
_HAS_STREET = has_text("voie")


def price_quantiles(market: Market, accuracy: int = 1000) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of unit price per department and overall (null department code).

    Each percentile is an observed price in its group, with a relative rank error of at most 1/`accuracy`.
    """
    sales = market.join_to(market.priced().sales(), COMMUNE).filter(
        "code_departement IS NOT NULL"
    )
    return (
        sales.select(
            "code_departement", *aliased_exprs(unit_price=UNROUNDED_UNIT_PRICE)
        )
        .rollup("code_departement")
        .agg(
            count("*").alias("nombre_ventes"),
            percentile_approx("unit_price", [0.1, 0.5, 0.9], accuracy).alias("prices"),
        )
        .filter("nombre_ventes > 0")
        .select(
            "code_departement",
            "nombre_ventes",
            *aliased_exprs(p10_m2="prices[0]", p50_m2="prices[1]", p90_m2="prices[2]"),
        )
    )


def distinct_addresses(market: Market) -> DataFrame:
    """Count sales and approximate distinct addresses per department and quarter.

    Before the join, addresses are hashed and sales are pre-aggregated by property and quarter. Department totals
    have a null quarter and are computed by merging the quarterly HyperLogLog sketches.
    """
    addresses = (
        market.join_to(market.model["bien"], COMMUNE)
        .filter(
            f"code_departement IS NOT NULL AND numero_voie IS NOT NULL AND {_HAS_STREET}"
        )
        .selectExpr(
            "id_bien",
            "code_departement",
            f"xxhash64(id_commune, numero_voie, {normalize_name('voie')}) AS address",
        )
    )
    grouped_sales = (
        market.model["vente"]
        .filter(IS_DATED)
        .groupBy("id_bien", *aliased_exprs(quarter_start=SALE_QUARTER))
    )
    quarterly_sketches = (
        join_properties(grouped_sales.agg(*aliased_exprs(sales="count(*)")), addresses)
        .groupBy("code_departement", "quarter_start")
        .agg(
            *aliased_exprs(
                sales="sum(sales)", sketch=f"hll_sketch_agg(address, {_HLL_PRECISION})"
            )
        )
    )
    group_cols = ("code_departement", "quarter_start")
    return quarterly_sketches.groupingSets(
        [group_cols, group_cols[:1]], *group_cols
    ).agg(
        *aliased_exprs(
            nombre_ventes="sum(sales)",
            addresses="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )


def busiest_streets(market: Market, min_share: float = 0.0005) -> DataFrame:
    """Return the streets that account for at least `min_share` of sales with a known municipality and street.

    The counts are exact. There are far fewer streets than sales, so partial aggregation before the shuffle is
    cheaper than merging one large frequent-items sketch per task on a single node.
    """
    with_street = market.where_property(f"id_commune IS NOT NULL AND {_HAS_STREET}")
    streets = with_street.totals(
        "id_commune", *aliased_exprs(street_name=normalize_name("voie"))
    )
    counts = materialise(
        streets.selectExpr("id_commune", "street_name", "sales AS estimated_sales")
    )
    total = counts.agg(F.sum("estimated_sales")).scalar()
    return counts.withColumn("total_sales", total).filter(
        f"estimated_sales >= {min_share:.12f} * total_sales"
    )
