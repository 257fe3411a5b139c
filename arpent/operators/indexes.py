"""Price indexes and price factors, fitted by least squares.

Spark aggregates the sales into the sums needed for the normal equations. The resulting system has one unknown
per month or quarter, so its size depends on the number of periods rather than the number of sales.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpent.frames import (
    broadcast_if_small,
    aliased_exprs,
    create_small_df,
    with_columns,
)
from arpent.model import APARTMENT, COMMUNE, DEPARTEMENT, HOUSE, POPULATION
from arpent.operators.market import (
    IS_DATED,
    SALE_MONTH,
    SALE_QUARTER,
    Market,
    join_properties,
)
from arpent.operators.prices import resale_gains
from arpent.sources.scratch import materialise_with_cleanup, materialise

BASE_DAY = date(2020, 1, 1)

_LOG_PRICE = "ln(valeur_fonciere)"
_LOG_AREA = "ln(surface_reelle_bati)"
_PREDICTORS = {
    "area": _LOG_AREA,
    "house": f"double(code_type_local = {HOUSE})",
    "population": "ln(population_totale)",
}
# Predictors are treated as collinear if the determinant of their correlation matrix is below this threshold.
_MIN_DETERMINANT = 1e-11


def mix_adjusted_index(market: Market, base_date: date = BASE_DAY) -> DataFrame:
    """Compute a monthly price index adjusted for municipality mix, with the month of `base_date` set to 100.

    Log price per square metre is modelled with municipality and month fixed effects. The municipality
    effects are eliminated by demeaning within each municipality.
    """
    model = (
        market.at_market_price()
        .where_sale(IS_DATED)
        .where_property("id_commune IS NOT NULL")
        .model
    )
    property_sales = model["vente"].groupBy("id_bien", *aliased_exprs(month=SALE_MONTH))
    property_sales = join_properties(
        property_sales.agg(
            *aliased_exprs(sales="count(*)", log_prices=f"sum({_LOG_PRICE})")
        ),
        model["bien"],
    )
    agg_exprs = aliased_exprs(
        sales="sum(sales)", log_prices=f"sum(log_prices - sales * {_LOG_AREA})"
    )
    commune_months_df = materialise(
        property_sales.groupBy("id_commune", "month").agg(*agg_exprs)
    )
    commune_window = Window.partitionBy("id_commune")
    commune_mean = F.sum("log_prices").over(commune_window) / F.sum("sales").over(
        commune_window
    )
    agg_exprs = aliased_exprs(
        sales="sum(sales)", excess="sum(log_prices - sales * mean)"
    )
    monthly_totals = sorted(
        commune_months_df.withColumn("mean", commune_mean)
        .groupBy("month")
        .agg(*agg_exprs)
        .collect()
    )
    months = [row.month for row in monthly_totals]
    rhs = np.array([row.excess for row in monthly_totals])
    index = _solve_index(
        months,
        base_date.replace(day=1),
        _month_overlaps(commune_months_df, months),
        rhs,
    )
    return create_small_df(
        commune_months_df.sparkSession,
        zip(months, (row.sales for row in monthly_totals), index),
        "sale_month date, nombre_ventes bigint, price_index double",
    )


def repeat_sales_index(vente_df: DataFrame, base_date: date = BASE_DAY) -> DataFrame:
    """Compute a quarterly repeat-sales index (Bailey, Muth and Nourse, 1963), 100 in the quarter of `base_date`."""
    quarter_pairs = (
        resale_gains(vente_df)
        .groupBy(
            *aliased_exprs(bought="trunc(previous_date, 'quarter')", sold=SALE_QUARTER)
        )
        .agg(
            *aliased_exprs(
                pairs="count(*)",
                log_gains="sum(ln(double(valeur_fonciere) / double(previous_price)))",
            )
        )
        .filter("bought <> sold")
        .collect()
    )
    quarters = sorted(
        {row.bought for row in quarter_pairs} | {row.sold for row in quarter_pairs}
    )
    positions = {quarter: position for position, quarter in enumerate(quarters)}
    pair_counts = np.zeros((len(quarters), len(quarters)), dtype=np.int64)
    rhs = np.zeros(len(quarters))
    for row in quarter_pairs:
        bought_pos = positions[row.bought]
        sold_pos = positions[row.sold]
        pair_counts[bought_pos, sold_pos] = pair_counts[sold_pos, bought_pos] = (
            row.pairs
        )
        rhs[sold_pos] += row.log_gains
        rhs[bought_pos] -= row.log_gains
    base_quarter = date(base_date.year, base_date.month - (base_date.month - 1) % 3, 1)
    return create_small_df(
        vente_df.sparkSession,
        zip(
            quarters,
            pair_counts.sum(axis=1).tolist(),
            _solve_index(quarters, base_quarter, pair_counts, rhs),
        ),
        "quarter_start date, pairs bigint, price_index double",
    )


def fit_price_regression(market: Market, min_sales: int = 30) -> DataFrame:
    """Regress log price on log area, a house flag and log population for each region.

    Each region's three normal equations are solved with Cramer's rule from its row of means and covariances.
    The coefficients are null if there is no unique solution.
    """
    moments_df = materialise_with_cleanup(_regional_moments, market).filter(
        f"nombre_ventes >= {min_sales:d}"
    )
    variance_product = " * ".join(
        _covariance_column(term, term) for term in _PREDICTORS
    )
    divisor = f"if(all_vary AND determinant > {_MIN_DETERMINANT}D * {variance_product}, determinant, NULL)"
    slopes = {
        f"coef_{term}": f"{_determinant(['price' if other == term else other for other in _PREDICTORS])} / {divisor}"
        for term in _PREDICTORS
    }
    explained_variance = " + ".join(
        f"coef_{term} * {_covariance_column(term, 'price')}" for term in _PREDICTORS
    )
    coefficients_df = with_columns(
        with_columns(moments_df, determinant=_determinant(list(_PREDICTORS))), **slopes
    )
    return coefficients_df.select(
        "code_region",
        "nombre_ventes",
        *aliased_exprs(
            intercept="mean_price - "
            + " - ".join(f"coef_{term} * mean_{term}" for term in _PREDICTORS)
        ),
        *slopes,
        *aliased_exprs(
            r2=f"try_divide({explained_variance}, {_covariance_column('price', 'price')})"
        ),
    )


def _regional_moments(market: Market) -> DataFrame:
    """Compute each region's sale count and the means and covariances of the predictors and log price.

    Each property is one row, weighted by its sale count. Means are computed in a first pass, since products of
    centred values are numerically stable when a term has very low variance.
    """
    model = (
        market.at_market_price()
        .where_property(f"code_type_local IN ({HOUSE}, {APARTMENT})")
        .model
    )
    agg_functions = {
        "sales": "count",
        "price": "avg",
        "scatter": "var_pop",
        "lowest": "min",
        "highest": "max",
    }
    log_price_exprs = {
        name: f"{function}({_LOG_PRICE})" for name, function in agg_functions.items()
    }
    price_stats_df = (
        model["vente"].groupBy("id_bien").agg(*aliased_exprs(**log_price_exprs))
    )
    weighted_df = materialise(
        market.join_to(
            join_properties(price_stats_df, model["bien"]),
            COMMUNE,
            DEPARTEMENT,
            POPULATION,
        )
        .filter("population_totale > 0 AND code_region IS NOT NULL")
        .select("code_region", *agg_functions, *aliased_exprs(**_PREDICTORS))
    )

    def weighted_mean(term: str) -> str:
        return f"sum(sales * {term}) / sum(sales)"

    terms = [*_PREDICTORS, "price"]
    all_vary = " AND ".join(
        [
            *(f"min({term}) < max({term})" for term in _PREDICTORS),
            "min(lowest) < max(highest)",
        ]
    )
    agg_exprs = aliased_exprs(
        nombre_ventes="sum(sales)",
        all_vary=all_vary,
        **{f"mean_{term}": weighted_mean(term) for term in terms},
    )
    region_stats_df = materialise(weighted_df.groupBy("code_region").agg(*agg_exprs))
    covariances = {
        _covariance_column(x, y): weighted_mean(f"({x} - mean_{x}) * ({y} - mean_{y})")
        for x, y in combinations_with_replacement(terms, 2)
    }
    covariances[
        _covariance_column("price", "price")
    ] += f" + {weighted_mean('scatter')}"
    with_means_df = weighted_df.join(broadcast_if_small(region_stats_df), "code_region")
    return with_means_df.groupBy(*region_stats_df.columns).agg(
        *aliased_exprs(**covariances)
    )


def _month_overlaps(commune_months_df: DataFrame, months: list[date]) -> np.ndarray:
    """Sum the outer products of the municipalities' monthly sale counts, each divided by that municipality's total.

    Each municipality is one sparse vector. Products are summed per partition, then merged row by row in a single
    aggregation.
    """
    month_dates = np.array(months, "datetime64[D]")

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        overlaps = np.zeros((len(month_dates), len(month_dates)))
        for vector in (row.values for batch in batches for row in batch["vector"]):
            positions = month_dates.searchsorted(
                vector.field("month").to_numpy(zero_copy_only=False)
            )
            sales = vector.field("sales").to_numpy()
            overlaps[np.ix_(positions, positions)] += np.outer(
                sales, sales / sales.sum()
            )
        for position in np.flatnonzero(overlaps.any(axis=1)):
            yield pa.record_batch(
                {"place": [position], "overlap": [overlaps[position]]}
            )

    vectors_df = (
        commune_months_df.groupBy("id_commune")
        .agg(*aliased_exprs(vector="collect_list(struct(month, sales))"))
        .select("vector")
    )
    partial_sums_df = vectors_df.mapInArrow(
        sum_outer_products, "place bigint, overlap array<double>"
    )
    matrix_rows = dict(
        partial_sums_df.groupBy("place")
        .agg(Summarizer.sum(array_to_vector("overlap")))
        .collect()
    )
    return np.array(
        [matrix_rows[position].toArray() for position in range(len(months))]
    )


def _covariance_column(x: str, y: str) -> str:
    return "cov_" + "_".join(sorted((x, y)))


def _determinant(terms: Sequence[str]) -> str:
    """Build the SQL for the determinant of the 3x3 covariance matrix between the predictors and `terms`."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance_column(predictor, term) for term in terms]
        for predictor in _PREDICTORS
    )
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"


def _solve_index(
    periods: list[date], base_period: date, weights: np.ndarray, rhs: np.ndarray
) -> list[float | None]:
    """Solve the normal equations for the index values, with `base_period` set to 100.

    `weights` is the weighted adjacency matrix of the periods and `rhs` is the right-hand side. Periods that are
    not connected to the base period are undetermined and get None.
    """
    if base_period not in periods:
        return [None] * len(periods)
    is_base = np.array([period == base_period for period in periods])
    connected, frontier = is_base.copy(), is_base
    while frontier.any():
        frontier = (weights[frontier] > 0).any(axis=0) & ~connected
        connected |= frontier
    is_free = connected & ~is_base
    laplacian = np.diag(weights.sum(axis=1)) - weights
    log_levels = np.zeros(len(periods))
    log_levels[is_free] = np.linalg.solve(
        laplacian[np.ix_(is_free, is_free)], rhs[is_free]
    )
    return [
        float(100 * np.exp(log_level)) if is_connected else None
        for log_level, is_connected in zip(log_levels, connected)
    ]
