"""Market analysis jobs beyond the twelve report questions: price levels, trends, distributions and individual sales."""

from pyspark.sql import DataFrame, SparkSession

from arpent.operators import disclosure, prices, sketches, trends
from arpent.operators.report import REPORT_YEAR
from arpent.plans.questions import load_market
from arpent.registry import job
from arpent.sources.tables import Warehouse


@job
def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales count, total value and price per square metre by municipality, department, region and country."""
    return trends.price_rollup(load_market(spark, data_dir))


@job
def publishable_prices(
    spark: SparkSession, data_dir: str, min_deeds: int = 5, max_percent: int = 85
) -> DataFrame:
    """Compute publishable prices per square metre, pooling areas that would disclose an individual buyer's price."""
    return disclosure.publishable_prices(
        load_market(spark, data_dir), min_deeds, max_percent
    )


@job
def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's monthly price per square metre, month-over-month change and three-month rolling price."""
    return trends.monthly_price_trend(load_market(spark, data_dir))


@job
def quarter_growth_by_department(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank departments by growth in sales count from Q1 to Q2 of the given year."""
    return trends.quarter_growth_by_department(load_market(spark, data_dir), year)


@job
def commune_market_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales counts, price level and sales per 1,000 residents by municipality, including those without sales."""
    return trends.commune_market_profile(load_market(spark, data_dir))


@job
def median_price_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact, outlier-resistant quartiles of the price per square metre by municipality and property type."""
    return prices.median_price_by_commune(load_market(spark, data_dir))


@job
def price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 5, min_sales: int = 5
) -> DataFrame:
    """Flag sales whose price per square metre is far from the median for their department and property type."""
    return prices.price_outliers(load_market(spark, data_dir), factor, min_sales)


@job
def resale_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each resale of a property with its previous sale and compute the holding period and gain."""
    return prices.resale_gains(Warehouse(spark, data_dir)["vente"])


@job
def comparable_sales_value(
    spark: SparkSession, data_dir: str, days: int = 180
) -> DataFrame:
    """Estimate each sold property's value from comparable sales in its municipality over the preceding `days` days."""
    return prices.comparable_sales_value(load_market(spark, data_dir), days)


@job
def approx_price_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate quantiles of the price per square metre by department and nationally."""
    return sketches.price_quantiles(load_market(spark, data_dir), accuracy)


@job
def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct addresses sold per department, by quarter and overall."""
    return sketches.distinct_addresses(load_market(spark, data_dir))


@job
def approx_busiest_streets(
    spark: SparkSession, data_dir: str, min_share: float = 0.0005
) -> DataFrame:
    """Find the streets that account for the largest shares of all sales."""
    return sketches.busiest_streets(load_market(spark, data_dir), min_share)
