"""Jobs that run the twelve market queries against a warehouse, individually or as a report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from arpent.model import Period
from arpent.operators import report
from arpent.operators.market import Market
from arpent.operators.report import (
    APARTMENTS,
    CAPITAL_REGION,
    FIRST_HALF,
    FIRST_QUARTER,
    HOUSES,
    REPORT_YEAR,
    TARGET_DEPARTMENTS,
)
from arpent.registry import job
from arpent.sources.store import Store
from arpent.sources.tables import Warehouse


def load_market(spark: SparkSession, data_dir: str) -> Market:
    return Market(Warehouse(spark, data_dir))


@job
def market_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Run all twelve queries against the same warehouse snapshot and publish each result under its job name."""
    store = Store.for_job(spark, output_dir, "market_report")
    results = store.write_all(
        report.run_report_queries(load_market(spark, data_dir), year)
    )
    store.commit(questions=list(results))
    return report.summarise_results(results)


@job
def sales_count(
    spark: SparkSession,
    data_dir: str,
    kind: str = APARTMENTS,
    period: Period = FIRST_HALF,
) -> DataFrame:
    """Count the apartments sold in a period."""
    return report.sales_count(load_market(spark, data_dir), kind, period)


@job
def sales_by_region(
    spark: SparkSession,
    data_dir: str,
    kind: str = APARTMENTS,
    period: Period = FIRST_HALF,
) -> DataFrame:
    """Count apartment sales by region for a period."""
    return report.sales_by_region(load_market(spark, data_dir), kind, period)


@job
def room_share(
    spark: SparkSession,
    data_dir: str,
    kind: str = APARTMENTS,
    period: Period = FIRST_HALF,
) -> DataFrame:
    """Compute the share of apartment sales by room count for a period."""
    return report.room_share(load_market(spark, data_dir), kind, period)


@job
def top_departments_by_price_m2(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the departments with the highest price per square metre."""
    return report.top_departments_by_price_m2(load_market(spark, data_dir), count)


@job
def regional_price_m2(
    spark: SparkSession, data_dir: str, kind: str = HOUSES, region: str = CAPITAL_REGION
) -> DataFrame:
    """Compute the price per square metre of houses in one region."""
    return report.regional_price_m2(load_market(spark, data_dir), kind, region)


@job
def top_sales(
    spark: SparkSession, data_dir: str, kind: str = APARTMENTS, count: int = 10
) -> DataFrame:
    """List the highest-priced apartment sales with their municipality, region and area."""
    return report.top_sales(load_market(spark, data_dir), kind, count)


@job
def quarter_growth(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the growth in sales count from Q1 to Q2 of a year."""
    return report.quarter_growth(load_market(spark, data_dir), year)


@job
def large_home_price_by_region(
    spark: SparkSession, data_dir: str, kind: str = APARTMENTS, rooms_over: int = 4
) -> DataFrame:
    """Rank regions by the price per square metre of large apartments."""
    return report.large_home_price_by_region(
        load_market(spark, data_dir), kind, rooms_over
    )


@job
def active_communes(
    spark: SparkSession,
    data_dir: str,
    period: Period = FIRST_QUARTER,
    min_sales: int = 50,
) -> DataFrame:
    """List the municipalities with at least `min_sales` sales in a period."""
    return report.active_communes(load_market(spark, data_dir), period, min_sales)


@job
def room_price_gap(
    spark: SparkSession,
    data_dir: str,
    kind: str = APARTMENTS,
    rooms: int = 2,
    other_rooms: int = 3,
) -> DataFrame:
    """Compare the price per square metre of apartments between two room counts."""
    return report.room_price_gap(load_market(spark, data_dir), kind, rooms, other_rooms)


@job
def top_communes_per_department(
    spark: SparkSession,
    data_dir: str,
    departments: Sequence[str] = TARGET_DEPARTMENTS,
    count: int = 3,
) -> DataFrame:
    """List the municipalities with the highest mean sale price in each of the given departments."""
    return report.top_communes_per_department(
        load_market(spark, data_dir), departments, count
    )


@job
def sales_per_thousand(
    spark: SparkSession, data_dir: str, population_over: int = 10_000, count: int = 20
) -> DataFrame:
    """List the municipalities above a population threshold with the most sales per thousand residents."""
    return report.sales_per_thousand(
        load_market(spark, data_dir), population_over, count
    )
