"""Filter and aggregate sales by sale and property attributes.

Joins are inner equi-joins: a sale with an unmatched property, type or location is excluded from the metrics
that need it, and duplicate rows or keys fan out. A *priced* sale has a non-null price (including 0) and a
built area above 0. Price per square metre is total price divided by total area, never a mean of ratios.

Sales and properties are filtered before they are joined, which is the only large shuffle. Geography tables
are joined after aggregating by municipality, so location names stay out of that shuffle.
"""

from abc import ABC, abstractmethod
from collections import ChainMap
from collections.abc import Callable
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from arpent.frames import broadcast_if_small, is_small, aliased_exprs
from arpent.functions.ratios import safe_divide
from arpent.model import Model, Period, Table
from arpent.operators import joins
from arpent.sources.scratch import materialise

# Lower prices are nominal amounts between related parties, not market prices.
MIN_MARKET_PRICE = 1000

HAS_PRICE = "valeur_fonciere IS NOT NULL"
HAS_MARKET_PRICE = f"valeur_fonciere >= {MIN_MARKET_PRICE}"
HAS_AREA = "surface_reelle_bati > 0"
IS_DATED = "date_mutation IS NOT NULL"
SALE_MONTH = "trunc(date_mutation, 'month')"
SALE_QUARTER = "trunc(date_mutation, 'quarter')"
PRICE_PER_M2 = safe_divide("price", "area")

Step = Callable[[DataFrame], DataFrame]


class SalesSelection(ABC):
    """A subset of a model's sales. Filters return a new selection; `totals` sums `sales`, `price` and `area`."""

    def __init__(self, model: Model):
        self.model = model

    @abstractmethod
    def with_price(self) -> Self:
        """Filter to sales with a non-null price."""

    @abstractmethod
    def with_area(self) -> Self:
        """Filter to sales of properties with a built area above 0."""

    @abstractmethod
    def totals(self, *keys: str) -> DataFrame:
        """Sum `sales`, `price` and `area` by the given property columns, or globally if none are given."""

    @abstractmethod
    def _narrow(self, table_name: str, transform: Step) -> Self:
        """Return a new selection with `transform` applied to the DataFrame holding the table's columns."""

    def where_sale(self, condition: str) -> Self:
        return self._narrow("vente", lambda df: df.filter(condition))

    def where_property(self, condition: str) -> Self:
        return self._narrow("bien", lambda df: df.filter(condition))

    def priced(self) -> Self:
        return self.with_price().with_area()

    def during(self, period: Period) -> Self:
        return self.where_sale(
            f"date_mutation BETWEEN DATE '{period.first}' AND DATE '{period.last}'"
        )

    def of_kind(self, type_label: str) -> Self:
        """Filter to sales whose property type label exactly matches `type_label`."""
        type_codes = (
            self.model["type_local"]
            .filter(col("libelle_type_local") == type_label)
            .select("code_type_local")
        )
        return self._narrow(
            "bien", lambda df: joins.lookup_join(df, type_codes, ["code_type_local"])
        )

    def within(self, condition: Column) -> Self:
        """Filter to sales in departments whose `departement` row satisfies `condition`."""
        departments = broadcast_if_small(self.model["departement"].filter(condition))
        communes = self.model["commune"].join(
            departments, "code_departement", "left_semi"
        )
        return self._narrow(
            "bien",
            lambda df: joins.lookup_join(df, communes, ["id_commune"], "left_semi"),
        )

    def join_to(self, df: DataFrame, *tables: Table) -> DataFrame:
        """Join `df` to each geography table in order, on that table's key."""
        for table in tables:
            df = joins.lookup_join(df, self.model[table.name], [table.key])
        return df

    def by_place(self, *tables: Table) -> DataFrame:
        """Aggregate by municipality, then join the totals to each table in order."""
        return self.join_to(self.totals("id_commune"), *tables)


class Market(SalesSelection):
    """A selection of unaggregated sales. Its `model` holds the filtered `vente` and `bien` tables."""

    def with_price(self) -> Self:
        return self.where_sale(HAS_PRICE)

    def with_area(self) -> Self:
        return self.where_property(HAS_AREA)

    def at_market_price(self) -> Self:
        """Filter to priced sales, excluding those for a nominal amount."""
        return self.where_sale(HAS_MARKET_PRICE).with_area()

    def sales(self, how: str = "inner") -> DataFrame:
        """Join each sale to its property and add the `price` and `area` aliases."""
        joined = joins.many_to_many_join(
            self.model["vente"], self.model["bien"], ["id_bien"], how
        )
        return joined.selectExpr(
            "*", "valeur_fonciere AS price", "surface_reelle_bati AS area"
        )

    def totals(self, *keys: str | Column, **sale_keys: str) -> DataFrame:
        """Sum `sales`, `price` and `area` by property columns and named SQL expressions over sale columns.

        Sales are pre-aggregated by property, so a heavily repeated `id_bien` does not skew the join.
        """
        properties = self.model["bien"].select("id_bien", "surface_reelle_bati", *keys)
        sales_by_property = self.model["vente"].groupBy(
            "id_bien", *aliased_exprs(**sale_keys)
        )
        sales_by_property = sales_by_property.agg(
            *aliased_exprs(sales="count(*)", price="sum(valeur_fonciere)")
        )
        return (
            join_properties(sales_by_property, properties)
            .groupBy(*properties.columns[2:], *sale_keys)
            .agg(
                *aliased_exprs(
                    sales="sum(sales)",
                    price="sum(price)",
                    area="sum(sales * surface_reelle_bati)",
                )
            )
        )

    def by_quarter(self) -> "QuarterlySummary":
        """Join, aggregate and materialise the sales once, for reuse by queries over whole quarters."""
        dimensions = (
            "id_commune",
            "code_type_local",
            "nombre_pieces_principales",
            *aliased_exprs(has_area=HAS_AREA),
        )
        quarterly_totals = self.totals(
            *dimensions, date_mutation=SALE_QUARTER, has_price=HAS_PRICE
        )
        return QuarterlySummary(self.model, materialise(quarterly_totals))

    def replacing(self, table_name: str, df: DataFrame) -> Self:
        """Return a new market with the named table replaced by `df`."""
        return Market(ChainMap({table_name: df}, self.model))

    def _narrow(self, table_name: str, transform: Step) -> Self:
        return self.replacing(table_name, transform(self.model[table_name]))


class QuarterlySummary(SalesSelection):
    """Sales aggregated by municipality, type, room count and quarter, dated on the quarter's first day."""

    def __init__(self, model: Model, quarterly_totals: DataFrame):
        super().__init__(model)
        self._cells = quarterly_totals

    def with_price(self) -> Self:
        return self.where_sale("has_price")

    def with_area(self) -> Self:
        return self.where_property("has_area")

    def totals(self, *keys: str) -> DataFrame:
        return sum_totals(self._cells, *keys)

    def _narrow(self, table_name: str, transform: Step) -> Self:
        return QuarterlySummary(self.model, transform(self._cells))


def join_properties(sales_by_property: DataFrame, properties: DataFrame) -> DataFrame:
    """Join sales, pre-aggregated to a few rows per `id_bien`, to every matching row of `properties`."""
    join_sides = (
        (sales_by_property, properties)
        if is_small(properties)
        else (properties, sales_by_property)
    )
    return joins.lookup_join(*join_sides, ["id_bien"])


def sum_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up totals by `keys`, or globally if none are given."""
    return totals.groupBy(*keys).agg(
        *aliased_exprs(sales="sum(sales)", price="sum(price)", area="sum(area)")
    )


def commune_populations(model: Model) -> DataFrame:
    """Return one row per municipality key with its maximum total population, so lookups never fan out."""
    return (
        model["population_commune"]
        .groupBy("id_commune")
        .agg(*aliased_exprs(population_totale="max(population_totale)"))
    )


def commune_departments(model: Model) -> DataFrame:
    """Return one row per municipality key with its minimum department code, so lookups never fan out."""
    return (
        model["commune"]
        .groupBy("id_commune")
        .agg(*aliased_exprs(code_departement="min(code_departement)"))
    )
