"""Statistical disclosure control: aggregate prices that don't reveal what any individual buyer paid."""

from pyspark.sql import DataFrame

from arpent.frames import aliased_exprs, union_all, with_columns
from arpent.model import VENTE
from arpent.operators.joins import lookup_join
from arpent.operators.market import PRICE_PER_M2, Market, commune_departments
from arpent.operators.sheet_quality import DEED_KEY
from arpent.sources.scratch import materialise

# Geographic levels from finest to coarsest, with the grouping columns for each.
_LEVELS = {
    "commune": ["code_departement", "id_commune"],
    "departement": ["code_departement"],
    "pays": [],
}


def publishable_prices(
    market: Market, min_deeds: int = 5, max_percent: int = 85
) -> DataFrame:
    """Return the price per square metre by property type, at the finest geographic level that is safe to publish.

    A cell is safe if it has at least `min_deeds` deeds (`actes`) and none exceeds `max_percent` of its total value.
    Unsafe municipality cells roll up to their department, and unsafe department cells to the country; the rest are
    suppressed as 'withheld'. Each deed counts in exactly one row, which prevents disclosure by differencing.
    """
    is_safe = f"actes >= {min_deeds:d} AND 100 * dearest <= {max_percent:d} * price"
    cells = lookup_join(
        _aggregate_deeds(market), commune_departments(market.model), ["id_commune"]
    )
    cells = with_columns(
        cells, actes="1L", price="valeur_fonciere", dearest="valeur_fonciere"
    )

    published = []
    for level, group_cols in _LEVELS.items():
        aggs = aliased_exprs(
            **{name: f"sum({name})" for name in ("actes", "biens", "price", "area")},
            dearest="max(dearest)",
        )
        cells = materialise(cells.groupBy(*group_cols, "code_type_local").agg(*aggs))
        published.append(
            with_columns(
                cells.filter(is_safe),
                geo_level=f"'{level}'",
                prix_moyen_m2=PRICE_PER_M2,
            )
        )
        cells = cells.filter(f"NOT ({is_safe})")
    return union_all([*published, with_columns(cells, geo_level="'withheld'")]).select(
        "geo_level",
        "code_departement",
        "id_commune",
        "code_type_local",
        "actes",
        "biens",
        "prix_moyen_m2",
    )


def _aggregate_deeds(market: Market) -> DataFrame:
    """Return one row per deed with its total area and largest property's type. Its sales all repeat the deed price."""
    property_cols = (
        "id_commune",
        "code_type_local",
        *aliased_exprs(property="id_bien", size="surface_reelle_bati"),
    )
    sales = market.at_market_price().totals(
        *property_cols, **{name: name for name in DEED_KEY if name in VENTE.columns}
    )
    main_type = "max(struct(size, code_type_local)).code_type_local"
    return sales.groupBy(*DEED_KEY).agg(
        *aliased_exprs(biens="count(*)", area="sum(size)", code_type_local=main_type)
    )
