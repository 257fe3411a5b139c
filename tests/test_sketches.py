"""Check that approximate results match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

from arpent.functions.rules_sql import normalize_name
from arpent.plans import analyses
from arpent.plans.questions_sql import SALES_WITH_COMMUNE, HAS_PRICE_AND_AREA
from tests.support import connect_duckdb, home, rows, sale, write_warehouse


def test_approx_price_quantiles_are_observed_prices_within_rank_tolerance(
    spark, sample_dir
):
    exact = connect_duckdb(sample_dir).execute(f"""
        SELECT code_departement, list_sort(list((valeur_fonciere * 100)::BIGINT / (surface_reelle_bati * 100)::BIGINT))
        FROM {SALES_WITH_COMMUNE} WHERE {HAS_PRICE_AND_AREA} AND code_departement IS NOT NULL GROUP BY ROLLUP (code_departement)
    """)
    prices = dict(exact.fetchall())
    estimates = rows(analyses.approx_price_quantiles(spark, sample_dir))
    assert {row[0]: row[1] for row in estimates} == {
        department: len(values) for department, values in prices.items()
    }
    for department, count, *quantiles in estimates:
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = bisect_left(prices[department], value) + 1
            max_rank = bisect_right(prices[department], value)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_approx_distinct_addresses_are_within_tolerance(spark, sample_dir):
    exact = connect_duckdb(sample_dir).execute(f"""
        SELECT code_departement, date_trunc('quarter', date_mutation)::DATE AS quarter_start, count(*),
            count(DISTINCT (id_commune, numero_voie, {normalize_name("voie")}))
        FROM {SALES_WITH_COMMUNE}
        WHERE COLUMNS(['date_mutation', 'code_departement', 'numero_voie']) IS NOT NULL AND {normalize_name("voie")} <> ''
        GROUP BY code_departement, ROLLUP (quarter_start)
    """)
    expected = {row[:2]: row[2:] for row in exact.fetchall()}
    actual = {
        row[:2]: row[2:]
        for row in rows(analyses.approx_distinct_addresses(spark, sample_dir))
    }
    assert actual.keys() == expected.keys()
    for group, (sale_count, address_count) in expected.items():
        assert actual[group][0] == sale_count
        assert abs(actual[group][1] - address_count) <= max(1, 0.03 * address_count)


def test_address_sold_in_two_quarters_counts_once_in_rollup(spark, data):
    bien = [
        home(key, numero_voie=3, voie=voie)
        for key, voie in enumerate(["des  lilas", "DES LILAS ", " "], 1)
    ]
    write_warehouse(
        data,
        bien=bien,
        vente=[sale(1, 1, "2020-01-05"), sale(2, 2, "2020-04-05"), sale(3, 3)],
    )
    assert [
        row[2:] for row in rows(analyses.approx_distinct_addresses(spark, data))
    ] == [(2, 1), (1, 1), (1, 1)]
    assert rows(analyses.approx_busiest_streets(spark, data)) == [
        ("75101", "DES LILAS", 2, 2)
    ]


def test_approx_price_quantiles_are_empty_without_sales(spark, data):
    assert (
        rows(analyses.approx_price_quantiles(spark, write_warehouse(data, vente=[])))
        == []
    )


def test_duplicate_join_keys_multiply_sale_count_without_join_explosion(spark, data):
    write_warehouse(
        data,
        bien=[home(1, numero_voie=3, voie="DES LILAS")] * 100_000,
        vente=[sale(1, 1)] * 100_000,
    )
    assert (
        rows(
            analyses.approx_distinct_addresses(spark, data),
            "nombre_ventes",
            "addresses",
        )
        == [(10**10, 1)] * 2
    )
