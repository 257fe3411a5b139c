"""Tests for the market queries, using a small sales dataset with hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from arpent.frames import create_small_df
from arpent.model import Period
from arpent.operators import report
from arpent.operators.market import QuarterlySummary
from arpent.plans import analyses, questions
from arpent.sources.store import Store
from arpent.sources.tables import Warehouse
from tests.support import home, in_order, nothing_is_small, rows, sale, write_warehouse

# Commune, property type, rooms, area, sale date and price.
SALES = [
    ("75101", 2, 2, 40, "2020-01-02", 400_000),
    ("75101", 2, 2, 10, "2020-03-31", 200_000),
    ("06088", 2, 3, 60, "2020-04-01", 300_000),
    ("06088", 2, 5, 100, "2020-06-30", 700_000),
    ("75101", 1, 4, 80, "2020-05-15", 800_000),
    ("06029", 2, 3, 0, "2020-02-10", 150_000),
    ("06029", 2, None, 50, "2020-06-01", None),
    ("06029", 2, 2, 50, "2020-07-01", 250_000),
]

THIRD, SIXTH = Decimal("33.33"), Decimal("16.67")
EXPECTED_RESULTS = {
    questions.sales_count: [(6,)],
    questions.sales_by_region: [("Côte", 4), ("Capitale", 2)],
    questions.room_share: [
        (None, 1, SIXTH),
        (2, 2, THIRD),
        (3, 2, THIRD),
        (5, 1, SIXTH),
    ],
    questions.top_departments_by_price_m2: [
        ("75", "Centre", Decimal("10769.23")),
        ("06", "Rivage", Decimal("5952.38")),
    ],
    questions.regional_price_m2: [(10_000,)],
    questions.top_sales: [
        (4, "Baie", "Côte", 100, 700_000),
        (1, "Haut-Pré", "Capitale", 40, 400_000),
        (3, "Baie", "Côte", 60, 300_000),
        (8, "Anse", "Côte", 50, 250_000),
        (2, "Haut-Pré", "Capitale", 10, 200_000),
        (6, "Anse", "Côte", 0, 150_000),
    ],
    questions.quarter_growth: [(3, 4, THIRD)],
    questions.large_home_price_by_region: [("Côte", 1, 7000)],
    questions.active_communes: [],
    questions.room_price_gap: [(8500, 5000, Decimal("-41.18"))],
    questions.top_communes_per_department: [
        ("06", "Rivage", 1, "Baie", 500_000),
        ("06", "Rivage", 2, "Anse", 200_000),
    ],
    questions.sales_per_thousand: [
        ("75101", "Haut-Pré", 16_000, 3, Decimal("0.19")),
        ("06029", "Anse", 75_000, 3, Decimal("0.04")),
    ],
}


def write_market(data_dir: str, sales: list[tuple]) -> str:
    bien = [home(key, *record[:4]) for key, record in enumerate(sales, 1)]
    vente = [sale(key, key, *record[4:]) for key, record in enumerate(sales, 1)]
    return write_warehouse(data_dir, bien=bien, vente=vente)


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory) -> str:
    return write_market(str(tmp_path_factory.mktemp("market")), SALES)


@pytest.mark.parametrize(
    "question", EXPECTED_RESULTS, ids=lambda question: question.__name__
)
def test_query_returns_expected_rows_in_order(spark, market_dir, question):
    assert (
        list(map(tuple, question(spark, market_dir).collect()))
        == EXPECTED_RESULTS[question]
    )


def test_queries_apply_parameters(spark, market_dir):
    july = Period(date(2020, 7, 1), date(2020, 7, 31))
    assert rows(questions.sales_count(spark, market_dir, period=july)) == [(1,)]
    assert rows(questions.sales_count(spark, market_dir, kind="L'autre")) == [(0,)]
    assert rows(questions.active_communes(spark, market_dir, min_sales=2)) == [
        ("75101", "Haut-Pré", 2)
    ]
    assert rows(
        questions.regional_price_m2(spark, market_dir, "Appartement", "93")
    ) == [(Decimal("5952.38"),)]


def test_report_matches_query_results_and_rerun_overwrites_it(
    spark, market_dir, data, out
):
    questions.market_report(spark, market_dir, out)
    store = Store(spark, out)
    for question, expected in EXPECTED_RESULTS.items():
        assert rows(store.read(question.__name__)) == in_order(expected)

    summary = questions.market_report(spark, write_market(data, []), out)
    assert [row[2] for row in rows(summary)] == [1, 0, 0, 0, 1, 0, 1, 0, 0, 1, 0, 0]
    store = Store(spark, out)
    assert rows(store.read("sales_count")) == [(0,)]
    assert (
        rows(store.read("quarter_growth"))
        == rows(store.read("room_price_gap"))
        == [(None, None, None)]
    )


def test_room_price_gap_uses_unrounded_prices(spark, data):
    write_market(
        data, [("75101", 2, 2, 3, None, 1000), ("75101", 2, 3, 3, None, "1000.05")]
    )
    assert rows(questions.room_price_gap(spark, data)) == [
        (Decimal("333.33"), Decimal("333.35"), Decimal("0.01"))
    ]


def test_price_rollup_returns_country_row_for_empty_input(spark, data):
    write_market(data, [])
    assert rows(analyses.price_rollup(spark, data)) == [
        ("pays", None, None, None, 0, None, None, None)
    ]


def test_monthly_trend_fills_missing_months(spark, data):
    prices = {"2019-12-31": 1000, "2020-01-01": 1500, "2020-05-31": 3000}
    write_market(
        data, [("75101", 2, 2, 10, day, price) for day, price in prices.items()]
    )
    assert [row[2:] for row in rows(analyses.monthly_price_trend(spark, data))] == [
        (1, 100, 100, None),
        (1, 150, 125, 50),
        (0, None, 125, None),
        (0, None, 150, None),
        (0, None, None, None),
        (1, 300, 300, None),
    ]


def test_comparable_sales_are_1_to_180_days_older(spark, data):
    prices = [
        ("2020-01-01", 1000),
        ("2020-01-01", 3000),
        ("2020-06-29", None),
        ("2020-06-30", 9000),
    ]
    write_market(data, [("75101", 2, 2, 10, day, price) for day, price in prices])
    valuations = analyses.comparable_sales_value(spark, data)
    assert [row[-2:] for row in rows(valuations)] == [
        (0, None),
        (0, None),
        (2, 2000),
        (0, None),
    ]


@pytest.mark.parametrize(
    ("sales", "dearest"),
    [
        ([(2, 1000 + i) for i in range(60)], [60, 59]),
        ([(1, 9000 + i) for i in range(60)] + [(2, 10), (2, 20)], [62, 61]),
        ([(2, 500)] * 90 + [(2, 600)], [91, 1]),
    ],
    ids=["shortlist suffices", "dearest are houses", "tie at the cut"],
)
def test_candidate_prefilter_does_not_change_top_sales(spark, data, sales, dearest):
    write_market(
        data,
        [
            ("75101", property_type, 2, 50, None, price)
            for property_type, price in sales
        ],
    )
    with nothing_is_small(spark):
        assert [
            row.id_vente for row in questions.top_sales(spark, data, count=2).collect()
        ] == dearest


def test_many_to_many_join_key_is_counted_without_row_explosion(spark, data):
    write_warehouse(data, bien=[home(1)] * 100_000, vente=[sale(1, 1)] * 100_000)
    with nothing_is_small(spark):
        assert rows(questions.sales_count(spark, data)) == [(10**10,)]


def test_prices_are_published_only_for_groups_passing_disclosure_control(spark, data):
    def make_sales(commune: str, property_type: int, *prices: int) -> list[tuple]:
        return [
            (commune, property_type, 2, 10, date(2020, 1, day), price)
            for day, price in enumerate(prices, 1)
        ]

    publishable = make_sales("75101", 2, *[1000] * 5)
    dominated = make_sales("06088", 2, 86_000, *[1000] * 4)
    undersized = make_sales("06029", 2, 30_000)
    cross_region = make_sales("06088", 1, 2000, 2000, 2000) + make_sales(
        "75101", 1, 2000, 2000
    )
    write_market(
        data,
        publishable
        + dominated
        + undersized
        + cross_region
        + make_sales("75101", 3, 5000),
    )
    assert rows(analyses.publishable_prices(spark, data)) == [
        ("commune", "75", "75101", 2, 5, 5, 100),
        ("departement", "06", None, 2, 6, 6, 2000),
        ("pays", None, None, 1, 5, 5, 200),
        ("withheld", None, None, 3, 1, 1, None),
    ]


def test_price_is_suppressed_for_single_deed_with_five_properties(spark, data):
    write_market(data, [("75101", 2, 1, 20, "2020-03-01", 777_000)] * 5)
    assert rows(analyses.publishable_prices(spark, data)) == [
        ("withheld", None, None, 2, 1, 5, None)
    ]


@pytest.mark.parametrize("area", [1, 10**17])
def test_room_price_gap_keeps_precision_for_small_and_large_totals(spark, data, area):
    prices = {2: Decimal("2000.00"), 3: Decimal("1999.90")}
    totals = [
        (2, rooms, True, True, 1, price * area, Decimal(area))
        for rooms, price in prices.items()
    ]
    key_schema = "code_type_local bigint, nombre_pieces_principales bigint, has_price boolean, has_area boolean"
    totals_df = create_small_df(
        spark,
        totals,
        f"{key_schema}, sales bigint, price decimal(34,2), area decimal(34,2)",
    )
    gap = report.room_price_gap(
        QuarterlySummary(Warehouse(spark, write_warehouse(data)), totals_df)
    )
    assert rows(gap) == [(2000, Decimal("1999.90"), Decimal("-0.01"))]
