"""Edge cases with hand-computed expected results. The dirty input values are synthetic."""

from datetime import date
from decimal import Decimal

from arpent.plans import analyses, audits, cells, preparation
from arpent.sources.tables import table_path
from tests.support import (
    blank_row,
    column_types,
    home,
    raw_sale,
    rows,
    sale,
    write_parquet,
    write_sheets,
    write_warehouse,
)


def test_coercion_report_separates_failed_casts_from_nulls_and_breaks_ties_lexicographically(
    spark, data
):
    prices = ["1,5", " nan ", None, "n.d.", " n.d.", "10 €", "10 €", "1e12"]
    write_sheets(
        data,
        [
            blank_row(99),
            *(raw_sale(row, valeur_fonciere=price) for row, price in enumerate(prices)),
        ],
    )
    report = {
        column: metrics
        for column, *metrics in rows(cells.coercion_loss_report(spark, data))
    }
    assert report["valeur_fonciere"] == [2, 1, 5, 3, "10 €"]
    assert report["no_voie"] == [8, 0, 0, 0, None]


def test_duplicate_detection_ignores_whitespace_file_and_buyer_but_is_case_sensitive(
    spark, data
):
    sales = [
        raw_sale(1, received_at="2020-03-07 00:01"),
        raw_sale(2, voie="des lilas"),
        raw_sale(
            5,
            voie=" DES LILAS ",
            src_file="other.xlsx",
            nom_acquereur=None,
            received_at="2020-03-05 23:59",
        ),
        blank_row(6),
        blank_row(7),
    ]
    assert rows(cells.repeated_source_rows(spark, write_sheets(data, sales))) == [
        (1, 5, 2, 2, 2)
    ]


def test_consolidate_deeds_counts_price_once_and_drops_duplicate_rows(spark, data):
    sales = [
        *(
            raw_sale(row, surface_reelle_bati=area)
            for row, area in enumerate(["60", "60", "40", "0"], 1)
        ),
        raw_sale(5, no_disposition="2", surface_reelle_bati=None),
        raw_sale(6, valeur_fonciere=None),
    ]
    deed_fields = ("06088", date(2020, 3, 1), Decimal("100000.50"))
    deeds_df = preparation.consolidate_deeds(spark, write_sheets(data, sales))
    assert rows(deeds_df) == [
        (1, *deed_fields, 3, 100, Decimal("1000.01")),
        (5, *deed_fields, 1, None, None),
    ]


def test_missing_type_labels_are_counted_under_default_label(spark, data):
    types = [
        ("1", "Maison"),
        ("1.0", "nan"),
        ("1", "MAISON"),
        ("9", None),
        (None, "Maison"),
    ]
    sales = [
        raw_sale(row, code_type_local=code, type_local=label)
        for row, (code, label) in enumerate(types)
    ]
    counts_df = preparation.fill_type_labels(
        spark, write_sheets(data, [*sales, raw_sale(9, code_commune="999")])
    )
    assert rows(counts_df) == [
        (1, "MAISON", 1),
        (1, "Maison", 2),
        (9, "Non renseigné", 1),
    ]


def test_extra_column_fails_schema_check(spark, data):
    assert rows(audits.check_structure(spark, write_warehouse(data))) == [
        (7, 33, 8, "OK")
    ]
    write_parquet(
        table_path(data, "vente"),
        column_types("vente") | {"note": "string"},
        [sale(1, 1, nombre_lots=0)],
    )
    assert rows(audits.check_structure(spark, data)) == [(7, 34, 7, "A CONTROLER")]


def test_department_growth_rank_is_shared_on_ties_and_null_without_baseline(
    spark, data
):
    quarterly_counts = {"01": (1, 2), "02": (2, 4), "03": (3, 0), "04": (0, 1)}
    commune = [(code, code, "001", "Lieu") for code in quarterly_counts]
    vente = [
        sale(1, int(code), day)
        for code, (q1_count, q2_count) in quarterly_counts.items()
        for day in [
            "2019-12-31",
            *["2020-03-31"] * q1_count,
            *["2020-04-01"] * q2_count,
            "2020-07-01",
        ]
    ]
    write_warehouse(
        data,
        commune=commune,
        bien=[home(int(code), code) for code in quarterly_counts],
        vente=vente,
    )
    growth = rows(analyses.quarter_growth_by_department(spark, data))
    assert growth == [
        ("01", 1, 2, 100, 1),
        ("02", 2, 4, 100, 1),
        ("03", 3, 0, -100, 3),
        ("04", 0, 1, None, None),
    ]


def test_market_profile_counts_all_sales_but_excludes_unpriced_from_price_metrics(
    spark, data
):
    bien = [home(1), home(2, kind=1, area=0), home(3, "06088", kind=None)]
    vente = [
        sale(1, 1),
        sale(2, 1, price=0),
        sale(3, 1, price=None),
        sale(4, 2),
        sale(5, 3, price=None),
    ]
    population = [("75101", 0, 0, 100), ("75101", 0, 0, 32_000), ("06088", 0, 0, 0)]
    write_warehouse(data, bien=bien, vente=vente, population_commune=population)
    assert rows(analyses.commune_market_profile(spark, data)) == [
        ("06029", 0, 0, 0, 0, None, None, None),
        ("06088", 1, 0, 0, 1, None, 0, None),
        ("75101", 4, 1, 3, 2, 1000, 32_000, Decimal("0.13")),
    ]


def test_outliers_differ_from_lower_median_by_more_than_factor_of_five(spark, data):
    prices = ["199.99", 200, 1000, 2000, 5000, "5000.01"]
    vente = [sale(key, 1, price=price) for key, price in enumerate(prices)]
    small_group_sales = [sale(9, 2, price=price) for price in (1, 1000, 1000, 900_000)]
    write_warehouse(
        data, bien=[home(1, area=1), home(2, kind=1)], vente=vente + small_group_sales
    )
    assert rows(analyses.price_outliers(spark, data)) == [
        (0, "75", 2, Decimal("199.99"), 1000, "low"),
        (5, "75", 2, Decimal("5000.01"), 1000, "high"),
    ]


def test_resale_gain_uses_max_market_price_from_previous_sale_date(spark, data):
    history = [
        ("2020-02-28", 1000),
        ("2020-02-28", 20_000),
        ("2020-02-29", 999),
        ("2020-03-01", 19_999),
        (None, 5000),
    ]
    write_warehouse(data, vente=[sale(1, 77, day, price) for day, price in history])
    expected = (
        77,
        date(2020, 3, 1),
        19_999,
        date(2020, 2, 28),
        20_000,
        2,
        Decimal("-0.01"),
    )
    assert rows(analyses.resale_gains(spark, data)) == [expected]
