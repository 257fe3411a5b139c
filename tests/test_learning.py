"""Test regression fits against dense least squares and evaluate models on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from arpent.operators import valuation
from arpent.operators.market import Market
from arpent.plans import learning
from arpent.plans.analyses_sql import RESALE_GAINS
from arpent.plans.questions_sql import SALES_WITH_DEPARTMENT, SALES_WITH_PROPERTY
from arpent.sources.store import Store
from arpent.sources.tables import Warehouse
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    home,
    rows,
    sale,
    write_warehouse,
)


def least_squares(design, target) -> np.ndarray:
    return np.linalg.lstsq(
        np.array(design, dtype=float), np.array(target, dtype=float)
    )[0]


def test_mix_adjusted_index_matches_dummy_variable_regression(spark, data):
    rng = random.Random(1)
    months = [date(2020, month, 1) for month in (1, 2, 3, 5)] + [date(2019, 12, 1)]
    sales = [
        (rng.choice("aaaabcdefg"), rng.choice(months), rng.randint(1000, 900_000))
        for _ in range(80)
    ]
    excluded = [("a", months[1], 999), (None, months[1], 5000), ("a", None, 5000)]
    disconnected = [("z", date(2021, month, 1), 5000) for month in (1, 2)]
    all_sales = list(enumerate(sales + excluded + disconnected))
    bien = [home(key, commune) for key, (commune, _, _) in all_sales]
    write_warehouse(
        data,
        bien=bien,
        vente=[sale(key, key, day, price) for key, (_, day, price) in all_sales],
    )

    design = [
        [day == month for month in months[1:]] + [commune == name for name in "abcdefg"]
        for commune, day, _ in sales
    ]
    effects = [0, *least_squares(design, [np.log(price / 50) for _, _, price in sales])]
    counts = Counter(day for _, day, _ in sales)
    expected = [
        (month, counts[month], 100 * np.exp(effect))
        for month, effect in zip(months, effects)
    ]
    expected += [(month, 1, None) for _, month, _ in disconnected]
    assert_same_rows(
        learning.mix_adjusted_price_index(spark, data).collect(), expected, 1e-9
    )
    assert set(
        rows(
            learning.mix_adjusted_price_index(spark, data, base=date(2018, 1, 1)),
            "price_index",
        )
    ) == {(None,)}


def test_repeat_sales_index_matches_dummy_variable_regression(spark, sample_dir):
    pairs = connect_duckdb(sample_dir).execute(f"""
        SELECT date_trunc('quarter', previous_date)::DATE AS bought, date_trunc('quarter', date_mutation)::DATE AS sold,
            ln(valeur_fonciere / previous_price)
        FROM ({RESALE_GAINS}) WHERE bought <> sold
    """)
    bought, sold, log_returns = zip(*pairs.fetchall())
    quarters = sorted({*bought, *sold} - {date(2020, 1, 1)})
    design = [
        [(end == quarter) - (start == quarter) for quarter in quarters]
        for start, end in zip(bought, sold)
    ]
    levels = {
        date(2020, 1, 1): 0,
        **dict(zip(quarters, least_squares(design, log_returns))),
    }
    expected = [
        (quarter, (bought + sold).count(quarter), 100 * np.exp(level))
        for quarter, level in levels.items()
    ]
    assert_same_rows(
        learning.repeat_sales_index(spark, sample_dir).collect(), expected, 1e-9
    )


def test_price_drivers_match_per_region_regression(spark, sample_dir):
    sales = connect_duckdb(sample_dir).execute(f"""
        SELECT code_region, ln(valeur_fonciere), 1, ln(surface_reelle_bati), code_type_local = 1, ln(population_totale)
        FROM {SALES_WITH_DEPARTMENT} NATURAL JOIN population_commune
        WHERE code_type_local IN (1, 2) AND valeur_fonciere >= 1000 AND surface_reelle_bati > 0
            AND population_totale > 0 AND code_region IS NOT NULL
    """)
    sales_by_region, expected = defaultdict(list), []
    for region, *values in sales.fetchall():
        sales_by_region[region].append(values)
    for region, values in sales_by_region.items():
        target = np.array(values)[:, 0]
        design = np.array(values)[:, 1:]
        coefs = least_squares(design, target)
        if len(target) >= 30:
            expected.append(
                (
                    region,
                    len(target),
                    *coefs,
                    1 - np.var(target - design @ coefs) / np.var(target),
                )
            )
    assert_same_rows(
        learning.fit_price_drivers(spark, sample_dir).collect(), expected, 1e-7
    )


@pytest.mark.parametrize("flaw", ["one town", "type follows town", "equal prices"])
def test_price_drivers_are_null_for_degenerate_regression(spark, data, flaw):
    communes = ["06088", "06088" if flaw == "one town" else "06029"]
    type_codes = [1, 2, 1, 2] if flaw == "type follows town" else [1, 1, 2, 2]
    bien = [
        home(n, communes[n % 2], kind=type_codes[n % 4], area=20 + n) for n in range(30)
    ]
    vente = [
        sale(n, n, price=5000 if flaw == "equal prices" else 5000 + n * n)
        for n in range(30)
    ]
    write_warehouse(data, bien=bien, vente=vente)
    assert rows(learning.fit_price_drivers(spark, data)) == [("93", 30, *[None] * 5)]


def test_estimates_beat_baseline_and_saved_model_reproduces_them(
    spark, sample_dir, out
):
    estimates = learning.estimate_sale_prices(spark, sample_dir, out).collect()
    assert all(0 < row.estimated_price < np.inf for row in estimates)
    labelled = [row for row in estimates if (row.valeur_fonciere or 0) >= 1000]
    model_error = np.median(
        [abs(row.estimated_price / float(row.valeur_fonciere) - 1) for row in labelled]
    )
    baseline = connect_duckdb(sample_dir).execute(f"""
        WITH sales AS (
            SELECT date_mutation < '2020-06-01' AS past, valeur_fonciere / surface_reelle_bati AS unit_price
            FROM {SALES_WITH_PROPERTY} WHERE valeur_fonciere >= 1000 AND surface_reelle_bati > 0
        )
        SELECT count(*), median(abs((SELECT median(unit_price) FROM sales WHERE past) / unit_price - 1))
        FROM sales WHERE NOT past
    """)
    ((held_out_count, baseline_error),) = baseline.fetchall()
    assert model_error <= 0.8 * baseline_error
    expected_metrics = {
        "priced_sales": held_out_count,
        "model_error": model_error,
        "baseline_error": baseline_error,
    }
    assert Store(spark, out).notes["errors"] == pytest.approx(
        expected_metrics, abs=0.002
    )
    assert_same_rows(
        learning.estimate_sale_prices(spark, sample_dir, model_dir=out).collect(),
        estimates,
    )


def test_held_out_prices_do_not_leak_into_estimates(spark, data):
    bien = [
        *(home(n, area=30 + n) for n in range(20)),
        home(20, "99999", kind=None),
        home(21, None),
    ]
    train_sales = [sale(n, n, "2020-02-01", 100_000 + 7000 * n) for n in range(20)]
    estimates = []
    for price in (50_000, 9_000_000):
        held_out = [
            sale(30, 0, "2020-06-01", price),
            sale(31, 20, "9999-12-31", price),
            sale(32, 21, None, None),
        ]
        write_warehouse(
            data, bien=bien, vente=[*train_sales, *held_out, sale(33, 0, None, price)]
        )
        estimates.append(
            rows(
                learning.estimate_sale_prices(spark, data),
                "id_vente",
                "estimated_price",
            )
        )
    assert [key for key, estimate in estimates[0] if 0 < estimate < np.inf] == [
        30,
        31,
        32,
    ]
    assert_same_rows(*estimates, 1e-9)


def test_property_type_classifier_beats_majority_baseline_on_held_out_rows(
    spark, sample_dir, out
):
    predictions = learning.predict_property_type(spark, sample_dir, out).collect()
    held_out = [row for row in predictions if row.held_out]
    assert (
        0.15
        <= len(held_out) / sum(row.code_type_local is not None for row in predictions)
        <= 0.25
    )
    assert all(
        row.predicted_type == (2 if row.apartment_probability >= 0.5 else 1)
        for row in predictions
    )
    error_count = sum(row.predicted_type != row.code_type_local for row in held_out)
    assert (
        error_count
        <= min(
            sum(row.code_type_local == type_code for row in held_out)
            for type_code in (1, 2)
        )
        / 2
    )
    assert Store(spark, out).notes["quality"]["wrong"] == error_count
    assert_same_rows(
        learning.predict_property_type(spark, sample_dir, model_dir=out).collect(),
        predictions,
    )


def test_heavily_duplicated_id_does_not_skew_held_out_fraction(spark, data):
    bien = [
        *(home(key) for key in range(400)),
        *[home(None)] * 300,
        home(999, kind=None),
        home(998, kind=4),
    ]
    predictions = learning.predict_property_type(
        spark, write_warehouse(data, bien=bien)
    ).collect()
    assert len(predictions) == 701
    assert 0.15 <= sum(row.held_out for row in predictions) / 700 <= 0.25
    assert {row.held_out for row in predictions if row.id_bien in (None, 999)} == {
        False
    }


def test_segments_are_compact_and_stable(spark, sample_dir):
    table = np.array(
        [row[1:] for row in learning.segment_communes(spark, sample_dir).collect()]
    )
    points = (table[:, :3] - table[:, :3].mean(axis=0)) / table[:, :3].std(axis=0)
    segments = table[:, 3].astype(int)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.55 * (points**2).sum()


@pytest.mark.parametrize(
    "prices", [[2000], [2000, 2001, 2002, 2003, 900_000, 900_000]], ids=["one", "five"]
)
def test_small_input_gets_one_segment_per_distinct_feature_vector(spark, data, prices):
    write_warehouse(
        data,
        population_commune=[(str(key), 1, 1, 100) for key in range(len(prices))],
        bien=[home(key, str(key)) for key in range(len(prices))],
        vente=[sale(key, key, price=price) for key, price in enumerate(prices)] * 3,
    )
    segments = [row[-1] for row in rows(learning.segment_communes(spark, data))]
    assert segments == [sorted(set(prices)).index(price) for price in prices]


def test_mix_adjusted_index_recovers_twenty_year_trend_across_many_communes(
    spark, data
):
    months = [date(2020 + i // 12, 1 + i % 12, 1) for i in range(240)]
    bien = [home(key, str(key)) for key in range(1, 201)]
    vente = [
        sale(1, key, day, key * (1000 + i))
        for key in range(1, 201)
        for i, day in enumerate(months)
    ]
    index_df = learning.mix_adjusted_price_index(
        spark, write_warehouse(data, bien=bien, vente=vente)
    )
    assert_same_rows(
        index_df.collect(),
        [(day, 200, 100 + i / 10) for i, day in enumerate(months)],
        1e-9,
    )


def test_price_outlier_is_clipped_and_kept_for_training(spark, data):
    bien = [*map(home, range(9)), home(9, "06088")]
    vente = [*(sale(key, key) for key in range(9)), sale(9, 9, price=90_000_000)]
    features_df = valuation.build_sale_features(
        Market(Warehouse(spark, write_warehouse(data, bien=bien, vente=vente)))
    )
    assert rows(valuation.fit(features_df).commune_effects, "id_commune") == [
        ("06088",),
        ("75101",),
    ]


def test_keys_duplicated_on_both_sides_are_weighted_without_join_explosion(spark, data):
    copies = 100_000
    populations = {"06088": 10_000, "06029": 75_000}
    homes = [
        home(n, list(populations)[n % 2], kind=1 + n // 2 % 2, area=20 + n * n)
        for n in range(8)
    ]
    sales = [
        sale(n, n % 8, f"2020-0{1 + n // 8}-01", 5000 + 700 * n * n) for n in range(16)
    ]
    write_warehouse(
        data,
        bien=homes + homes[:1] * (copies - 1),
        vente=sales + sales[:1] * (copies - 1),
    )

    weights = np.array([copies**2, *[1] * 7, copies, *[1] * 7])
    target = np.log([row["valeur_fonciere"] for row in sales])
    features = [
        (
            row["surface_reelle_bati"],
            row["code_type_local"],
            populations[row["id_commune"]],
        )
        for row in homes * 2
    ]
    design = np.array(
        [
            (1, np.log(area), type_code == 1, np.log(population))
            for area, type_code, population in features
        ]
    )
    coefs = least_squares(design * np.sqrt(weights)[:, None], target * np.sqrt(weights))
    r2 = 1 - weights @ (target - design @ coefs) ** 2 / (
        weights @ (target - np.average(target, weights=weights)) ** 2
    )
    assert_same_rows(
        learning.fit_price_drivers(spark, data).collect(),
        [("93", weights.sum(), *coefs, r2)],
        1e-6,
    )
    index_df = learning.mix_adjusted_price_index(spark, data)
    assert rows(index_df, "month(sale_month)", "nombre_ventes") == [
        (1, copies**2 + 7),
        (2, copies + 7),
    ]
