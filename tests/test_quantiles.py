import statistics
from decimal import Decimal

import numpy as np
import pytest

from arpent.frames import create_small_df
from arpent.operators.quantiles import exact_quantiles, lower_median
from tests.support import assert_same_rows, rows

FRACTIONS = {"lowest": 0.0, "first": 0.25, "middle": 0.5, "third": 0.75, "highest": 1.0}


@pytest.mark.parametrize(
    "max_sorted_rows", [3, 100_000], ids=["narrowed", "sorted at once"]
)
def test_quantiles_match_numpy(spark, max_sorted_rows):
    rng = np.random.default_rng(1)
    groups = {
        "single": [7.5],
        "pair": [-1.0, 2.0],
        "ties": [0.0] * 900 + [1.0] * 300,
        "skewed": rng.lognormal(8, 2, 3000).tolist(),
        "narrow with outliers": [
            -1e14,
            1e14,
            *(1000 + rng.random(1000) * 1e-6).tolist(),
        ],
        None: rng.normal(size=50).tolist(),
    }
    records = [(name, value) for name, values in groups.items() for value in values]
    df = create_small_df(spark, records, "name string, value double")
    expected = [
        (name, len(values), *np.quantile(values, list(FRACTIONS.values())))
        for name, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["name"], "value", FRACTIONS, max_sorted_rows).collect(),
        expected,
        1e-14,
    )


def test_lower_median_distinguishes_decimals_beyond_double_precision(spark):
    values = [Decimal(10**17) + Decimal(cents) / 100 for cents in range(10)]
    df = create_small_df(
        spark, [(1, value) for value in values], "name int, value decimal(20, 2)"
    )
    assert rows(lower_median(df, ["name"], "value", max_sorted_rows=1)) == [
        (1, 10, statistics.median_low(values))
    ]
