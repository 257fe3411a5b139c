"""Test the fast path of the integrity gate. The key violations are synthetic."""

import pytest

from arpent.operators import keys
from arpent.sources.tables import Warehouse
from tests.support import VALID_WAREHOUSE, home, rows, sale, write_warehouse

KEY_VIOLATIONS = {
    "numbers": {
        "bien": [
            *map(home, (-65, -1, -1, 0, 63, 64, 200, 200, 200, None)),
            home(300, kind=7),
            home(301, kind=None),
        ],
        "vente": [
            sale(1, 62),
            sale(2, 127),
            sale(3, -66),
            sale(4, None),
            sale(None, 0),
            sale(None, 2**63 - 1),
        ],
    },
    "texts": {
        "region": [
            *VALID_WAREHOUSE["region"] * 2,
            (" NaN", "x"),
            ("", "x"),
            (None, "x"),
        ],
        "bien": [home(1, "75101 "), home(2, ""), home(3, None)],
    },
}


def test_prefiltered_key_usage_is_empty_for_valid_warehouse(spark, data):
    warehouse = Warehouse(
        spark, write_warehouse(data, bien=[*map(home, range(200)), home(-1, kind=None)])
    )
    assert keys.key_usage(keys.union_tables(warehouse), sift=True).isEmpty()
