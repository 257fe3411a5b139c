import random
from contextlib import nullcontext
from itertools import accumulate

import pytest

from arpent.frames import create_small_df
from arpent.operators.numbering import assign_ids, running_total, sort_and_number
from tests.support import nothing_is_small, rows


@pytest.fixture(
    autouse=True, params=[nullcontext, nothing_is_small], ids=["few rows", "many rows"]
)
def size(request, spark):
    with request.param(spark):
        yield


def test_ids_follow_sort_order_regardless_of_key_distribution(spark):
    rng = random.Random(1)
    positions = {
        -(2**63),
        2**63 - 1,
        *range(-20, 20),
        *range(8000, 8400),
        *range(2**30 - 5, 2**30 + 5),
    }
    positions |= {
        rng.randint(-(2**bits), 2**bits) for bits in range(10, 63) for _ in range(10)
    }
    df = create_small_df(
        spark, [(position,) for position in positions], "src_row bigint"
    ).repartition(5)
    assert rows(assign_ids(df, "id")) == [
        (position, rank) for rank, position in enumerate(sorted(positions), 1)
    ]


def test_first_sort_column_takes_precedence(spark):
    sort_keys = [
        (file_id, row) for file_id in (3, 9000, 2**40) for row in (2, 7, 90_000)
    ]
    df = create_small_df(spark, reversed(sort_keys), "file_id bigint, src_row bigint")
    numbered = assign_ids(df, "id", ["file_id", "src_row"])
    assert rows(numbered) == [(*key, rank) for rank, key in enumerate(sort_keys, 1)]


def test_uncounted_rows_are_kept_with_null_id(spark):
    numbered = assign_ids(
        spark.range(200), "number", ["id"], counted="id IN (63, 130, 131)"
    )
    assert rows(numbered) == [
        (position, {63: 1, 130: 2, 131: 3}.get(position)) for position in range(200)
    ]


def test_sort_and_number_matches_assign_ids_in_sorted_order(spark):
    sort_keys = [
        (file_id, row * 37) for file_id in (-3, 2**40) for row in range(-1_500, 1_500)
    ]
    df = create_small_df(
        spark, sort_keys, "file_id bigint, src_row bigint"
    ).repartition(5)
    args = "id", ["file_id", "src_row"], "src_row % 3 <> 0"
    numbered = sort_and_number(df, len(sort_keys), *args)
    assert list(map(tuple, numbered.collect())) == rows(assign_ids(df, *args))


def test_running_total(spark):
    amounts = [(i * 5000, i % 4) for i in range(30)]
    totals = running_total(
        create_small_df(spark, amounts, "turn bigint, amount bigint"),
        "total",
        "amount",
        ["turn"],
    )
    assert [total for _, _, total in rows(totals)] == list(
        accumulate(amount for _, amount in amounts)
    )


def test_assign_ids_handles_empty_input(spark):
    assert rows(assign_ids(create_small_df(spark, [], "src_row bigint"), "id")) == []
