"""Test salted joins against a nested-loop reference and check that they reduce partition skew."""

import pytest
from pyspark.sql.functions import spark_partition_id

from arpent.frames import create_small_df
from arpent.model import COMMUNE
from arpent.operators import joins, normalise
from arpent.operators.market import Market
from tests.support import in_order, nothing_is_small, rows

# Key 1 is hot on the left, 2 on the right, 3 and null on both. Keys 4 and 5 are hot and unmatched.
LEFT_KEYS = [1] * 60 + [2] * 2 + [3] * 50 + [4] * 50 + [None] * 50 + list(range(10, 50))
RIGHT_KEYS = (
    [1] * 2 + [2] * 60 + [3] * 50 + [5] * 50 + [None] * 50 + list(range(30, 70))
)


def table(spark, keys: list, id_col: str, num_partitions: int):
    records = [(key, row_id) for row_id, key in enumerate(keys)]
    return create_small_df(spark, records, f"key bigint, {id_col} int").repartition(
        num_partitions, id_col
    )


def nested_loop_join(left_keys: list, right_keys: list, how: str) -> list[tuple]:
    joined = []
    for left_id, key in enumerate(left_keys):
        matches = [
            right_id
            for right_id, right_key in enumerate(right_keys)
            if key is not None and key == right_key
        ]
        if how in ("inner", "left"):
            joined += [
                (key, left_id, right_id)
                for right_id in matches or [None] * (how == "left")
            ]
        elif bool(matches) == (how == "left_semi"):
            joined.append((key, left_id))
    return in_order(joined)


def largest_partition_share(df) -> float:
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    assert sum(counts) == 60_000
    return max(counts) / 60_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_nested_loop_join(spark, how):
    lookup_keys = [1, 1, 3, None, *range(30, 70)]
    with nothing_is_small(spark):
        joined = joins.lookup_join(
            table(spark, LEFT_KEYS, "a", 5),
            table(spark, lookup_keys, "b", 2),
            ["key"],
            how,
        )
        assert rows(joined) == nested_loop_join(LEFT_KEYS, lookup_keys, how)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "left_keys", [LEFT_KEYS, [2, None, 99], []], ids=["both hot", "right hot", "empty"]
)
def test_many_to_many_join_matches_nested_loop_join(spark, left_keys, how):
    with nothing_is_small(spark):
        joined = joins.many_to_many_join(
            table(spark, left_keys, "a", 5),
            table(spark, RIGHT_KEYS, "b", 3),
            ["key"],
            how,
        )
        assert rows(joined) == nested_loop_join(left_keys, RIGHT_KEYS, how)


@pytest.mark.parametrize("hot_side", [0, 1])
def test_many_to_many_join_reduces_skew_from_identical_rows(spark, hot_side):
    sides = [spark.range(60_000, numPartitions=16).selectExpr("id AS key")] * 2
    sides[hot_side] = sides[hot_side].selectExpr("if(key % 3 = 0, 7, key) AS key")
    with nothing_is_small(spark):
        assert largest_partition_share(sides[0].join(sides[1], "key")) > 0.4
        assert largest_partition_share(joins.many_to_many_join(*sides, ["key"])) < 0.22


def placed_sales(sales, commune):
    join_keys_df = sales.selectExpr("code_departement || code_commune AS id_commune")
    return Market({"commune": commune}).join_to(join_keys_df, COMMUNE)


@pytest.mark.parametrize(
    "join", [normalise.kept_sales, normalise.route_sales, placed_sales]
)
def test_hot_commune_key_is_salted_when_lookup_table_is_not_broadcast(spark, join):
    commune_code_expr = "string(100 + if(id % 3 = 0, 0, id % 900)) AS code_commune"
    sales = spark.range(60_000, numPartitions=16).selectExpr(
        "'75' AS code_departement", commune_code_expr
    )
    commune = spark.range(75_100, 76_000).selectExpr("string(id) AS id_commune")
    with nothing_is_small(spark):
        assert largest_partition_share(join(sales, commune)) < 0.3


def test_lookup_join_skips_sampling_for_streaming_input(spark):
    stream_df = spark.readStream.format("rate").load().selectExpr("value AS key")
    with nothing_is_small(spark):
        assert joins.lookup_join(
            stream_df, table(spark, [1], "b", 1), ["key"]
        ).isStreaming


def test_uniform_distribution_has_no_hot_keys(spark):
    with nothing_is_small(spark):
        assert (
            joins.hot_keys(spark.range(10_000).selectExpr("id % 100 AS key"), ["key"])
            == set()
        )
