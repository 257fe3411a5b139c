import zlib
from collections import Counter
from math import comb
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from arpent.errors import InvalidOptionError
from arpent.llm import draws, queries
from arpent.llm.sharding import (
    build_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, records, sample_rows
from tests.support import in_order, rows


def all_slots(num_rows: int, num_shards: int) -> list[tuple]:
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


def chi_square(observed: Counter, expected: dict) -> float:
    assert set(observed) <= set(expected)
    return sum(
        (observed[outcome] - count) ** 2 / count for outcome, count in expected.items()
    )


@pytest.fixture
def documents(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/documents.parquet")


@pytest.mark.parametrize("shards", [1, 7, 500])
def test_every_row_gets_unique_slot_including_nulls_and_duplicates(spark, shards):
    pairs = [*enumerate(EDGE_CASE_TEXTS), *[(None, None)] * 100, *[(1, "copy")] * 100]
    sharded_rows = shuffle_into_shards(records(spark, pairs), shards).collect()
    assert in_order(row[:2] for row in sharded_rows) == in_order(pairs)
    assert [row[2:] for row in sharded_rows] == all_slots(len(pairs), shards)


def test_slots_are_contiguous_with_filtered_input_or_duplicate_paths(
    spark, sample_dir, documents
):
    for docs in (
        documents.filter("lang = 'fr'"),
        spark.read.parquet(*[f"{sample_dir}/documents.parquet"] * 2),
    ):
        assert rows(shuffle_into_shards(docs, 5), "shard", "slot") == all_slots(
            docs.count(), 5
        )


def test_shuffle_is_deterministic_per_seed_and_uncorrelated_with_input_order(documents):
    baseline, same_seed, other_seed = (
        np.array(rows(shuffle_into_shards(documents.select("doc_id"), 4, seed)))
        for seed in (1, 1, 2)
    )
    assert (baseline == same_seed).all() and (baseline != other_seed).any()
    assert np.abs(np.corrcoef(baseline.T)[0, 1:]).max() < 0.12


@pytest.mark.parametrize("count", [3, 1_003, 3_000_000_001])
def test_communication_matrix_has_exact_row_and_column_sums(spark, count):
    _, counts, offsets = map(
        np.array, zip(*rows(build_communication_matrix(spark, count, 4, 3, 0)))
    )
    assert counts.min() >= 0 and (offsets == counts.cumsum(0) - counts).all()
    assert counts.sum(0).tolist() == [(count + 2 - shard) // 3 for shard in range(3)]
    assert (
        counts.sum(1).tolist()
        == np.diff([partition * count // 4 for partition in range(5)]).tolist()
    )


def test_samples_follow_hypergeometric_distribution(spark):
    samples_df = spark.range(6_000).selectExpr(
        draws.multivariate_hypergeometric("array(3L, 0L, 4L, 3L)", "10", "5", "id")
    )
    combinations = {
        (a, 0, b, 5 - a - b): comb(3, a) * comb(4, b) * comb(3, 5 - a - b)
        for a in range(4)
        for b in range(6 - a)
    }
    expected = {
        outcome: 6_000 * count / comb(10, 5)
        for outcome, count in combinations.items()
        if count
    }
    assert (
        chi_square(Counter(tuple(row[0]) for row in samples_df.collect()), expected)
        < 36
    )


def test_all_permutations_are_equally_likely(spark):
    permutations_df = spark.range(4_800).selectExpr(
        f"transform(sequence(0, 3), it -> {draws.permute_index('it', '4', 'id')})"
    )
    observed = Counter(tuple(row[0]) for row in permutations_df.collect())
    assert len(observed) == 24 and all(
        sorted(permutation) == [0, 1, 2, 3] for permutation in observed
    )
    assert chi_square(observed, dict.fromkeys(observed, 200)) < 50


def test_shard_files_are_written_in_slot_order(documents, out):
    write_shards(documents, out, 3)
    files = [
        (shard, path)
        for shard in range(3)
        for path in sorted(Path(out, f"shard={shard}").glob("*.parquet"))
    ]
    actual = [
        (shard, slot)
        for shard, path in files
        for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
    ]
    assert len(files) > 3 and actual == all_slots(documents.count(), 3)


def test_shuffle_uses_single_exchange_and_preserves_text(spark, sample_dir, capsys):
    report_df = queries.shuffled_shards(spark, sample_dir)
    report_df.explain()
    assert capsys.readouterr().out.count("- Exchange") == 1
    encoded = [
        (row["doc_id"], (row["text"] or "").encode()) for row in sample_rows(sample_dir)
    ]
    assert rows(report_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(raw) + 8, zlib.crc32(raw)) for doc_id, raw in encoded
    ]


def test_rejects_invalid_options(spark):
    for options in ({"shards": 0}, {"shards": 2, "partitions": 3}, {"shards": 1 << 20}):
        with pytest.raises(InvalidOptionError):
            shuffle_into_shards(make_corpus(spark, []), **options)
