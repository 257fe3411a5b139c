"""Tests that job results are unchanged after losing executors and their shuffle files."""

import pytest

from arpent.llm import queries
from tests.support import nothing_is_small


def lose_shuffle_files(spark) -> int:
    """Simulate executor loss by unregistering all map outputs. Return the number of shuffles."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    shuffle_ids = [
        int(shuffle_id)
        for shuffle_id in tracker.shuffleStatuses().keys().mkString(" ").split()
    ]
    for shuffle_id in shuffle_ids:
        status = tracker.shuffleStatuses().get(shuffle_id)
        if status.isDefined():
            status.get().removeOutputsOnExecutor("driver")
    tracker.incrementEpoch()
    return len(shuffle_ids)


@pytest.mark.parametrize(
    "job",
    [
        queries.near_duplicate_groups,
        queries.deduplicated_lines,
        queries.shuffled_shards,
        queries.url_verdicts,
    ],
    ids=lambda job: job.__name__,
)
def test_partitions_are_consistent_after_shuffle_file_loss(spark, sample_dir, job):
    with nothing_is_small(spark):
        rdd = job(spark, sample_dir).rdd
        expected = rdd.collect()
        partition_ids = range(rdd.getNumPartitions())
        rows_before = spark.sparkContext.runJob(rdd, list, list(partition_ids[::2]))
        assert lose_shuffle_files(spark)
        rows_after = spark.sparkContext.runJob(rdd, list, list(partition_ids[1::2]))
    assert rows_before and rows_after
    assert sorted(map(repr, rows_before + rows_after)) == sorted(map(repr, expected))
