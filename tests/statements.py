"""Helpers for comparing jobs that produce exact results against their DuckDB reference queries."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from arpent.plans import (
    cells,
)
from arpent.streaming import sales


@contextmanager
def started_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, folder: str
) -> Iterator[dict[Callable, Future]]:
    """Run the jobs for a module's selected tests concurrently, since a single job leaves most cores idle."""

    def run_job(job):
        result_df = job(spark, folder)
        return result_df.dtypes, result_df.collect()

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {job: pool.submit(run_job, job) for job in selected_jobs}
    finally:
        pool.shutdown(cancel_futures=True)
