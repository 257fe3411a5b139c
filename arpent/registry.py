"""The list of jobs that the command line offers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

JOBS: dict[str, Callable[..., DataFrame]] = {}


def job[Job: Callable[..., DataFrame]](function: Job) -> Job:
    """List a function of a session and a data folder as a job. The function itself is left as it is."""
    JOBS[function.__name__] = function
    return function
