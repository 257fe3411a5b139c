"""Command-line interface: `python -m arpent JOB DATA_DIR [options]`. Options are derived from job signatures."""

import argparse
import inspect
import json
import logging
import os
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module
from types import NoneType, UnionType
from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from arpent import plans, streaming
from arpent.errors import ArpentError
from arpent.model import Period
from arpent.operators import checks, verification
from arpent.registry import JOBS
from arpent.session import build_session
from arpent.sources.database import Database
from arpent.sources.scratch import materialise

Jobs = Mapping[str, Callable[..., DataFrame]]

# Maps each check status column to the value that indicates success.
_PASSING_VALUES = {
    "statut": checks.PASSED,
    "status": "OK",
    "state": "ok",
    "verdict": verification.ACCEPTED,
    "blocks": False,
    "problem": None,
}


def _database(url: str) -> Database:
    """Build a Database, reading credentials from the environment to keep them out of `ps` and shell history."""
    return Database(
        url, os.environ.get("ARPENT_DB_USER"), os.environ.get("ARPENT_DB_PASSWORD")
    )


def _period(text: str) -> Period:
    return Period(*map(date.fromisoformat, text.split("..")))


_OPTION_TYPES = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "DAY"},
    Period: {"type": _period, "metavar": "DAY..DAY"},
    Database: {"type": _database, "metavar": "JDBC_URL"},
    Sequence[str]: {"nargs": "+"},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+", "metavar": "DAY"},
    Mapping[str, int]: {"type": json.loads, "metavar": "JSON"},
}


def jobs() -> Jobs:
    """Import all job modules and return the registered jobs, sorted by name."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return dict(sorted(JOBS.items()))


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "arpent", description="Run one job on a folder of tables or files."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (offered or jobs()).items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder of input tables or files")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            kwargs = _OPTION_TYPES[_unwrap_optional(parameter.annotation)]
            if parameter.default is parameter.empty:
                command.add_argument(parameter.name, **kwargs)
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                command.add_argument(
                    option,
                    default=parameter.default,
                    help="default: %(default)s",
                    **kwargs,
                )
        command.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="how many result rows to print",
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder",
        )
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> int:
    """Run a job and return its exit code: 1 if it rejects its input or a check fails, otherwise 0.

    Pass `offered` to replace the registered jobs. Their results are not inspected for failed checks.
    """
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    rows_to_show = options.pop("show")
    output_dir = options.pop("save")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("arpent").setLevel(logging.INFO)

    spark = build_session()
    try:
        result = job(spark, **options)
    except ArpentError as error:
        print(f"{job.__name__}: {error}", file=sys.stderr)
        return 1

    status_col = next(
        (name for name in _PASSING_VALUES if name in result.columns and not offered),
        None,
    )
    if output_dir:
        result.write.parquet(output_dir)
        result = spark.read.schema(result.schema).parquet(output_dir)
    elif status_col:
        result = materialise(result)
    result.show(rows_to_show, truncate=120)
    return int(
        bool(status_col)
        and not result.filter(
            ~col(status_col).eqNullSafe(_PASSING_VALUES[status_col])
        ).isEmpty()
    )


def _unwrap_optional(annotation: object) -> object:
    if isinstance(annotation, UnionType):
        (annotation,) = (
            type_arg for type_arg in get_args(annotation) if type_arg is not NoneType
        )
    return annotation
