import json

import pytest

from arpent import cli
from tests.support import VALID_WAREHOUSE, rows, write_warehouse

pytestmark = pytest.mark.usefixtures("spark")


def test_passes_options_to_job_then_prints_and_saves_result(spark, data, out, capsys):
    options = ["--kind", "Maison", "--period", "2020-06-01..2020-06-30", "--save", out]
    assert cli.main(["sales_by_region", write_warehouse(data), *options]) == 0
    assert "Côte" in capsys.readouterr().out
    assert rows(spark.read.parquet(out)) == [("Côte", 1)]


def test_failed_check_returns_nonzero_exit_code(data):
    row_counts = json.dumps(
        {name: len(records) for name, records in VALID_WAREHOUSE.items()}
    )
    assert (
        cli.main(
            ["check_row_counts", write_warehouse(data), "--expected-rows", row_counts]
        )
        == 0
    )
    assert cli.main(["check_row_counts", data]) == 1


def test_missing_input_is_reported_without_traceback(data, capsys):
    assert cli.main(["prepare_model", data]) == 1
    assert "Input not found" in capsys.readouterr().err
