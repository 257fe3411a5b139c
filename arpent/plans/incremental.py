"""Incremental preparation: append newly received sales in monthly batches, keeping existing ids stable."""

import math
from collections.abc import Mapping
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from arpent.errors import InvalidOptionError
from arpent.frames import broadcast_if_small
from arpent.model import BIEN, VENTE
from arpent.operators import normalise
from arpent.plans.preparation import known_communes
from arpent.registry import job
from arpent.sheets import SALES
from arpent.sources.store import Store
from arpent.sources.tables import read_sheet

_BATCH_MONTH = "trunc(date(received_at), 'month')"


@job
def prepare_sales_incrementally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: date | None = None,
    runs: int = 2,
) -> DataFrame:
    """Append unprocessed sales to `output_dir` by month received, oldest first, continuing the id sequence.

    New rows in a previously loaded month get the next available ids. To keep ids strictly ordered by month and
    source row, pass `before` to exclude the incomplete month. The backlog is split into at most `runs` commits,
    each recording its monthly row counts and last assigned id, so an interruption loses at most one commit's work.
    Writes `bien`, `vente`, `sale_origins` and `rejected_sales`, and returns every stored sale with its month and
    source row.
    """
    if runs < 1:
        raise InvalidOptionError(f"The number of runs must be at least 1, not {runs}.")
    sales_df = read_sheet(spark, data_dir, SALES, "received_at")
    commune_df = known_communes(spark, data_dir)
    store = Store.for_job(spark, output_dir, "prepare_sales_incrementally")

    monthly_counts = sorted(sales_df.groupBy(expr(_BATCH_MONTH)).count().collect())
    backlog = [
        (month, row_count)
        for month, row_count in monthly_counts
        if (before is None or month < before.replace(day=1))
        and row_count != store.notes.get("batch_rows", {}).get(month.isoformat())
    ]
    for chunk in batched(backlog, math.ceil(len(backlog) / runs) or 1):
        _add_batches(store, sales_df, commune_df, dict(chunk))
    if not store.version:
        _add_batches(store, sales_df, commune_df, {})
    return store.read("sale_origins")


def _add_batches(
    store: Store,
    sales_df: DataFrame,
    commune_df: DataFrame,
    monthly_counts: Mapping[date, int],
) -> None:
    months = list(monthly_counts)
    committed_months = store.notes.get("batches", [])
    new_sales_df = sales_df.filter(expr(_BATCH_MONTH).isin(months))
    if months:
        # The range predicate is redundant, but unlike the month filter it can be pushed down to the file scan.
        start = f"DATE '{months[0]}'"
        end = f"add_months(DATE '{months[-1]}', 1)"
        new_sales_df = new_sales_df.filter(
            f"received_at >= {start} AND received_at < {end}"
        )
    if changed_months := [
        month for month in months if month.isoformat() in committed_months
    ]:
        stored_sales_df = store.read("sale_origins").filter(
            col("batch_month").isin(changed_months)
        )
        stored_rejects_df = store.read("rejected_sales").filter(
            expr(_BATCH_MONTH).isin(changed_months)
        )
        processed_df = stored_sales_df.select("src_row").union(
            stored_rejects_df.select("src_row")
        )
        new_sales_df = new_sales_df.join(
            broadcast_if_small(processed_df), "src_row", "left_anti"
        )

    last_id = store.notes.get("last_id", 0)
    sort_keys = [f"unix_date({_BATCH_MONTH})", "src_row"]
    valid_df, rejected_df = normalise.split_sales(
        new_sales_df, commune_df, sort_keys, last_id
    )
    new_rows_by_table = {
        "bien": valid_df.select(*BIEN.columns),
        "vente": valid_df.select(*VENTE.columns),
        "sale_origins": valid_df.selectExpr(
            "id_vente",
            f"{_BATCH_MONTH} AS batch_month",
            "src_row",
            "id_commune",
            "date_mutation",
            "valeur_fonciere",
        ),
        "rejected_sales": rejected_df,
    }
    store.write_all(new_rows_by_table, append=True)
    batch_row_counts = {
        month.isoformat(): row_count for month, row_count in monthly_counts.items()
    }
    store.commit(
        batches=sorted({*committed_months, *batch_row_counts}),
        batch_rows=store.notes.get("batch_rows", {}) | batch_row_counts,
        last_id=last_id + valid_df.count(),
    )
