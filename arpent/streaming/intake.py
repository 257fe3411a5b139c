"""Streaming jobs over the raw sales sheet. Geographic reference data is read once, at the start of each run."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from arpent.frames import broadcast_if_small, aliased_exprs, union_all, with_columns
from arpent.functions.ratios import safe_divide
from arpent.operators import cleaning, normalise, sheet_quality
from arpent.operators.market import HAS_AREA, HAS_PRICE, SALE_MONTH
from arpent.plans.preparation import known_communes
from arpent.registry import job
from arpent.sheets import BUYER_CELL, SALES
from arpent.sources.store import Store
from arpent.streaming import runner

SALES_SCHEMA = (
    "src_row bigint, src_file string, received_at timestamp_ntz, "
    + ", ".join(
        f"{column} string" for column in (*SALES.cells, "nom_commune", BUYER_CELL)
    )
)

_SALE_KEY_COLUMNS = (
    "id_commune",
    "date_mutation",
    "valeur_fonciere",
    "surface_reelle_bati",
)


@job
def stream_clean_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean new sales, appending those in known municipalities to `kept_sales` and the rest to `rejected_sales`."""
    non_blank_df = cleaning.drop_blank_rows(
        _read_raw_sales_stream(spark, data_dir, files_per_batch)
    )
    cleaned_df = normalise.clean_sales(
        normalise.route_sales(non_blank_df, known_communes(spark, data_dir))
    )
    cleaned_df = cleaned_df.select(
        "src_row",
        "kept",
        *_SALE_KEY_COLUMNS,
        "code_type_local",
        "nombre_pieces_principales",
        "voie",
    )

    store = Store.for_job(spark, output_dir, "stream_clean_sales")
    outputs = dict.fromkeys(("kept_sales", "rejected_sales"), cleaned_df.columns)
    route = expr("if(kept, 'kept_sales', 'rejected_sales')")
    runner.append_batches(
        cleaned_df,
        store,
        outputs,
        lambda df: store.write_routed(df, route, outputs, append=True),
    )
    return union_all(map(store.read, outputs))


@job
def stream_monthly_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the sale count and price per square metre by department and month into `monthly_prices`."""
    communes_df = known_communes(spark, data_dir)
    raw_df = _read_raw_sales_stream(spark, data_dir, files_per_batch)
    keyed_df = cleaning.compose_commune_key(raw_df, "code_departement", "code_commune")
    sales_df = normalise.clean_sales(keyed_df.select(*_SALE_KEY_COLUMNS)).join(
        broadcast_if_small(communes_df), "id_commune"
    )

    has_price_and_area = f"{HAS_PRICE} AND {HAS_AREA}"
    total_price, total_area = (
        f"sum(if({has_price_and_area}, {name}, NULL))"
        for name in ("valeur_fonciere", "surface_reelle_bati")
    )
    group_keys = ["code_departement", "sale_month"]
    agg_exprs = aliased_exprs(
        nombre_ventes="count(*)",
        ventes_avec_prix=f"count_if({has_price_and_area})",
        prix_moyen_m2=safe_divide(total_price, total_area),
    )
    monthly_df = (
        with_columns(sales_df, sale_month=SALE_MONTH)
        .filter("sale_month IS NOT NULL")
        .groupBy(*group_keys)
        .agg(*agg_exprs)
    )
    store = Store.for_job(spark, output_dir, "stream_monthly_prices")
    return runner.upsert_changes(monthly_df, store, "monthly_prices", group_keys)


@job
def stream_distinct_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append new sales to `distinct_sales`, dropping duplicates regardless of how late they arrive.

    The state store holds one fingerprint per distinct row and no cell values.
    """
    fingerprinted_df = sheet_quality.with_fingerprint(
        _read_raw_sales_stream(spark, data_dir, files_per_batch)
    )
    keyed_df = cleaning.compose_commune_key(
        fingerprinted_df, "code_departement", "code_commune"
    )
    cleaned_df = normalise.clean_sales(
        keyed_df.select("src_row", *_SALE_KEY_COLUMNS, "voie", "fingerprint")
    )
    # A null fingerprint means that all required cells are missing, so the row is not a sale.
    non_blank_df = deduplicate_within_batches(cleaned_df, "fingerprint").filter(
        "fingerprint IS NOT NULL"
    )
    distinct_df = non_blank_df.dropDuplicates(["fingerprint"]).drop("fingerprint")

    store = Store.for_job(spark, output_dir, "stream_distinct_sales")
    table = "distinct_sales"
    with runner.large_state(spark):
        runner.append_batches(
            distinct_df, store, [table], lambda df: store.write(table, df, append=True)
        )
    return store.read(table)


@job
def stream_intake_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    late_after_days: int = 60,
) -> DataFrame:
    """Upsert daily counts of blank, rejected, undated, unpriced and late sales rows into `daily_intake`."""
    raw_df = _read_raw_sales_stream(spark, data_dir, files_per_batch)
    flagged_df = with_columns(
        raw_df, blank=cleaning.is_blank_row(raw_df), received_day="date(received_at)"
    )
    agg_exprs = aliased_exprs(
        received_rows="count(*)",
        blank_rows="count_if(blank)",
        rejected_rows="count_if(NOT blank AND NOT kept)",
        kept_rows="count_if(kept)",
        undated_rows="count_if(kept AND date_mutation IS NULL)",
        unpriced_rows="count_if(kept AND valeur_fonciere IS NULL)",
        late_rows=f"count_if(kept AND datediff(received_day, date_mutation) > {late_after_days:d})",
    )
    routed_df = normalise.route_sales(flagged_df, known_communes(spark, data_dir))
    daily_df = normalise.clean_sales(routed_df).groupBy("received_day").agg(*agg_exprs)
    store = Store.for_job(spark, output_dir, "stream_intake_quality")
    return runner.upsert_changes(daily_df, store, "daily_intake", ["received_day"])


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key within each Arrow batch.

    Streaming `dropDuplicates` does no partial aggregation before its shuffle, so without this step every
    duplicate of a hot key would be shuffled to a single task.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), value_set=batch[key]))

    return df.mapInArrow(keep_first_per_key, df.schema)


def _read_raw_sales_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return runner.read_file_stream(
        spark, data_dir, SALES.name, SALES_SCHEMA, files_per_batch
    )
