"""Streaming jobs over the typed sales table. Properties and municipalities are read as of the start of each run."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from arpent.frames import broadcast_if_small, in_order, aliased_exprs, with_columns
from arpent.model import VENTE
from arpent.operators import joins
from arpent.operators.market import SALE_QUARTER
from arpent.registry import job
from arpent.sources.scratch import materialise, working_tables
from arpent.sources.store import Store
from arpent.sources.tables import Warehouse
from arpent.streaming import runner

_QUARTER_KEYS = ["id_commune", "quarter_start"]
_DAY_KEYS = [*_QUARTER_KEYS, "date_mutation"]


@job
def stream_active_communes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    min_sales: int = 50,
) -> DataFrame:
    """Upsert each municipality and quarter that reaches `min_sales`, and the date it did, into `active_communes`.

    A late-arriving sale can change that date, so daily counts are also stored and each batch recomputes the
    affected quarters. The join runs per micro-batch, where hot keys can be pre-aggregated or salted. The property
    lookup is materialised once per run, sorted by ID, so that each batch scans only the ID range it references.
    """
    warehouse = Warehouse(spark, data_dir)
    properties_df = warehouse["bien"].join(
        broadcast_if_small(warehouse["commune"]), "id_commune", "left_semi"
    )
    get_property_lookup = cache(
        lambda: materialise(
            in_order(properties_df.select("id_bien", "id_commune"), "id_bien")
        )
    )
    store = Store.for_job(spark, output_dir, "stream_active_communes")

    @working_tables()
    def upsert_batch(batch_df: DataFrame, lookup_df: DataFrame) -> None:
        counts_df = materialise(
            batch_df.groupBy("id_bien", "date_mutation").agg(
                *aliased_exprs(sales="count(*)")
            )
        )
        pruned_df = lookup_df.filter(
            col("id_bien").between(
                *counts_df.agg(F.min("id_bien"), F.max("id_bien")).first()
            )
        )
        joined_df = with_columns(
            joins.lookup_join(pruned_df, counts_df, ["id_bien"]),
            quarter_start=SALE_QUARTER,
        )
        daily_df = joined_df.groupBy(*_DAY_KEYS).agg(*aliased_exprs(sales="sum(sales)"))
        if "daily_sales" in store:
            daily_df = materialise(daily_df)
            existing_df = store.read("daily_sales").join(
                broadcast_if_small(daily_df), _QUARTER_KEYS, "left_semi"
            )
            daily_df = (
                daily_df.unionByName(existing_df)
                .groupBy(*_DAY_KEYS)
                .agg(F.sum("sales").alias("sales"))
            )
        daily_df = store.upsert("daily_sales", daily_df, _DAY_KEYS)
        store.upsert(
            "active_communes", _find_active_quarters(daily_df, min_sales), _QUARTER_KEYS
        )

    sales_df = _read_sales_stream(spark, data_dir, files_per_batch).select(
        "id_bien", "date_mutation"
    )
    runner.apply_batches(
        sales_df, store, lambda df: upsert_batch(df, get_property_lookup())
    )
    return store.read("active_communes")


@job
def stream_latest_sale(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each property's latest sale, sale count and first sale date into `latest_sales`."""
    agg_exprs = aliased_exprs(
        latest="max(struct(date_mutation, id_vente, valeur_fonciere))",
        nombre_ventes="count(*)",
        first_date="min(date_mutation)",
    )
    latest_df = (
        _read_sales_stream(spark, data_dir, files_per_batch)
        .groupBy("id_bien")
        .agg(*agg_exprs)
    )
    latest_df = latest_df.select(
        "id_bien",
        "latest.id_vente",
        "latest.date_mutation",
        "latest.valeur_fonciere",
        "nombre_ventes",
        "first_date",
    )
    store = Store.for_job(spark, output_dir, "stream_latest_sale")
    with runner.large_state(spark):
        return runner.upsert_changes(latest_df, store, "latest_sales", ["id_bien"])


def _read_sales_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    sales_df = runner.read_file_stream(
        spark, data_dir, VENTE.name, VENTE.ddl, files_per_batch
    )
    return sales_df.filter("id_bien IS NOT NULL AND date_mutation IS NOT NULL")


def _find_active_quarters(daily_df: DataFrame, min_sales: int) -> DataFrame:
    running_total = F.sum("sales").over(
        Window.partitionBy(*_QUARTER_KEYS).orderBy("date_mutation")
    )
    active_df = daily_df.withColumn("so_far", running_total).filter(
        f"so_far >= {min_sales:d}"
    )
    return active_df.groupBy(*_QUARTER_KEYS).agg(
        *aliased_exprs(nombre_ventes="max(so_far)", reached_on="min(date_mutation)")
    )
