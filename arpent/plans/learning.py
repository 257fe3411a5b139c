"""Jobs that fit models to sales data: price indexes, regression, valuation, classification and segmentation."""

import logging
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from arpent.operators import classification, indexes, segments, valuation
from arpent.operators.classification import PropertyTypeModel
from arpent.operators.indexes import BASE_DAY
from arpent.operators.valuation import TRAINING_END, PriceModel
from arpent.plans.questions import load_market
from arpent.registry import job
from arpent.sources.scratch import materialise
from arpent.sources.store import Store
from arpent.sources.tables import Warehouse

log = logging.getLogger(__name__)


@job
def mix_adjusted_price_index(
    spark: SparkSession, data_dir: str, base: date = BASE_DAY
) -> DataFrame:
    """Compute a monthly price index adjusted for changes in the mix of municipalities with sales."""
    return indexes.mix_adjusted_index(load_market(spark, data_dir), base)


@job
def repeat_sales_index(
    spark: SparkSession, data_dir: str, base: date = BASE_DAY
) -> DataFrame:
    """Fit a quarterly price index from properties that were sold more than once."""
    return indexes.repeat_sales_index(Warehouse(spark, data_dir)["vente"], base)


@job
def fit_price_drivers(
    spark: SparkSession, data_dir: str, min_sales: int = 30
) -> DataFrame:
    """Fit a regression of sale price on area, property type and town size for each region."""
    return indexes.fit_price_regression(load_market(spark, data_dir), min_sales)


@job
def estimate_sale_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: date = TRAINING_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a price model on sales before `training_end`, then score later sales and those with no price.

    Saves the model and records model and baseline `errors` in the commit metadata. If `model_dir` (the output
    directory of an earlier run) is given, loads that model instead of training.
    """
    features_df = materialise(
        valuation.build_sale_features(load_market(spark, data_dir))
    )
    in_training_period = f"date_mutation < DATE '{training_end}'"
    model = (
        PriceModel.load(Store(spark, model_dir))
        if model_dir
        else valuation.fit(features_df.filter(in_training_period))
    )
    predictions_df = model.estimate(
        features_df.filter(f"NOT {in_training_period} OR valeur_fonciere IS NULL")
    )

    store = Store.for_job(spark, output_dir, "estimate_sale_prices")
    model.save(store)
    store.commit(errors=valuation.errors(predictions_df).first().asDict())
    log.info("Median relative errors: %s", store.notes["errors"])
    return predictions_df.select(
        "id_vente", "id_bien", "date_mutation", "valeur_fonciere", "estimated_price"
    )


@job
def predict_property_type(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a house/apartment classifier and predict the type of unlabelled properties.

    Saves the model and records its holdout `quality` in the commit metadata. If `model_dir` (the output
    directory of an earlier run) is given, loads that model instead of training.
    """
    features_df = classification.with_holdout_flag(
        classification.build_property_features(Warehouse(spark, data_dir))
    )
    if model_dir:
        model = PropertyTypeModel(**Store(spark, model_dir).notes["model"])
    else:
        model = classification.fit(features_df.filter("NOT held_out"))
    predictions_df = model.predict(features_df)

    store = Store.for_job(spark, output_dir, "predict_property_type")
    store.commit(
        model=asdict(model),
        quality=classification.evaluate_accuracy(predictions_df).first().asDict(),
    )
    log.info("Quality on the held-out rows: %s", store.notes["quality"])
    return predictions_df.select(
        "id_bien",
        "code_type_local",
        "held_out",
        "apartment_probability",
        "predicted_type",
    )


@job
def segment_communes(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster municipalities into market segments by price level, size and share of apartments."""
    return segments.segment(
        segments.build_commune_features(load_market(spark, data_dir)), count
    )
