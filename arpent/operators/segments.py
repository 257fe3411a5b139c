"""Market segmentation: cluster municipalities by price level, population and share of apartments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, log

from arpent.frames import aliased_exprs
from arpent.model import APARTMENT
from arpent.operators.market import Market, commune_populations
from arpent.sources.scratch import materialise

FEATURES = ("log_price_m2", "log_population", "apartment_share")

# Stop restarting k-means once no cluster is empty and at most this share of the variance is unexplained.
_MAX_UNEXPLAINED_VARIANCE = 0.5
_MAX_STARTS = 5


def build_commune_features(market: Market, min_sales: int = 3) -> DataFrame:
    """Build clustering features for each inhabited municipality with at least `min_sales` market-price sales."""
    agg_exprs = aliased_exprs(
        sales="sum(sales)",
        log_price_m2="ln(double(sum(price)) / double(sum(area)))",
        apartment_share=f"sum(if(code_type_local = {APARTMENT}, sales, 0)) / sum(sales)",
    )
    return (
        market.at_market_price()
        .totals("id_commune", "code_type_local")
        .groupBy("id_commune")
        .agg(*agg_exprs)
        .filter(f"sales >= {min_sales:d}")
        .join(
            commune_populations(market.model).filter("population_totale > 0"),
            "id_commune",
        )
        .withColumn("log_population", log("population_totale"))
        .select("id_commune", *FEATURES)
    )


def segment(features: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a zero-based `segment` using k-means on the standardised features. Segment 0 has the lowest prices."""
    # Centroid initialisation depends on row order, so sort to make the result reproducible.
    features = materialise(features.orderBy("id_commune"))
    stat_exprs = {
        name: f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
        for name in FEATURES
    }
    stats = features.agg(
        *aliased_exprs(
            rows="count(*)",
            points=f"count(DISTINCT {', '.join(FEATURES)})",
            **stat_exprs,
        )
    ).first()
    num_clusters = min(num_segments, stats.points)
    if num_clusters < 2:
        return features.withColumn("segment", lit(0))

    z_scores = [
        (col(name) - mean) / stddev
        for name in FEATURES
        for mean, stddev in [stats[name]]
        if stddev > 0
    ]
    vectors = features.withColumn("features", array_to_vector(array(*z_scores)))
    attempts = []
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=2 + seed, maxIter=100, tol=5e-3
        ).fit(vectors)
        empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        unexplained_variance = model.summary.trainingCost / (stats.rows * len(z_scores))
        attempts.append((empty_clusters, unexplained_variance, seed, model))
        if not empty_clusters and unexplained_variance <= _MAX_UNEXPLAINED_VARIANCE:
            break

    best_model = min(attempts)[-1]
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(vectors).select(
        *features.columns, segment_ids[col("prediction")].alias("segment")
    )
