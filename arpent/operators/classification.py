"""House vs. apartment classification by logistic regression on area, room count, address and population."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arpent.frames import aliased_exprs, with_columns
from arpent.functions.numbers import weighted_sum
from arpent.model import APARTMENT, HOUSE, Model
from arpent.operators.joins import lookup_join
from arpent.operators.market import commune_populations

_HAS_AREA = "surface_reelle_bati > 0"
_HAS_ROOMS = "nombre_pieces_principales BETWEEN 1 AND 30"
_HAS_POPULATION = "population_totale > 0"

# Log features are centred on a typical value, so missing values can reasonably be imputed as 0.
FEATURES = {
    "has_legal_area": "if(surface_carrez > 0, 1D, 0D)",
    "has_area": f"if({_HAS_AREA}, 1D, 0D)",
    "log_area": f"if({_HAS_AREA}, ln(surface_reelle_bati / 75D), 0D)",
    "log_area_squared": f"if({_HAS_AREA}, pow(ln(surface_reelle_bati / 75D), 2), 0D)",
    "log_rooms": f"if({_HAS_ROOMS}, ln(nombre_pieces_principales / 3D), 0D)",
    "has_population": f"if({_HAS_POPULATION}, 1D, 0D)",
    "log_population": f"if({_HAS_POPULATION}, ln(population_totale / 20000D), 0D)",
    "log_population_squared": f"if({_HAS_POPULATION}, pow(ln(population_totale / 20000D), 2), 0D)",
    "log_street_number": "if(numero_voie > 0, ln(numero_voie / 20D), 0D)",
    "on_thoroughfare": "if(type_voie IN ('AV', 'BD', 'QUAI', 'PL'), 1D, 0D)",
}

HOLDOUT_FRACTION = 0.2
_FRACTION_TOLERANCE = 0.04
_HASH_BUCKETS = 1000
_REG_PARAM = 1e-3


@dataclass(frozen=True)
class PropertyTypeModel:
    """Coefficients for the log odds of being an apartment, kept as plain floats for JSON serialisation."""

    intercept: float
    weights: dict[str, float]

    def predict(self, properties: DataFrame) -> DataFrame:
        """Add `apartment_probability` and `predicted_type` to the output of `build_property_features`."""
        log_odds = weighted_sum(self.intercept, self.weights, FEATURES)
        scored = with_columns(
            properties, apartment_probability=f"1 / (1 + exp(-{log_odds}))"
        )
        return with_columns(
            scored,
            predicted_type=f"if(apartment_probability >= 0.5, {APARTMENT}L, {HOUSE}L)",
        )


def build_property_features(model: Model) -> DataFrame:
    """Return houses, apartments and unlabelled properties, joined with their municipality's population."""
    properties = model["bien"].filter(
        f"code_type_local IS NULL OR code_type_local IN ({HOUSE}, {APARTMENT})"
    )
    return lookup_join(properties, commune_populations(model), ["id_commune"], "left")


def with_holdout_flag(properties: DataFrame) -> DataFrame:
    """Flag about 20% of the labelled rows as `held_out`, hashing only the id.

    Ids are hashed into 1,000 buckets and the first 20% are selected. If a small dataset or a skewed id puts the
    holdout fraction out of tolerance, buckets are selected greedily instead, skipping any that would overshoot.
    """
    bucket_expr = f"pmod(xxhash64(id_bien), {_HASH_BUCKETS})"
    sizes = dict(
        properties.filter("code_type_local IS NOT NULL")
        .groupBy(expr(bucket_expr))
        .count()
        .collect()
    )
    total = sum(sizes.values())

    holdout_buckets = list(range(int(_HASH_BUCKETS * HOLDOUT_FRACTION)))
    if (
        abs(
            sum(sizes.get(bucket, 0) for bucket in holdout_buckets)
            - HOLDOUT_FRACTION * total
        )
        > _FRACTION_TOLERANCE * total
    ):
        holdout_buckets, holdout_size = [], 0
        for bucket, size in sorted(sizes.items()):
            if (
                holdout_size < HOLDOUT_FRACTION * total
                and holdout_size + size
                <= (HOLDOUT_FRACTION + _FRACTION_TOLERANCE) * total
            ):
                holdout_buckets.append(bucket)
                holdout_size += size
    is_holdout = (
        f"{bucket_expr} IN ({', '.join(map(str, holdout_buckets))})"
        if holdout_buckets
        else "false"
    )
    return with_columns(
        properties, held_out=f"code_type_local IS NOT NULL AND {is_holdout}"
    )


def fit(properties: DataFrame) -> PropertyTypeModel:
    """Fit on the labelled `build_property_features` rows. Return an intercept-only model if a class is missing."""
    training = properties.filter("code_type_local IS NOT NULL")
    training = training.select(
        *aliased_exprs(label=f"double(code_type_local = {APARTMENT})", **FEATURES)
    )
    houses, apartments = training.agg(
        *aliased_exprs(houses="count_if(label = 0)", apartments="count_if(label = 1)")
    ).first()
    if not houses or not apartments:
        return PropertyTypeModel(math.log((apartments + 1) / (houses + 1)), {})
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        training
    )
    lr_model = LogisticRegression(regParam=_REG_PARAM, maxIter=30, tol=1e-4).fit(
        vectors
    )
    return PropertyTypeModel(
        lr_model.intercept,
        dict(zip(FEATURES, lr_model.coefficients.toArray().tolist())),
    )


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout set's size, misclassification count and accuracy."""
    return predictions.filter("held_out").selectExpr(
        "count(*) AS held_out_rows",
        "count_if(predicted_type <> code_type_local) AS wrong",
        "avg(double(predicted_type = code_type_local)) AS accuracy",
    )
