"""Property valuation model trained on historical sales.

Log price per square metre is regressed on property features, municipality population and sale date, plus one
effect per department and one per municipality. Location effects are shrunk toward 0, so a municipality with
few or no sales falls back to its department's estimate, and a department to the national estimate.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpent.frames import aliased_exprs, with_columns
from arpent.functions.numbers import weighted_sum
from arpent.model import APARTMENT, HOUSE
from arpent.operators.joins import lookup_join
from arpent.operators.market import (
    HAS_MARKET_PRICE,
    Market,
    commune_departments,
    commune_populations,
)
from arpent.sources.scratch import materialise
from arpent.sources.store import Store

TRAINING_END = date(2020, 6, 1)

FEATURES = {
    "log_area": "ln(surface_reelle_bati)",
    "is_house": f"double(code_type_local <=> {HOUSE})",
    "is_apartment": f"double(code_type_local <=> {APARTMENT})",
    "has_population": "if(population_totale > 0, 1D, 0D)",
    "log_population": "if(population_totale > 0, ln(population_totale), 0D)",
    "years": "least(greatest(coalesce(datediff(date_mutation, DATE '2020-01-01') / 365.25D, 0D), -30D), 30D)",
}
_LOG_UNIT_PRICE = "ln(double(valeur_fonciere) / double(surface_reelle_bati))"

# Unit prices are clipped to within a factor of e^2.5 (about 12) of the national median.
_MAX_LOG_DEVIATION = 2.5
# Residuals are clipped to this magnitude when estimating location effects.
_MAX_RESIDUAL = 1.25
# Shrinkage priors: the number of sales (or municipalities) at which local data and the parent level have equal weight.
_COMMUNE_PRIOR = 2.0
_DEPARTMENT_PRIOR = 0.5
_REG_PARAM = 1e-3


@dataclass(frozen=True)
class PriceModel:
    """A fitted price model. `baseline` is the median log price per square metre of the training data."""

    baseline: float
    intercept: float
    weights: dict[str, float]
    department_effects: DataFrame
    commune_effects: DataFrame

    def estimate(self, sales: DataFrame) -> DataFrame:
        """Add `estimated_price` and `baseline_price` to `build_sale_features` rows. Actual prices are not used."""
        with_effects = lookup_join(
            sales, self.department_effects, ["code_departement"], "left"
        )
        with_effects = lookup_join(
            with_effects, self.commune_effects, ["id_commune"], "left"
        )
        log_unit_price = _predict_log_unit_price(
            self.baseline, self.intercept, self.weights
        )
        effects = "coalesce(department_effect, 0D) + coalesce(commune_effect, 0D)"
        return with_columns(
            with_effects,
            estimated_price=f"surface_reelle_bati * exp({log_unit_price} + {effects})",
            baseline_price=f"surface_reelle_bati * exp({self.baseline!r}D)",
        ).drop("department_effect", "commune_effect")

    def save(self, store: Store) -> None:
        """Write the model to a store. The caller is responsible for committing."""
        store.write_all(
            {
                "department_effects": self.department_effects,
                "commune_effects": self.commune_effects,
            }
        )
        store.notes["model"] = {
            "baseline": self.baseline,
            "intercept": self.intercept,
            "weights": self.weights,
        }

    @classmethod
    def load(cls, store: Store) -> "PriceModel":
        effects = {
            name: store.read(name) for name in ("department_effects", "commune_effects")
        }
        return cls(**store.notes["model"], **effects)


def build_sale_features(market: Market) -> DataFrame:
    """Build the model's input columns for sales of properties with an area. The lookups do not add or drop rows."""
    sale_cols = ("id_vente", "id_bien", "date_mutation", "valeur_fonciere")
    sales = (
        market.with_area()
        .sales()
        .select(*sale_cols, "id_commune", "surface_reelle_bati", "code_type_local")
    )
    for lookup in (
        commune_departments(market.model),
        commune_populations(market.model),
    ):
        sales = lookup_join(sales, lookup, ["id_commune"], "left")
    return with_columns(
        sales, code_departement="coalesce(code_departement, left(id_commune, 2))"
    )


def fit(sales: DataFrame) -> PriceModel:
    """Fit the model on all `build_sale_features` rows that have a market price, without shuffling them."""
    training = with_columns(sales.filter(HAS_MARKET_PRICE), label=_LOG_UNIT_PRICE)
    stats = training.agg(
        *aliased_exprs(sales="count(*)", median="percentile_approx(label, 0.5)")
    ).first()
    baseline = stats.median or 0.0
    clipped = with_columns(training, label=_clip("label", baseline, _MAX_LOG_DEVIATION))

    intercept, weights = baseline, {}
    if stats.sales > len(FEATURES):
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        regression = LinearRegression(solver="normal", regParam=_REG_PARAM)
        lr_model = regression.fit(
            assembler.transform(with_columns(clipped, **FEATURES))
        )
        intercept = lr_model.intercept
        weights = dict(zip(FEATURES, lr_model.coefficients.toArray().tolist()))

    residual = _clip(
        f"label - {_predict_log_unit_price(baseline, intercept, weights)}",
        0.0,
        _MAX_RESIDUAL,
    )
    commune_residuals = clipped.groupBy("code_departement", "id_commune").agg(
        *aliased_exprs(
            residual=f"avg({residual})",
            trust=f"count(*) / (count(*) + {_COMMUNE_PRIOR}D)",
        )
    )
    window = Window.partitionBy("code_departement")
    pooled_residual = F.sum(F.expr("trust * residual")).over(window) / (
        F.sum("trust").over(window) + _DEPARTMENT_PRIOR
    )
    effects = materialise(
        commune_residuals.withColumn("department_effect", pooled_residual)
    )
    return PriceModel(
        baseline,
        intercept,
        weights,
        effects.select("code_departement", "department_effect").distinct(),
        effects.selectExpr(
            "id_commune", "trust * (residual - department_effect) AS commune_effect"
        ),
    )


def errors(predictions: DataFrame) -> DataFrame:
    """Return a single row with the median relative error of the model and the baseline on market-price sales."""
    median_errors = {
        f"{name}_error": f"percentile_approx(abs({price_col} / valeur_fonciere - 1), 0.5)"
        for name, price_col in (
            ("model", "estimated_price"),
            ("baseline", "baseline_price"),
        )
    }
    return predictions.filter(HAS_MARKET_PRICE).agg(
        *aliased_exprs(priced_sales="count(*)", **median_errors)
    )


def _predict_log_unit_price(
    baseline: float, intercept: float, weights: dict[str, float]
) -> str:
    """Build a SQL expression for the predicted log unit price, clipped to guard against extreme feature values."""
    return _clip(
        weighted_sum(intercept, weights, FEATURES), baseline, _MAX_LOG_DEVIATION
    )


def _clip(expr: str, centre: float, max_deviation: float) -> str:
    return f"least(greatest({expr}, {centre - max_deviation!r}D), {centre + max_deviation!r}D)"
