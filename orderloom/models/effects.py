"""Regression on high-cardinality categorical features, such as the customer id.

The model is an intercept plus one effect per level of each factor. Factors are fitted
sequentially, each with one ridge-penalised Newton step on the residuals of the earlier ones.
Effects are stored as DataFrames rather than a coefficient vector, so they scale beyond one machine.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import lookup
from orderloom.workspace import materialize

# Round to this precision so the model does not depend on floating-point summation order.
_DECIMALS = 6


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model. If `logistic`, effects are log-odds and predictions are probabilities."""

    intercept: float
    effects: Mapping[str, DataFrame]
    logistic: bool

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label_col: str,
        prior_counts: Mapping[str, float],
        logistic: bool = False,
    ) -> Self:
        """Fit the factors in `prior_counts`, in order, treating null as a separate level.

        Each prior count sets the regularisation strength: a level with that many rows keeps half
        of its observed effect, so rare levels shrink towards the mean.
        """
        train_df = train_df.select(F.col(label_col).cast("double"), *prior_counts)
        row_count, label_sum = train_df.agg(
            F.count("*"), F.coalesce(F.sum(label_col), F.lit(0.0))
        ).first()
        if logistic:
            base_rate = (label_sum + 0.5) / (row_count + 1)
            intercept = math.log(base_rate / (1 - base_rate))
            row_weight = base_rate * (1 - base_rate)
        else:
            intercept = label_sum / max(row_count, 1)
            row_weight = 1.0
        model = cls(round(intercept, _DECIMALS), {}, logistic)

        fitted = F.col("_fitted")
        hessian = fitted * (1 - fitted) if logistic else F.lit(1.0)
        for factor, prior_count in prior_counts.items():
            step = F.round(
                F.sum(F.col(label_col) - fitted)
                / (F.sum(hessian) + prior_count * row_weight),
                _DECIMALS,
            )
            level_effects = (
                model.predict(train_df, "_fitted")
                .groupBy(factor)
                .agg(step.alias(f"_{factor}_effect"))
            )
            model = replace(
                model, effects={**model.effects, factor: materialize(level_effects)}
            )
        return model

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`. Unseen levels have an effect of zero."""
        joined, score = df, F.lit(self.intercept)
        for factor, level_effects in self.effects.items():
            joined = lookup(joined, level_effects, [factor], match_nulls=True)
            score += F.coalesce(f"_{factor}_effect", F.lit(0.0))
        return joined.select(
            *df.columns,
            (1 / (1 + F.exp(-score)) if self.logistic else score).alias(output_col),
        )
