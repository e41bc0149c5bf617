"""A model with a global mean and one effect per level of each factor, such as the practice.

The primary factor is fitted first, and each remaining factor is fitted to its residuals. Effects
are shrunk towards zero by an amount estimated from the data (empirical Bayes), so a practice with
only a few transfers stays near the mean and a factor with no signal has no effect.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handover.operators.shares import global_aggregate
from handover.storage.scratch import materialize

Factor = Sequence[str]

# Round fitted values so that floating-point summation order across tasks can't change a score.
_DECIMALS = 7


@dataclass(frozen=True)
class EffectsModel:
    """Additive effects model, or multiplicative for a `rate` in [0, 1]. Predicts 0 until fitted.

    `correlation` is the assumed correlation between outcomes within a cell. It caps a cell's
    effective sample size at `1 / correlation`, so heavily repeated rows can't dominate the fit.
    """

    rate: bool = False
    correlation: float = 0.0
    mean: float = 0.0
    effects: tuple[tuple[Factor, DataFrame], ...] = ()

    def fit(
        self, train_df: DataFrame, target: str, factors: Sequence[Factor]
    ) -> "EffectsModel":
        """Return this model extended with effects fitted in one scan of the training data."""
        cells = materialize(self._cells(train_df, target, factors))
        first_set_cells = cells.filter(F.col("factor_no") == min(len(factors) - 1, 1))
        total_weight, target_sum, sum_squares = (
            first_set_cells.groupBy().sum("rows", "total", "squares").first()
        )
        if not total_weight:
            return self
        mean = target_sum / total_weight
        variance = sum_squares / total_weight - mean**2
        model = self if self.effects else replace(self, mean=round(mean, _DECIMALS))
        if variance <= 0:
            return model
        dispersion = variance / mean if self.rate else variance
        baseline = F.col("prediction") if self.effects else F.lit(model.mean)
        first_set_cells, cells = (
            df.withColumn("prediction", baseline) for df in (first_set_cells, cells)
        )
        primary_effect = factors[0], materialize(
            self._fit_factor(first_set_cells, factors[0], dispersion)
        )
        adjusted_cells = self._apply(cells, [primary_effect], "prediction")
        secondary_effects = [
            (
                factor,
                materialize(
                    self._fit_factor(
                        adjusted_cells.filter(f"factor_no = {n}"), factor, dispersion
                    )
                ),
            )
            for n, factor in enumerate(factors[1:], 1)
        ]
        return replace(
            model, effects=(*model.effects, primary_effect, *secondary_effects)
        )

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column. Null or unseen factor levels have no effect."""
        return self._apply(
            df.withColumn(output_col, F.lit(self.mean)), self.effects, output_col
        )

    def _apply(
        self,
        df: DataFrame,
        effects: Sequence[tuple[Factor, DataFrame]],
        output_col: str,
    ) -> DataFrame:
        prediction = F.col(output_col)
        effect = F.zeroifnull("_effect")
        updated = (
            F.least(prediction * (effect + 1), F.lit(1.0))
            if self.rate
            else prediction + effect
        )
        for factor, effect_df in effects:
            df = (
                df.join(effect_df, list(factor), "left")
                .withColumn(output_col, updated)
                .drop("_effect")
            )
        return df

    def _cells(
        self, train_df: DataFrame, target: str, factors: Sequence[Factor]
    ) -> DataFrame:
        """Compute weighted sums for each level of each factor, crossed with the primary factor.

        The number of cells scales with the number of factor levels rather than the row count.
        """
        value = F.col(target).cast("double")
        count = F.count("*")
        weight = count / ((count - 1) * self.correlation + 1)
        columns = dict.fromkeys(column for factor in factors for column in factor)

        def build_grouping_set(factor_index: int) -> Column:
            group_columns = {*factors[0], *factors[factor_index]}
            values = (
                F.when(F.lit(name in group_columns), F.col(name)).alias(name)
                for name in columns
            )
            return F.struct(F.lit(factor_index).alias("factor_no"), *values)

        grouping_sets = F.inline(
            F.array(*map(build_grouping_set, range(1, len(factors)) or [0]))
        )
        return (
            self.predict(train_df)
            .select(grouping_sets, target, "prediction")
            .groupBy("factor_no", *columns)
            .agg(
                weight.alias("rows"),
                (weight * F.avg(value)).alias("total"),
                (weight * F.avg(value * value)).alias("squares"),
                F.avg("prediction").alias("prediction"),
            )
        )

    def _fit_factor(
        self, cells: DataFrame, factor: Factor, dispersion: float
    ) -> DataFrame:
        predicted_total = F.col("rows") * F.col("prediction")
        levels = (
            cells.dropna(subset=list(factor))
            .groupBy(*factor)
            .agg(
                F.sum(F.col("total") - predicted_total).alias("residual"),
                F.sum(predicted_total if self.rate else F.col("rows")).alias(
                    "exposure"
                ),
            )
        )
        residual = F.col("residual")
        exposure = F.col("exposure")
        # Estimate the variance of the true effects as the observed variance minus sampling noise.
        excess_variation = F.sum(
            F.try_divide(residual * residual, exposure) - dispersion
        )
        effect_variance = global_aggregate(
            levels,
            F.greatest(F.try_divide(excess_variation, F.sum(exposure)), F.lit(0.0)),
        )
        shrunk_effect = F.try_divide(
            residual, exposure + F.try_divide(F.lit(dispersion), effect_variance)
        )
        return levels.select(
            *factor, F.round(shrunk_effect, _DECIMALS).alias("_effect")
        )
