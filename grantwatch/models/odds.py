"""A logistic model of categorical factors, fitted one factor at a time from grouped counts.

Login and instance cardinality is too high for a coefficient vector on one machine, so each factor's effects are stored
in a table. Fitting takes one pass over the rows, plus one pass per factor over the distinct factor combinations.
"""

from collections.abc import Sequence
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)

from grantwatch.operators.joins import Dimension
from grantwatch.workspace import materialize_measured

_LOG_ODDS_LIMIT = 20.0


class Factor(NamedTuple):
    """A categorical feature. Null is treated as its own category.

    ``caution`` is the smoothing strength: roughly the expected number of positive rows at which a category's
    observed rate has the same weight as the rate predicted without this factor.
    """

    value: Column
    caution: float


def _logit(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


class OddsModel:
    """A stagewise logistic model in which each factor corrects the log-odds predicted by the preceding factors."""

    def __init__(
        self, training_df: DataFrame, label: Column, factors: Sequence[Factor]
    ):
        self._codes = {
            f"_factor_{index}": xxhash64(factor.value)
            for index, factor in enumerate(factors)
        }
        grouped_counts, totals = materialize_measured(
            training_df.withColumns(self._codes)
            .groupBy(*self._codes)
            .agg(count("*").alias("rows"), count_if(label).alias("positives")),
            positives=expr("nvl(sum(positives), 0)"),
            negatives=expr("nvl(sum(rows - positives), 0)"),
        )
        self._intercept = log((totals["positives"] + 1) / (totals["negatives"] + 1))
        self._effects: list[Dimension] = []
        for factor_col, factor in zip(self._codes, factors):
            self._effects.append(
                Dimension(
                    self._fit_factor(grouped_counts, factor_col, factor.caution),
                    [factor_col],
                )
            )

    def _predict(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        log_odds = lit(self._intercept)
        for effects in self._effects:
            encoded_df = effects.join_to(encoded_df, "left")
            log_odds += expr(f"nvl({effects.keys[0]}_effect, 0)")
        clipped_log_odds = least(
            greatest(log_odds, lit(-_LOG_ODDS_LIMIT)), lit(_LOG_ODDS_LIMIT)
        )
        return encoded_df.withColumn(output_col, 1 / (1 + exp(-clipped_log_odds)))

    def _fit_factor(
        self, grouped_counts: DataFrame, factor_col: str, smoothing: float
    ) -> DataFrame:
        category_stats = (
            self._predict(grouped_counts, "predicted")
            .groupBy(factor_col)
            .agg(
                expr("sum(rows) AS rows"),
                expr("sum(positives) AS positives"),
                expr(
                    "CAST(sum(CAST(rows * predicted AS DECIMAL(28,12))) AS DOUBLE) / sum(rows) AS expected"
                ),
            )
        )
        expected_rate = col("expected")
        prior_count = smoothing / (expected_rate * (1 - expected_rate))
        smoothed_rate = (col("positives") + prior_count * expected_rate) / (
            col("rows") + prior_count
        )
        return category_stats.select(
            factor_col,
            (_logit(smoothed_rate) - _logit(expected_rate)).alias(
                f"{factor_col}_effect"
            ),
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's predicted probability, strictly between 0 and 1. Unseen categories have no effect."""
        return self._predict(df.withColumns(self._codes), output_col).selectExpr(
            *df.columns, output_col
        )
