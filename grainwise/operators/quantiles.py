"""Approximate quantiles of monetary amounts per group, computed with a mergeable sketch."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    percentile_approx,
)

from grainwise.operators.joins import equi_join
from grainwise.session import materialize_with_aggregate

# The relative rank error of a quantile is about 1 / _ACCURACY.
_ACCURACY = 10_000

# The sketch stores doubles, which preserve cent precision for amounts below this value.
_EXACT_BELOW = 10**13


def approximate_quantiles(
    df: DataFrame, by: str, amount_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's exact `count` and one approximate quantile column per entry of `probabilities`."""
    percentiles = percentile_approx(amount_col, list(probabilities.values()), _ACCURACY)
    quantiles, max_abs_quantile = materialize_with_aggregate(
        df.groupBy(by).agg(
            count(amount_col).alias("count"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(probabilities)
            ),
        ),
        F.max(array_max(array(*map(F.abs, probabilities)))),
    )
    if max_abs_quantile is None or max_abs_quantile < _EXACT_BELOW:
        return quantiles

    # Large amounts lose precision as doubles, so map each such quantile back to an actual input amount.
    large_amounts = df.filter(F.abs(amount_col) >= _EXACT_BELOW)
    exact_amounts = large_amounts.groupBy(
        by, col(amount_col).cast("double").alias("_double")
    ).agg(F.min(amount_col).alias("_exact"))
    for name in probabilities:
        with_join_key = quantiles.withColumn("_double", col(name).cast("double"))
        joined = equi_join(
            with_join_key, exact_amounts, [by, "_double"], "left", nulls_match=True
        )
        quantiles = joined.withColumn(name, coalesce("_exact", name)).drop(
            "_double", "_exact"
        )
    return quantiles
