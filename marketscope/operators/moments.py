"""Correlations and least squares regression from moments computed in a single scan."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.functions.labels import explode_rows
from marketscope.functions.numeric import clip, null_to_zero

# Singular values of the correlation matrix below this fraction of the largest are treated as exact collinearity.
_COLLINEARITY_TOLERANCE = 1e-11


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, standard deviations and covariance per ordered column pair, where both are non-null.

    Spark updates central moments incrementally, so a small variance around a large mean stays numerically stable in
    any row order. Each row is exploded into its column pairs, which keeps the aggregate small enough for codegen.
    """
    pairs_sql = ", ".join(
        f"({a} AS a, {b} AS b)"
        for a, b in combinations_with_replacement(range(len(columns)), 2)
    )
    values_df = df.selectExpr(
        f"array({', '.join(f'double(`{name}`)' for name in columns)}) AS values"
    )
    pairs_df = values_df.selectExpr("values", f"inline(array({pairs_sql}))").selectExpr(
        "a", "b", "values[a] x", "values[b] y"
    )
    moments_df = (
        pairs_df.where("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("pair_count"),
            *[F.avg(side).alias(f"mean_{side}") for side in "xy"],
            *[
                F.expr(
                    f"if(min({side}) < max({side}), stddev_pop({side}), 0) AS spread_{side}"
                )
                for side in "xy"
            ],
            F.covar_pop("x", "y").alias("covariance"),
        )
    )
    symmetric_df = moments_df.selectExpr(
        "pair_count",
        "covariance",
        """stack(2, a, b, mean_x, spread_x, spread_y, nullif(b, a), a, mean_y, spread_y, spread_x)
           AS (a, b, mean_a, spread_a, spread_b)""",
    )
    return symmetric_df.dropna(subset="a").select(
        *[F.lit(list(columns))[F.col(side)].alias(f"feature_{side}") for side in "ab"],
        "pair_count",
        "mean_a",
        "spread_a",
        "spread_b",
        "covariance",
        clip(F.expr("try_divide(covariance, spread_a * spread_b)"), -1.0, 1.0).alias(
            "r"
        ),
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return Pearson's ``r`` (null where undefined) and ``pair_count`` for every ordered pair of distinct columns."""
    feature_names = F.explode(F.lit(list(columns)))
    pairs_df = (
        df.sparkSession.range(1, numPartitions=1)
        .select(feature_names.alias("feature_a"))
        .withColumn("feature_b", feature_names)
    )
    return (
        pairs_df.where("feature_a != feature_b")
        .join(pairwise_moments(df, columns), ["feature_a", "feature_b"], "left")
        .select(
            "feature_a",
            "feature_b",
            null_to_zero("pair_count").alias("pair_count"),
            "r",
        )
    )


def fit_least_squares(df: DataFrame, target: str, terms: Sequence[str]) -> DataFrame:
    """Fit ordinary least squares with an intercept on complete rows. Return one row per term, with ``r_squared``.

    Spark reduces the data to its correlation matrix, and only that system is solved on the driver. A constant term
    gets a coefficient of 0, and collinear terms share their weight.
    """
    columns = [*terms, target]
    moments = pairwise_moments(df.dropna(subset=columns), columns).collect()
    moments_by_pair = {(row.feature_a, row.feature_b): row for row in moments}
    coefficients, row_count, r_squared = [None] * len(columns), 0, None
    if moments:
        corr = np.array(
            [[moments_by_pair[a, b].r or 0.0 for b in columns] for a in columns]
        )
        means = np.array([moments_by_pair[name, name].mean_a for name in columns])
        stddevs = np.array([moments_by_pair[name, name].spread_a for name in columns])
        standardized_coefs = np.linalg.lstsq(
            corr[:-1, :-1], corr[:-1, -1], rcond=_COLLINEARITY_TOLERANCE
        )[0]
        slopes = np.divide(
            standardized_coefs * stddevs[-1],
            stddevs[:-1],
            out=np.zeros(len(terms)),
            where=stddevs[:-1] > 0,
        )
        coefficients = [*slopes.tolist(), float(means[-1] - slopes @ means[:-1])]
        row_count = moments_by_pair[target, target].pair_count
        r_squared = (
            float(standardized_coefs @ corr[:-1, -1]) if stddevs[-1] > 0 else None
        )
    coefficient_rows = explode_rows(
        {"term": term, "coefficient": F.lit(coefficient).cast("double")}
        for term, coefficient in zip([*terms, "intercept"], coefficients)
    )
    return df.sparkSession.range(1, numPartitions=1).select(
        coefficient_rows,
        F.lit(row_count).cast("bigint").alias("row_count"),
        F.lit(r_squared).cast("double").alias("r_squared"),
    )
