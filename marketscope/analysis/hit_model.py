"""Logistic regression that predicts hits (apps with 10M+ installs), trained on one catalog and applied to another."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.analysis.installs import HIT_MIN_INSTALLS
from marketscope.functions.numeric import clip
from marketscope.operators.order_stats import build_sorted_runs, value_counts
from marketscope.sources.scratch import checkpoint

# Missing values are imputed as 0, and the two most important features also get a missing-value indicator. Numeric
# features are quantized, which bounds the number of distinct feature vectors regardless of catalog size.
FEATURES = {
    "log_reviews": "rint(log10(greatest(reviews, 0) + 1D) * 20) / 20",
    "reviews_missing": "reviews IS NULL",
    "score": "rint(if(score > 0, least(score, 5), 0) * 10) / 10",
    "unrated": "NOT nvl(score > 0, false)",
    "log_price": "rint(log10(least(greatest(price, 0), 1000) + 1D) * 5) / 5",
    "log_screenshots": "rint(log10(greatest(screenshot_count, 0) + 1D) * 5) / 5",
    "paid": "NOT free",
    "contains_ads": "contains_ads",
    "in_app_purchases": "in_app_purchases",
}


def _build_feature_vector() -> Column:
    return F.expr(
        f"array({', '.join(f'nvl(double({feature_sql}), 0D)' for feature_sql in FEATURES.values())})"
    )


def train(
    catalog: DataFrame,
    hit_installs: int = HIT_MIN_INSTALLS,
    prior_strength: float = 0.1,
) -> LogisticRegressionModel:
    """Fit the model on all apps with non-null installs.

    Apps with identical features and label are first aggregated into one weighted row, so each iteration scans far
    fewer rows. A weak prior keeps the coefficients finite when hits are rare or absent, and its effect diminishes as
    the dataset grows.
    """
    label = (F.col("min_installs") >= hit_installs).cast("double")
    observed_df = catalog.where(F.col("min_installs").isNotNull()).select(
        _build_feature_vector(), label, F.lit(1.0)
    )
    prior_df = catalog.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(FEATURES)),
        F.col("id").cast("double"),
        F.lit(1e-3),
    )
    combined_df = observed_df.union(prior_df).toDF("inputs", "label", "rows")
    training_df = checkpoint(
        combined_df.groupBy("inputs", "label").agg(F.sum("rows").alias("rows"))
    )
    reg_param = prior_strength / training_df.agg(F.sum("rows")).first()[0]
    estimator = LogisticRegression(weightCol="rows", regParam=reg_param)
    return estimator.fit(
        training_df.withColumn("features", array_to_vector(F.col("inputs")))
    )


def score(
    model: LogisticRegressionModel,
    catalog: DataFrame,
    hit_installs: int = HIT_MIN_INSTALLS,
) -> DataFrame:
    """Return each app's predicted ``hit_probability`` and its actual ``is_hit`` label."""
    is_hit = (F.col("min_installs") >= hit_installs).alias("is_hit")
    predictions = model.transform(
        catalog.select(
            "app_id", is_hit, array_to_vector(_build_feature_vector()).alias("features")
        )
    )
    return predictions.select(
        "app_id",
        "is_hit",
        vector_to_array(F.col("probability"))[1].alias("hit_probability"),
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with calibration, log loss and exact ROC AUC, computed on the labelled output of ``score``."""
    labelled_df = predictions.where(F.col("is_hit").isNotNull())
    is_hit = F.col("is_hit")
    probability = F.col("hit_probability")
    # Compute AUC from the rank sum of the positive class (Mann-Whitney U), using average ranks for ties.
    ranked_df = build_sorted_runs(
        value_counts(labelled_df, [], probability, tied_hits=F.count_if(is_hit)), []
    )
    rank_sum = ranked_df.selectExpr(
        "sum(tied_hits * (rows_below + (run_rows + 1) / 2))"
    ).scalar()
    metrics = labelled_df.agg(
        F.count("*").alias("labelled_apps"),
        F.count_if(is_hit).alias("hits"),
        F.avg(is_hit.cast("int")).alias("hit_share"),
        F.avg(probability).alias("mean_probability"),
        F.avg(
            -F.log(
                clip(F.when(is_hit, probability).otherwise(1 - probability), low=1e-15)
            )
        ).alias("log_loss"),
    )
    num_positives = F.col("hits").cast("double")
    num_negatives = F.col("labelled_apps") - num_positives
    return metrics.withColumn(
        "auc",
        F.try_divide(
            rank_sum - num_positives * (num_positives + 1) / 2,
            num_positives * num_negatives,
        ),
    )
