"""Shared model utilities: time-based train/test split, fitting and evaluation.

Fitted models are returned as column expressions, so prediction uses Spark codegen like any other column.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rackledger.functions.dates import HOURS_PER_DAY, day_of_hour
from rackledger.operators.joins import with_scalars
from rackledger.operators.running import with_running_counts
from rackledger.sources.workspace import materialize

TEST_DAYS = 56
# Effectively unlimited, so the convergence tolerance determines when fitting stops.
MAX_ITERATIONS = 2**31 - 1
# Just enough L2 regularization to keep the fit stable with collinear features.
RIDGE_PENALTY = 1e-4
# Task completion order affects the last digits of a coefficient. Rounding keeps predictions reproducible.
_WEIGHT_DECIMALS = 5


def split_train_test(
    df: DataFrame, usage_span: DataFrame, lead_days: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``df`` and return training and test sets, holding out the last ``TEST_DAYS`` of telemetry.

    The training set ends ``lead_days`` before the test period to account for the forecast horizon.
    """
    age_days = F.datediff("last_day", day_of_hour(F.col("hour")))
    with_age_df = materialize(
        with_scalars(df, usage_span.select("last_day")).select(
            *df.columns, age_days.alias("age")
        )
    )
    return with_age_df.filter(
        F.col("age") >= TEST_DAYS + lead_days
    ), with_age_df.filter(F.col("age") < TEST_DAYS)


def preceding_hours_window(
    max_lag: int | None, min_lag: int, *partition_cols: Column
) -> WindowSpec:
    """Return a window from ``max_lag`` (None for unbounded) to ``min_lag`` hours back, by pool and ``partition_cols``."""
    start = Window.unboundedPreceding if max_lag is None else -max_lag
    return (
        Window.partitionBy("pool_id", *partition_cols)
        .orderBy("hour")
        .rangeBetween(start, -min_lag)
    )


def same_hour_window(days: int, *partition_cols: Column) -> WindowSpec:
    return preceding_hours_window(
        days * HOURS_PER_DAY,
        HOURS_PER_DAY,
        F.pmod("hour", F.lit(HOURS_PER_DAY)),
        *partition_cols
    )


def _fit(
    estimator,
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
) -> Column:
    feature_cols = [feature.cast("double") for feature in features]
    input_df = train_df.select(
        array_to_vector(F.array(*feature_cols)), label.cast("double"), weight
    )
    model = (
        estimator.setRegParam(RIDGE_PENALTY)
        .setWeightCol("weight")
        .fit(input_df.toDF("features", "label", "weight"))
    )
    terms = (
        round(float(coef), _WEIGHT_DECIMALS) * column
        for coef, column in zip(model.coefficients, feature_cols)
    )
    return sum(terms, F.lit(round(model.intercept, _WEIGHT_DECIMALS)))


def fit_linear(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | float = 1.0,
) -> Column:
    """Fit weighted least squares and return the prediction column. With few features, Spark fits in a single pass."""
    return _fit(LinearRegression(), train_df, features, label, F.lit(weight))


def fit_logistic(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the positive-class probability. ``train_df`` must contain both classes."""
    log_odds = _fit(
        LogisticRegression(maxIter=MAX_ITERATIONS),
        train_df,
        features,
        label,
        F.lit(1.0),
    )
    return 1 / (1 + F.exp(-log_odds))


def regression_errors(
    predictions: DataFrame, label_col: str, **prediction_cols: str
) -> DataFrame:
    """Compute MAE and RMSE for each named prediction column."""
    errors = [
        (F.col(column) - F.col(label_col)).alias(method)
        for method, column in prediction_cols.items()
    ]
    error = F.col("error")
    return (
        predictions.unpivot([], errors, "method", "error")
        .groupBy("method")
        .agg(
            F.count(error).alias("examples"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def classification_scores(
    predictions: DataFrame, label_col: str, **probability_cols: str
) -> DataFrame:
    """Compute the exact ROC AUC and the Brier score for each named probability column."""
    scores = [
        F.col(column).cast("double").alias(method)
        for method, column in probability_cols.items()
    ]
    histogram = (
        predictions.unpivot([label_col], scores, "method", "score")
        .groupBy("method", "score")
        .agg(
            F.count_if(label_col).alias("hits"),
            F.count_if(~F.col(label_col)).alias("misses"),
        )
    )
    positives = F.col("hits")
    negatives = F.col("misses")
    score = F.col("score")
    negative_fraction_below = F.try_divide(
        F.col("misses_before") + negatives / 2, "misses_total"
    )
    return (
        with_running_counts(histogram, ["method"], ["score"], ["misses"])
        .groupBy("method")
        .agg(
            F.sum(positives + negatives).alias("examples"),
            F.try_divide(
                F.sum(positives * negative_fraction_below), F.sum(positives)
            ).alias("roc_auc"),
            (
                F.sum(positives * F.pow(1 - score, 2) + negatives * F.pow(score, 2))
                / F.sum(positives + negatives)
            ).alias("brier"),
        )
    )
