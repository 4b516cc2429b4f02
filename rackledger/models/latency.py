"""Model inference latency as a function of load and hardware."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.functions.numeric import clamp_non_negative
from rackledger.models.training import RIDGE_PENALTY, MAX_ITERATIONS, split_train_test
from rackledger.usage.capacity import HARDWARE_KEYS
from rackledger.usage.utilization import has_plausible_utilization

# Linear spline knots, as utilization fractions. Latency is flat at low load and rises steeply near saturation.
KNOTS = (0.0, 0.4, 0.6, 0.7, 0.8, 0.9, 0.95)


def _fit_and_predict(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Add ``prediction`` to ``test_df``. Every region and GPU model in training is one-hot encoded, however rare."""
    load_basis = array_to_vector(
        F.array(
            *(
                clamp_non_negative(F.col("gpu_utilization_pct") / 100 - knot)
                for knot in KNOTS
            )
        )
    )
    inputs = {"load": load_basis} | {
        column: F.concat_ws("=", F.lit(column), column) for column in HARDWARE_KEYS
    }
    index_cols, encoded_cols = (
        [f"{column}_{suffix}" for column in HARDWARE_KEYS]
        for suffix in ("number", "terms")
    )
    stages = [
        StringIndexer(
            inputCols=HARDWARE_KEYS, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=encoded_cols),
        VectorAssembler(inputCols=["load", *encoded_cols], outputCol="features"),
        LinearRegression(regParam=RIDGE_PENALTY, maxIter=MAX_ITERATIONS),
    ]
    labelled_df = train_df.withColumns(inputs).withColumn(
        "label", F.log1p(clamp_non_negative("p95_latency_ms"))
    )
    return (
        Pipeline(stages=stages).fit(labelled_df).transform(test_df.withColumns(inputs))
    )


def predict_latency(
    usage: DataFrame, pools: DataFrame, usage_span: DataFrame
) -> DataFrame:
    """Return actual, baseline and predicted p95 latency for inference rows in the test period.

    Log latency is fitted as a piecewise linear function of utilization, so GPU model and region have a
    multiplicative effect on the whole curve. The baseline is the mean latency of the training set.
    """
    latency = F.col("p95_latency_ms")
    inference_df = (
        usage.filter(
            (F.col("workload_type") == "Inference")
            & has_plausible_utilization()
            & latency.isNotNull()
        )
        .join(pools.select("pool_id", *HARDWARE_KEYS), "pool_id", "left")
        .select(
            "usage_record_id",
            "timestamp_utc",
            "pool_id",
            "hour",
            "gpu_utilization_pct",
            latency,
            *HARDWARE_KEYS,
        )
    )
    train_df, test_df = split_train_test(inference_df, usage_span)

    (baseline,) = train_df.agg(F.round(F.avg(latency), 9)).first()
    test_df = (
        test_df.withColumn("prediction", F.lit(None))
        if baseline is None
        else _fit_and_predict(train_df, test_df)
    )
    return test_df.select(
        "usage_record_id",
        "timestamp_utc",
        "pool_id",
        latency.alias("actual_ms"),
        F.lit(baseline).cast("double").alias("baseline_ms"),
        clamp_non_negative(F.expm1("prediction")).alias("predicted_ms"),
    )
