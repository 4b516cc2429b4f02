"""Find cheaper GPU models for each pool. Models aren't one-to-one substitutes, so costs use observed throughput."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackledger.functions.numeric import positive_or_null
from rackledger.sources.workspace import materialize

# Pools that share these keys run comparable workloads.
PEER_KEYS = ["product_id", "workload_type", "region", "volume_unit"]

_GPU_MEMORY_PATTERN = r"-([0-9]+(?:\.[0-9]+)?)GB\z"


def find_cheaper_models(usage: DataFrame, pools: DataFrame) -> DataFrame:
    """Return the peer GPU model with enough memory and the lowest unit cost, per pool and volume unit.

    Only models that are cheaper per unit than the pool's current model qualify.
    """
    priced_pools = pools.filter(
        F.col("gpu_model").isNotNull() & (F.col("hourly_list_price_usd") > 0)
    )
    workloads = materialize(
        usage.filter((F.col("active_gpu_count") > 0) & (F.col("business_volume") >= 0))
        .groupBy("pool_id", "volume_unit")
        .agg(
            F.sum("active_gpu_count").alias("gpu_hours"),
            F.sum(F.col("business_volume").cast("double")).alias("volume"),
            F.max("memory_utilization_pct").alias("memory_pct"),
        )
        .withColumn(
            "memory_pct", F.max("memory_pct").over(Window.partitionBy("pool_id"))
        )
        .join(priced_pools, "pool_id")
        .withColumn("list_cost", F.col("gpu_hours") * F.col("hourly_list_price_usd"))
        .select("pool_id", *PEER_KEYS, "gpu_model", "list_cost", "volume", "memory_pct")
    )
    model_costs = (
        workloads.groupBy(*PEER_KEYS, "gpu_model")
        .agg(
            (F.sum("list_cost") / positive_or_null(F.sum("volume"))).alias("unit_cost")
        )
        .withColumn(
            "memory",
            F.regexp_extract("gpu_model", _GPU_MEMORY_PATTERN, 1).try_cast("double"),
        )
    )
    # GPU model cardinality is low, so it is safe to collect a peer group's candidates into one array.
    candidates = F.collect_list(F.struct("unit_cost", "gpu_model", "memory")).over(
        Window.partitionBy(*PEER_KEYS)
    )

    current_cost = F.col("unit_cost")
    required_memory = F.col("memory") * F.col("memory_pct") / 100
    cheapest = F.array_min(
        F.filter(
            "offers",
            lambda model: (model["memory"] >= required_memory)
            & (model["unit_cost"] < current_cost),
        )
    )
    return (
        workloads.join(
            model_costs.withColumn("offers", candidates), [*PEER_KEYS, "gpu_model"]
        )
        .withColumn("best", cheapest)
        .dropna(subset="best")
        .select(
            "pool_id",
            "volume_unit",
            "gpu_model",
            F.col("best.gpu_model").alias("target_model"),
            current_cost.alias("current_unit_cost_usd"),
            F.col("best.unit_cost").alias("target_unit_cost_usd"),
            (F.col("volume") * (current_cost - F.col("best.unit_cost"))).alias(
                "savings_usd"
            ),
        )
    )
