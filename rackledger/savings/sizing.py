"""Size active pools to cover peak demand plus the spare capacity required by their SLA rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.cleaning.inventory import get_active_pools
from rackledger.costs.periods import aggregate_daily_cost
from rackledger.operators.reshape import explode_scenarios
from rackledger.savings.commitments import DEMAND_SCENARIOS
from rackledger.service.rules import with_rule
from rackledger.usage.capacity import pool_demand


def capacity_risk(
    peak_gpus: Column, required_gpus: Column, gpu_count: Column
) -> Column:
    """Classify risk as 'overloaded' (peak exceeds capacity), 'thin' (low headroom), 'none' or 'unknown' (null peak)."""
    risk = (
        F.when(peak_gpus > gpu_count, "overloaded")
        .when(required_gpus > gpu_count, "thin")
        .otherwise("none")
    )
    return F.when(peak_gpus.isNull(), "unknown").otherwise(risk)


def size_pools(
    usage: DataFrame,
    ledger: DataFrame,
    pools: DataFrame,
    rules: DataFrame,
    span: DataFrame,
    scenarios: Mapping[str, float] = DEMAND_SCENARIOS,
) -> DataFrame:
    """Return required GPUs (null without telemetry) and mean daily billed cost per active pool and scenario."""
    peaks = (
        usage.dropna(subset="hour").groupBy("pool_id").agg(pool_demand().alias("peak"))
    )
    costs = (
        aggregate_daily_cost(ledger, ["pool_id"])
        .groupBy("pool_id")
        .agg(F.avg("cost_usd").alias("daily_cost_usd"))
    )
    min_spare_pct = F.col("min_spare_capacity_pct")
    peak_gpus = F.col("peak_gpus")
    required_gpus = F.greatest(
        F.ceil(F.round(peak_gpus / (1 - F.col("spare_pct") / 100), 6)), F.lit(1)
    )
    return (
        with_rule(
            get_active_pools(pools, span).withColumn("day", F.col("last_day")), rules
        )
        .join(peaks, "pool_id", "left")
        .join(costs, "pool_id", "left")
        .select("*", explode_scenarios(scenarios))
        .withColumn(
            "spare_pct",
            F.when(
                (min_spare_pct > 0) & (min_spare_pct < 100), min_spare_pct
            ).otherwise(0.0),
        )
        .withColumn("peak_gpus", F.round(F.col("peak") * F.col("factor"), 6))
        .withColumn("needed_gpus", F.when(peak_gpus.isNotNull(), required_gpus))
        .select(
            *(
                "pool_id",
                "scenario",
                "team_id",
                "gpu_count",
                "priority_tier",
                "spare_pct",
                "peak_gpus",
                "needed_gpus",
            ),
            capacity_risk(peak_gpus, F.col("needed_gpus"), F.col("gpu_count")).alias(
                "capacity_risk"
            ),
            "daily_cost_usd",
        )
    )
