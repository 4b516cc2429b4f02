"""Cost attribution: the monthly cost cube, direct and shared cost classification, and shared cost allocation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.cleaning.billing import has_valid_period
from rackledger.costs.periods import aggregate_monthly_cost
from rackledger.functions.numeric import (
    zero_if_null,
    percentage,
    positive_or_null,
    safe_divide,
    total,
)
from rackledger.operators.joins import join_null_safe, with_totals
from rackledger.operators.reshape import explode_rows, union_by_name
from rackledger.schema import SHARED_PRODUCT
from rackledger.sources.workspace import materialize

SHARED_CLASSES = ("shared_overhead", "shared_platform")

_DIMENSIONS = {
    "team": "team_id",
    "product": "product_id",
    "region": "region",
    "gpu_model": "gpu_model",
    "workload": "workload_type",
}
LEVELS = {
    "total": [],
    **{level: [column] for level, column in _DIMENSIONS.items()},
    "detail": [*_DIMENSIONS.values()],
}


def build_cost_cube(ledger: DataFrame, usage: DataFrame, pools: DataFrame) -> DataFrame:
    """Aggregate monthly cost and GPU hours at each of the ``LEVELS``.

    Cost and hours are aggregated separately and then unioned to avoid double counting from join fan-out.
    """
    monthly_hours = usage.groupBy("usage_month", "team_id", "pool_id").agg(
        F.sum("allocated_gpu_count").alias("allocated_gpu_hours"),
        F.sum("active_gpu_count").alias("active_gpu_hours"),
    )
    dimensions = LEVELS["detail"]
    measures = ["cost_usd", "allocated_gpu_hours", "active_gpu_hours"]
    grouping_sets = explode_rows(
        {
            "level": level,
            **{
                column: F.when(F.lit(column in level_columns), F.col(column))
                for column in dimensions
            },
        }
        for level, level_columns in LEVELS.items()
    )
    return (
        union_by_name(
            [aggregate_monthly_cost(ledger, "team_id", "pool_id"), monthly_hours]
        )
        .join(pools.drop("team_id"), "pool_id", "left")
        .select("usage_month", grouping_sets, *measures)
        .groupBy("usage_month", "level", *dimensions)
        .agg(*(total(measure).alias(measure) for measure in measures))
    )


def add_cost_class(ledger: DataFrame, pools: DataFrame) -> DataFrame:
    """Add the ``product_id`` of each line's pool and derive the line's ``cost_class``."""
    product = F.col("product_id")
    cost_class = (
        F.when(F.col("pool_id").isNull(), "shared_overhead")
        .when(product.isNull(), "unattributable")
        .when(product == SHARED_PRODUCT, "shared_platform")
        .otherwise("direct")
    )
    return ledger.join(
        pools.select("pool_id", "product_id"), "pool_id", "left"
    ).withColumn("cost_class", cost_class)


def split_by_class(ledger: DataFrame, pools: DataFrame) -> DataFrame:
    """Split each team's monthly cost into direct, shared platform, shared overhead and unattributable."""
    costs = aggregate_monthly_cost(
        add_cost_class(ledger, pools), "team_id", "cost_class"
    )
    costs_with_totals = with_totals(costs, ["usage_month"], month_usd=F.sum("cost_usd"))
    return costs_with_totals.select(
        *costs.columns, percentage("cost_usd", "month_usd").alias("month_share_pct")
    )


def get_cost_driver_usage(usage: DataFrame) -> DataFrame:
    """Return the usage that drives shared cost allocation: rows with a timestamp and a non-shared product."""
    return usage.filter(
        F.col("timestamp_utc").isNotNull() & (F.col("product_id") != SHARED_PRODUCT)
    )


def build_allocation_basis(
    ledger: DataFrame, usage: DataFrame, pools: DataFrame
) -> DataFrame:
    """Aggregate direct cost and GPU hours by month and product. All other cost has a null ``product_id``."""
    cost_class = F.col("cost_class")
    product = F.col("product_id")
    lines = add_cost_class(ledger, pools).withColumn(
        "product_id", F.when(cost_class == "direct", product)
    )
    product_hours = (
        get_cost_driver_usage(usage)
        .groupBy("usage_month", "product_id")
        .agg(
            F.sum(positive_or_null("active_gpu_count")).alias("driver_hours"),
            F.sum(positive_or_null("allocated_gpu_count")).alias("allocated_hours"),
        )
        .filter(F.col("driver_hours").isNotNull())
    )
    return materialize(
        union_by_name(
            [aggregate_monthly_cost(lines, "product_id", "cost_class"), product_hours]
        )
        .groupBy("usage_month", "product_id")
        .agg(
            total("driver_hours").alias("driver_hours"),
            total("allocated_hours").alias("allocated_hours"),
            total("cost_usd", cost_class == "direct").alias("direct_usd"),
            total("cost_usd", cost_class.isin(*SHARED_CLASSES)).alias("shared_usd"),
            total("cost_usd", cost_class == "unattributable").alias(
                "unattributable_usd"
            ),
            (F.count("cost_usd") > 0).alias("has_cost"),
        )
    )


def allocate_shared_cost(basis: DataFrame) -> DataFrame:
    """Allocate shared cost to products in proportion to active GPU hours, on top of their direct cost.

    Unallocated cost stays on a row with a null product, so every month reconciles with the ledger.
    """
    monthly_totals = basis.groupBy("usage_month").agg(
        F.sum("shared_usd").alias("month_shared"),
        F.sum("unattributable_usd").alias("month_unattributable"),
        F.sum("driver_hours").alias("month_hours"),
        F.bool_or("has_cost").alias("month_has_cost"),
    )
    product_costs = (
        join_null_safe(
            basis.filter(F.col("product_id").isNotNull()),
            monthly_totals,
            ["usage_month"],
        )
        .withColumn(
            "allocated_usd",
            zero_if_null(
                F.col("month_shared") * F.try_divide("driver_hours", "month_hours")
            ),
        )
        .withColumn("total_usd", F.col("direct_usd") + F.col("allocated_usd"))
        .select(
            "usage_month",
            "product_id",
            "driver_hours",
            "direct_usd",
            "allocated_usd",
            "total_usd",
        )
    )
    unallocated = zero_if_null(F.when(F.col("month_hours") == 0, F.col("month_shared")))
    remainders = monthly_totals.filter("month_has_cost").select(
        "usage_month", (F.col("month_unattributable") + unallocated).alias("total_usd")
    )
    return union_by_name([product_costs, remainders]).fillna(0.0)


def compare_allocation_keys(basis: DataFrame) -> DataFrame:
    """Compute each product's shared cost under four allocation keys, and the spread between the results."""
    weights = {
        "by_active_usd": F.col("driver_hours"),
        "by_allocated_usd": F.col("allocated_hours"),
        "by_direct_cost_usd": F.greatest("direct_usd", F.lit(0.0)),
        "equal_usd": F.lit(1),
    }
    is_eligible = F.col("driver_hours") > 0
    month_weights = {
        f"all_{name}": total(weight, is_eligible) for name, weight in weights.items()
    }
    amounts = [
        (F.col("month_shared") * safe_divide(weight, f"all_{name}")).alias(name)
        for name, weight in weights.items()
    ]
    return (
        with_totals(
            basis, ["usage_month"], month_shared=F.sum("shared_usd"), **month_weights
        )
        .filter(is_eligible)
        .select("usage_month", "product_id", *amounts)
        .withColumn("spread_usd", F.round(F.greatest(*weights) - F.least(*weights), 2))
    )


def _build_unattributable_conditions() -> dict[str, Column]:
    in_inventory = F.col("inventory_rows").isNotNull()
    return {
        "no_team": F.col("team_id").isNull(),
        "unknown_pool": F.col("pool_id").isNotNull() & ~in_inventory,
        "no_product": in_inventory & F.col("product_id").isNull(),
        "bad_period": ~has_valid_period(),
        "no_amount": F.col("net_cost_usd").isNull(),
    }


def find_unattributable_lines(ledger: DataFrame, pools: DataFrame) -> DataFrame:
    """Return ledger lines that can't be attributed to a team, product or month, with all applicable reasons."""
    reasons = F.concat_ws(
        ",",
        *(
            F.when(condition, reason)
            for reason, condition in _build_unattributable_conditions().items()
        ),
    )
    return (
        ledger.join(
            pools.select("pool_id", "product_id", "inventory_rows"), "pool_id", "left"
        )
        .withColumn("reasons", reasons)
        .filter(F.col("reasons") != "")
        .select(
            "billing_line_id",
            "invoice_month",
            "charge_type",
            "pool_id",
            "team_id",
            "net_cost_usd",
            "reasons",
        )
    )
