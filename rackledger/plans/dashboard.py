"""Cost dashboard datasets: a star schema for drill-down and a monthly scorecard for the overview page."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.costs.commitments import compute_commitment_coverage
from rackledger.costs.periods import PERIOD_COLUMNS, aggregate_monthly_cost
from rackledger.errors import DataError
from rackledger.fleet import Fleet
from rackledger.functions.dates import month_label
from rackledger.functions.numeric import safe_divide, total, weighted_mean
from rackledger.operators.reconcile import reconcile
from rackledger.operators.reshape import with_labels, union_by_name
from rackledger.operators.series import preceding_months_window
from rackledger.service.compliance import is_sla_breach, has_spare_shortfall
from rackledger.service.rules import evaluate_sla
from rackledger.sources.outputs import OutputFolder
from rackledger.sources.workspace import run_concurrently, materialize

Tables = Mapping[str, DataFrame]

DIMENSION_KEYS = {
    "dim_pool": "pool_id",
    "dim_team": "team_id",
    "dim_product": "product_id",
    "dim_region": "region",
    "dim_procurement": "procurement_model",
    "dim_date": "day",
}
# Maps each foreign key column to the dimension it references, regardless of which table contains it.
_DIMENSION_BY_FOREIGN_KEY = {
    key: dimension for dimension, key in DIMENSION_KEYS.items()
} | dict.fromkeys(PERIOD_COLUMNS, "dim_date")
_CONTROL_COLUMNS = {"fact_billing": "net_cost_usd", "fact_usage": "allocated_gpu_count"}
_POOL_ATTRIBUTES = [
    "region",
    "gpu_model",
    "gpu_count",
    "workload_type",
    "cloud_provider",
    "environment",
    "cost_center",
]


def _build_facts(fleet: Fleet) -> Tables:
    billing = fleet.ledger.select(
        "billing_line_id",
        "invoice_month",
        *PERIOD_COLUMNS,
        "pool_id",
        "team_id",
        "procurement_model",
        "charge_type",
        "billed_gpu_hours",
        "gross_cost_usd",
        "discount_usd",
        "net_cost_usd",
    )
    # Store a sum and a count instead of a mean so that averages roll up correctly at any grain.
    usage = fleet.usage.groupBy(
        "day", "pool_id", "team_id", "product_id", "volume_unit"
    ).agg(
        F.count("*").alias("usage_rows"),
        *(
            F.sum(name).alias(name)
            for name in ("allocated_gpu_count", "active_gpu_count", "business_volume")
        ),
        F.sum("gpu_utilization_pct").alias("utilization_sum"),
        F.count("gpu_utilization_pct").alias("utilization_rows"),
    )
    return {"fact_billing": billing, "fact_usage": usage}


def _build_dimensions(facts: Tables, pools: DataFrame) -> Tables:
    def get_referenced_keys(dimension: str) -> DataFrame:
        keys = union_by_name(
            source.select(F.col(column).alias(DIMENSION_KEYS[dimension]))
            for source in (pools, *facts.values())
            for column in source.columns
            if _DIMENSION_BY_FOREIGN_KEY.get(column) == dimension
        )
        return keys.dropna().distinct()

    dimensions = {
        dimension: get_referenced_keys(dimension) for dimension in DIMENSION_KEYS
    }
    date_spine = dimensions["dim_date"].select(
        F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day")
    )
    date_attributes = {
        "month": month_label("day"),
        "year": F.year("day"),
        "weekday": F.weekday("day") + 1,
    }
    return dimensions | {
        "dim_pool": dimensions["dim_pool"].join(
            pools.select("pool_id", *_POOL_ATTRIBUTES), "pool_id", "left"
        ),
        "dim_date": date_spine.withColumns(date_attributes),
    }


def _compute_control_totals(name: str, tables: Tables) -> DataFrame:
    df, is_orphan = tables[name], F.lit(False)
    for column in tables[name].columns:
        dimension = _DIMENSION_BY_FOREIGN_KEY.get(column, name)
        if dimension != name:
            dimension_keys = tables[dimension].select(
                F.col(DIMENSION_KEYS[dimension]).alias(f"known_{column}")
            )
            df = df.join(
                dimension_keys, F.col(column) == F.col(f"known_{column}"), "left"
            )
            is_orphan |= F.col(column).isNotNull() & F.col(f"known_{column}").isNull()
    control_total = (
        total(_CONTROL_COLUMNS[name]) if name in _CONTROL_COLUMNS else F.lit(None)
    )
    metrics = df.agg(
        F.count("*").alias("row_count"),
        control_total.cast("double").alias("control_total"),
        F.count_if(is_orphan).alias("orphan_rows"),
    )
    return with_labels(metrics, table_name=name)


def require_unique_keys(dimensions: Tables) -> None:
    """Raise ``DataError`` if a dimension has a duplicate key, which would fan out fact rows in a join."""
    keys = union_by_name(
        with_labels(
            df.select(F.col(DIMENSION_KEYS[name]).cast("string").alias("key")),
            dimension=name,
        )
        for name, df in dimensions.items()
    )
    if (
        duplicate := keys.groupBy("dimension", "key")
        .count()
        .filter(F.col("count") > 1)
        .first()
    ):
        raise DataError(
            f"{duplicate.dimension} has the key {duplicate.key} more than once"
        )


def build_star_schema(fleet: Fleet, output: OutputFolder) -> DataFrame:
    """Write and validate two fact and six dimension tables, and return the control totals for each."""

    def write_tables(tables: Tables) -> Tables:
        return dict(
            zip(
                tables,
                run_concurrently(
                    output.spark,
                    lambda name: output.parquet(name, tables[name]),
                    tables,
                ),
            )
        )

    def select_control_amounts(tables: Tables) -> DataFrame:
        return union_by_name(
            with_labels(tables[name].select(F.col(column).alias("amount")), fact=name)
            for name, column in _CONTROL_COLUMNS.items()
        )

    facts = write_tables(_build_facts(fleet))
    dimensions = write_tables(_build_dimensions(facts, materialize(fleet.pools)))
    require_unique_keys(dimensions)
    sources = {"fact_billing": fleet.ledger, "fact_usage": fleet.usage}
    reconcile(
        "the star schema",
        select_control_amounts(facts),
        select_control_amounts(sources),
        by=["fact"],
    )
    return union_by_name(
        _compute_control_totals(name, facts | dimensions) for name in facts | dimensions
    )


def build_scorecard(fleet: Fleet) -> DataFrame:
    """Return cost, unused commitment, utilization and service risk per usage month.

    Cost is compared with the previous month and with the mean of the preceding three months.
    """
    service_metrics = (
        evaluate_sla(fleet.usage, fleet.pools, fleet.rules)
        .groupBy("usage_month")
        .agg(
            weighted_mean("gpu_utilization_pct", "allocated_gpu_count").alias(
                "weighted_utilization_pct"
            ),
            F.avg(is_sla_breach().cast("int")).alias("sla_breach_share"),
            F.avg(has_spare_shortfall().cast("int")).alias("spare_short_share"),
        )
    )
    unused = compute_commitment_coverage(fleet.charges).select(
        "usage_month", F.col("unused_usd").alias("unused_commitment_usd")
    )
    trailing_window = preceding_months_window([], "usage_month", 3)
    return (
        aggregate_monthly_cost(fleet.ledger_charges)
        .dropna(subset="usage_month")
        .withColumn(
            "previous_cost_usd",
            F.sum("cost_usd").over(preceding_months_window([], "usage_month")),
        )
        .withColumn(
            "forecast_usd",
            F.when(
                F.count("cost_usd").over(trailing_window) == 3,
                F.avg("cost_usd").over(trailing_window),
            ),
        )
        .withColumn(
            "forecast_variance_pct", 100 * (safe_divide("cost_usd", "forecast_usd") - 1)
        )
        .join(unused, "usage_month", "left")
        .fillna(0.0, "unused_commitment_usd")
        .join(service_metrics, "usage_month", "left")
    )
