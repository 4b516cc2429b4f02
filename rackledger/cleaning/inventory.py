"""Inventory lookup table, deduplicated by pool so that join fan-out cannot inflate cost or usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.operators.joins import prepare_skew_join_lookup, with_scalars

POOL_KEY = "resource_pool_id_normalized"


def pool_records(typed: DataFrame) -> DataFrame:
    """Deduplicate by normalized pool id, keeping the entire row with the lowest raw id.

    ``inventory_rows`` is the pool's row count before deduplication.
    """
    dedup_aggs = [
        F.min_by(column, "resource_pool_id").alias(column)
        for column in typed.columns
        if column != POOL_KEY
    ]
    pools = (
        typed.filter(F.col(POOL_KEY).isNotNull())
        .groupBy(POOL_KEY)
        .agg(*dedup_aggs, F.count("*").alias("inventory_rows"))
    )
    return prepare_skew_join_lookup(pools, POOL_KEY).select(
        *typed.columns, "inventory_rows"
    )


def is_in_service(day: Column) -> Column:
    """Return whether a pool is in service on ``day``. A pool with a null start date is never in service."""
    return (F.col("start_date") <= day) & (
        F.col("end_date").isNull() | (F.col("end_date") >= day)
    )


def get_active_pools(pools: DataFrame, date_range: DataFrame) -> DataFrame:
    """Return the pools with GPUs in service on the last day of ``date_range``, with its columns appended."""
    return with_scalars(pools, date_range).filter(
        is_in_service(F.col("last_day")) & (F.col("gpu_count") > 0)
    )
