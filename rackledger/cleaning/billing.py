"""Team attribution for billing lines, and the predicates that define the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.cleaning.inventory import POOL_KEY
from rackledger.schema import UNUSED_COMMITMENT


def clean_billing(typed: DataFrame, pools: DataFrame) -> DataFrame:
    """Attribute each billing line to its team, falling back to the pool owner, and record the attribution source.

    No rows are added or dropped.
    """
    pool_owners = pools.select(POOL_KEY, F.col("team_id_normalized").alias("owner"))
    billing_team = F.col("team_id_normalized")
    return typed.join(pool_owners, POOL_KEY, "left").select(
        *typed.columns,
        F.coalesce(billing_team, "owner").alias("attributed_team_id"),
        F.when(billing_team.isNotNull(), "billing")
        .otherwise("inventory")
        .alias("team_attribution_source"),
    )


def is_ledger_line() -> Column:
    """Return whether a line counts as cost. Unused commitment memos and lines with a null charge type are excluded."""
    return F.col("charge_type") != UNUSED_COMMITMENT


def has_valid_period() -> Column:
    """Return whether both period dates are present and the end is on or after the start. Never null."""
    return F.coalesce(
        F.col("usage_end_date") >= F.col("usage_start_date"), F.lit(False)
    )
