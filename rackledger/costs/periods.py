"""Restate cost from invoice month to usage period. Each line is prorated evenly over the days in its period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.cleaning.billing import has_valid_period
from rackledger.functions.dates import days_spanned, month_label
from rackledger.functions.numeric import total
from rackledger.functions.parsing import to_month
from rackledger.operators.reshape import explode_rows

PERIOD_COLUMNS = ("usage_start_date", "usage_end_date")


def filter_priced_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null ``net_cost_usd``."""
    return lines.filter(F.col("net_cost_usd").isNotNull())


def period_days() -> Column:
    return days_spanned(*PERIOD_COLUMNS)


def overlap_days(first_day: Column | str, last_day: Column | str) -> Column:
    """Count the days of a line's period within a range that must overlap it. A null ``last_day`` is open-ended."""
    start, end = PERIOD_COLUMNS
    return days_spanned(F.greatest(start, first_day), F.least(end, last_day))


def split_by_month(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per ``usage_month`` with its ``days``. Both are null without a valid period."""
    first_month, last_month = (F.trunc(column, "month") for column in PERIOD_COLUMNS)
    months = F.when(
        has_valid_period(),
        F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH")),
    )
    month_start = F.col("month_start")
    return (
        lines.withColumn("month_start", F.explode_outer(months))
        .withColumn("usage_month", month_label(month_start))
        .withColumn(
            "days",
            F.when(
                month_start.isNotNull(),
                overlap_days(month_start, F.last_day(month_start)),
            ),
        )
        .drop("month_start")
    )


def prorate_to_month(amount_column: str) -> Column:
    """Prorate an amount by the days in a ``split_by_month`` row. Lines without a valid period keep the full amount."""
    return F.coalesce(
        F.try_divide(F.col(amount_column) * F.col("days"), period_days()), amount_column
    )


def restate_by_usage_month(ledger: DataFrame) -> DataFrame:
    """Restate each priced ledger line by usage month. A line's rows sum to its net cost."""
    return split_by_month(filter_priced_lines(ledger)).select(
        "billing_line_id",
        "invoice_month",
        "usage_month",
        "pool_id",
        "team_id",
        "charge_type",
        "days",
        prorate_to_month("net_cost_usd").alias("cost_usd"),
    )


def aggregate_monthly_cost(ledger: DataFrame, *keys: str) -> DataFrame:
    """Aggregate prorated ``cost_usd`` by ``usage_month`` and ``keys``."""
    restated = split_by_month(filter_priced_lines(ledger))
    return restated.groupBy("usage_month", *keys).agg(
        F.sum(prorate_to_month("net_cost_usd")).alias("cost_usd")
    )


def compare_invoice_and_usage_months(ledger: DataFrame) -> DataFrame:
    """Compute each month's invoiced cost, its usage cost, and the usage cost invoiced in a different month."""
    invoice_month = month_label(to_month("invoice_month"))
    usage_month = F.col("usage_month")
    cost = F.col("cost_usd")
    unpivoted_months = explode_rows(
        [
            {"month": invoice_month, "by_invoice": True},
            {"month": usage_month, "by_invoice": False},
        ]
    )
    by_invoice = F.col("by_invoice")
    return (
        aggregate_monthly_cost(ledger, "invoice_month")
        .select(
            cost,
            (~invoice_month.eqNullSafe(usage_month)).alias("shifted"),
            unpivoted_months,
        )
        .groupBy("month")
        .agg(
            total(cost, by_invoice).alias("invoiced_usd"),
            total(cost, ~by_invoice).alias("used_usd"),
            total(cost, ~by_invoice & F.col("shifted")).alias("invoiced_elsewhere_usd"),
        )
    )


def aggregate_daily_cost(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate prorated ``cost_usd`` by ``keys`` and ``day``, excluding lines without a valid period."""
    return (
        filter_priced_lines(ledger)
        .filter(has_valid_period())
        .withColumn("cost_usd", F.col("net_cost_usd") / period_days())
        .withColumn("day", F.explode(F.sequence(*PERIOD_COLUMNS)))
        .groupBy(*keys, "day")
        .agg(F.sum("cost_usd").alias("cost_usd"))
    )
