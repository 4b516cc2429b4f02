"""Recommended treatments for audit issues, and the impact of omitting each one on reported metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackledger.audit.issues import ISSUE_SEVERITIES
from rackledger.cleaning.billing import is_ledger_line
from rackledger.cleaning.usage import trace_rules
from rackledger.functions.dates import month_label
from rackledger.functions.numeric import NEGLIGIBLE_THRESHOLD, zero_if_null
from rackledger.operators.reshape import explode_rows, literal_rows, union_by_name

# Issues whose treatment affects metrics. The remaining issues are valid blanks, which stay null.
TREATMENTS = {
    "repeated_record_id": "keep_one",
    "competing_records": "keep_revision",
    "nonstandard_id": "normalize",
    "missing_team": "fill_from_inventory",
    "local_month": "use_utc",
    "incomplete_telemetry": "keep_null",
}
ANALYSES = ("cost", "utilization", "sla", "growth")

_MEAN_METRICS = {"utilization": "gpu_utilization_pct", "sla": "availability_pct"}
_NONE_OMITTED = "nothing"


def _build_treatment_variants(
    df: DataFrame, baseline: dict, overrides: dict[str, dict]
) -> DataFrame:
    """Explode each row into a ``baseline`` row plus one row per omitted treatment, with its ``overrides`` applied."""
    omissions = (_NONE_OMITTED, *TREATMENTS)
    return df.select(
        "*",
        explode_rows(
            {"omitted": name} | baseline | overrides.get(name, {}) for name in omissions
        ),
    )


def _aggregate_cost_metrics(cleaned_billing: DataFrame) -> DataFrame:
    billing_team = F.col("team_id_normalized")
    attributed_team = F.col("attributed_team_id")
    totals = (
        cleaned_billing.filter(is_ledger_line())
        .groupBy(
            "team_id",
            billing_team,
            attributed_team,
            F.col("invoice_month").alias("month"),
        )
        .agg(F.sum("net_cost_usd").alias("cost"))
    )
    unnormalized_team = F.when(billing_team.isNotNull(), F.col("team_id")).otherwise(
        attributed_team
    )
    overrides = {
        "nonstandard_id": {"team": unnormalized_team},
        "missing_team": {"team": billing_team},
    }
    grouped = _build_treatment_variants(
        totals, {"team": attributed_team}, overrides
    ).groupBy("omitted", "team", "month")
    return grouped.agg(F.lit("cost").alias("analysis"), F.sum("cost").alias("value"))


def _aggregate_usage_metrics(typed_usage: DataFrame, local_zone: str) -> DataFrame:
    """Compute usage metrics for each treatment variant.

    Usage is pre-aggregated once at a grain that supports every variant, so only the aggregates are replicated.
    """
    team = F.col("team_id_normalized")
    timestamp = F.col("timestamp_utc")
    months = month_label(timestamp).alias("utc"), month_label(
        F.from_utc_timestamp(timestamp, local_zone)
    ).alias("local")
    totals = (
        union_by_name(trace_rules(typed_usage))
        .groupBy("team_id", team, *months, "volume_unit", "superseded", "copies")
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.col("business_volume").cast("decimal(20)")).alias("volume"),
            *(
                F.sum(metric).alias(f"{name}_sum")
                for name, metric in _MEAN_METRICS.items()
            ),
            *(
                F.count(metric).alias(f"{name}_rows")
                for name, metric in _MEAN_METRICS.items()
            ),
        )
    )
    baseline = {
        "team": team,
        "month": F.col("utc"),
        "weight": 1,
        "counts": ~F.col("superseded"),
        "null_is_0": False,
    }
    overrides = {
        "repeated_record_id": {"weight": F.col("copies")},
        "competing_records": {"counts": True},
        "nonstandard_id": {"team": F.when(team.isNotNull(), F.col("team_id"))},
        "local_month": {"month": F.col("local")},
        "incomplete_telemetry": {"null_is_0": True},
    }
    weight = F.col("weight")
    variants = _build_treatment_variants(totals, baseline, overrides).filter("counts")

    def build_mean_inputs(name: str) -> dict:
        row_count = F.when(F.col("null_is_0"), F.col("rows")).otherwise(
            F.col(f"{name}_rows")
        )
        return {
            "analysis": name,
            "unit": None,
            "amount": zero_if_null(f"{name}_sum"),
            "divisor": row_count,
        }

    growth_inputs = {
        "analysis": "growth",
        "unit": F.col("volume_unit"),
        "amount": None,
        "divisor": None,
    }
    value = F.when(
        F.col("analysis") == "growth", F.sum(weight * F.col("volume")).cast("double")
    ).otherwise(
        F.try_divide(F.sum(weight * F.col("amount")), F.sum(weight * F.col("divisor")))
    )
    metric_inputs = variants.select(
        "*", explode_rows([*map(build_mean_inputs, _MEAN_METRICS), growth_inputs])
    )
    return metric_inputs.groupBy("omitted", "team", "month", "analysis", "unit").agg(
        value.alias("value")
    )


def compute_treatment_impact(
    typed_usage: DataFrame, cleaned_billing: DataFrame, local_zone: str = "+08:00"
) -> DataFrame:
    """Per issue and analysis, count team-month metrics added, removed or changed by omitting only that treatment."""
    treated = F.try_element_at("values", F.lit(_NONE_OMITTED))
    untreated = F.try_element_at("values", "issue")
    abs_change = F.when(
        F.abs(untreated - treated) > NEGLIGIBLE_THRESHOLD, F.abs(untreated - treated)
    )
    impact = (
        union_by_name(
            [
                _aggregate_cost_metrics(cleaned_billing),
                _aggregate_usage_metrics(typed_usage, local_zone),
            ]
        )
        .dropna(subset="value")
        .groupBy("analysis", "team", "month", "unit")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("omitted", "value"))).alias(
                "values"
            )
        )
        .withColumn("issue", F.explode(F.lit(list(TREATMENTS))))
        .groupBy("issue", "analysis")
        .agg(
            F.count(treated).alias("figures"),
            F.count_if(
                abs_change.isNotNull() | (treated.isNull() != untreated.isNull())
            ).alias("changed_figures"),
            F.max(abs_change).alias("largest_change"),
        )
    )
    recommendations = [
        {
            "issue": issue,
            "analysis": analysis,
            "treatment": TREATMENTS.get(issue, "keep_null"),
        }
        for issue in ISSUE_SEVERITIES
        for analysis in ANALYSES
    ]
    report = literal_rows(typed_usage.sparkSession, recommendations).join(
        impact, ["issue", "analysis"], "left"
    )
    return report.withColumn(
        "figures", F.max("figures").over(Window.partitionBy("analysis"))
    ).fillna(0)
