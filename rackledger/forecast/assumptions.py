"""Assumption tables published alongside each forecast."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rackledger.forecast.trends import INTERVAL_Z_SCORE
from rackledger.operators.reshape import literal_rows

_TREND_ASSUMPTIONS = {
    "method": "least-squares line, not below 0, times the factor for each month ahead",
    "range": f"{INTERVAL_Z_SCORE} standard errors of prediction on either side",
}
_ASSUMPTIONS_BY_FORECAST = {
    "cost": {
        "history": "ledger cost by usage month, 0 in months without cost",
        **_TREND_ASSUMPTIONS,
    },
    "demand": {
        "history": "daily rates and hourly peaks by usage month, 0 in months without usage",
        **_TREND_ASSUMPTIONS,
    },
    "procurement": {
        "history": "hourly demand of the last usage month, 0 in hours without usage",
        "method": "that demand times the factor for each month ahead, held cards at the fleet's reserved discount",
        "range": "none beyond the scenarios",
    },
}


def forecast_assumptions(
    spark: SparkSession, forecast_type: str, growth: Mapping[str, float]
) -> DataFrame:
    """Return one row of assumptions per scenario for the 'cost', 'demand' or 'procurement' forecast."""
    scenarios = [
        {"scenario": name, "monthly_growth_factor": float(factor)}
        for name, factor in growth.items()
    ]
    return literal_rows(
        spark,
        [scenario | _ASSUMPTIONS_BY_FORECAST[forecast_type] for scenario in scenarios],
    )
