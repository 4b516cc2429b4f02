"""Invoice totals from the stream of billing lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.cleaning.billing import clean_billing, is_ledger_line
from rackledger.cleaning.convert import prepare_table
from rackledger.fleet import prepare_billing_for_analysis
from rackledger.functions.numeric import total
from rackledger.functions.parsing import to_month
from rackledger.schema import BILLING, UNUSED_COMMITMENT
from rackledger.sources.outputs import OutputFolder
from rackledger.sources.stored_table import StoredTable
from rackledger.sources.workspace import materialize
from rackledger.streaming.jobs import StreamJob, TableStream

_AMOUNT_COLUMNS = ("ledger_cost_usd", "credit_usd", "unused_commitment_usd")


def _ledger_contributions(billing: DataFrame) -> DataFrame:
    """Return each line's ledger cost, credit (included in the ledger) and unused commitment (excluded from it)."""
    charge_type = F.col("charge_type")
    net_cost = F.col("net_cost_usd")
    return billing.select(
        "invoice_month",
        "team_id",
        F.when(is_ledger_line(), 1).alias("ledger_rows"),
        F.when(is_ledger_line(), net_cost).alias("ledger_cost_usd"),
        F.when(charge_type == "Credit", net_cost).alias("credit_usd"),
        F.when(charge_type == UNUSED_COMMITMENT, net_cost).alias(
            "unused_commitment_usd"
        ),
        F.col("recorded_at").alias("last_recorded_at"),
    )


def _aggregate_ledger_totals(parts: DataFrame) -> DataFrame:
    sums = [total(name).alias(name) for name in ("ledger_rows", *_AMOUNT_COLUMNS)]
    return parts.groupBy("invoice_month", "team_id").agg(
        *sums, F.max("last_recorded_at").alias("last_recorded_at")
    )


def ledger_totals_job(
    raw_stream: TableStream, pool_records: DataFrame, output: OutputFolder
) -> StreamJob:
    """Maintain each team's totals per invoice month. Late-arriving lines update their month regardless of its age."""

    def compute_totals(lines: DataFrame) -> DataFrame:
        return _aggregate_ledger_totals(
            _ledger_contributions(
                prepare_billing_for_analysis(
                    clean_billing(prepare_table(lines, BILLING), pool_records)
                )
            )
        )

    table = StoredTable(
        output.path_of("ledger_totals"),
        compute_totals(raw_stream.like),
        to_month("invoice_month"),
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(
            materialize(compute_totals(batch)), _aggregate_ledger_totals, batch_id
        )

    def read_result() -> DataFrame:
        # Round only on read, so the totals don't depend on batch boundaries.
        return table.read().withColumns(
            {name: F.round(name, 2) for name in _AMOUNT_COLUMNS}
        )

    return StreamJob(output, raw_stream, apply_batch, read_result)
