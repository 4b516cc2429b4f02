"""Data dictionary: source table schemas, the logical types of their string columns, and domain constants."""

from dataclasses import dataclass
from enum import Enum


class ColumnKind(Enum):
    """The logical type of a raw string column."""

    ID = "id"
    TEXT = "text"
    INTEGER = "integer"
    NUMBER = "number"
    DATE = "date"
    INSTANT = "instant"
    BOOLEAN = "boolean"

    @property
    def declared_type(self) -> str:
        """The type name shown in reports. IDs are reported as text."""
        return ColumnKind.TEXT.value if self is ColumnKind.ID else self.value

    @property
    def spark_type(self) -> str:
        """The Spark SQL type after casting."""
        return _SPARK_TYPES.get(self, "string")


_SPARK_TYPES = {
    ColumnKind.INTEGER: "bigint",
    ColumnKind.NUMBER: "double",
    ColumnKind.DATE: "date",
    ColumnKind.INSTANT: "timestamp",
    ColumnKind.BOOLEAN: "boolean",
}
CONVERTED_KINDS = tuple(_SPARK_TYPES)
NUMERIC_KINDS = (ColumnKind.INTEGER, ColumnKind.NUMBER)


@dataclass(frozen=True, eq=False)
class Table:
    """A source table and its columns, in file order."""

    name: str
    kinds: dict[str, ColumnKind]

    @property
    def columns(self) -> list[str]:
        return list(self.kinds)

    @property
    def key(self) -> str:
        """The intended primary key column. Source data can contain duplicate keys."""
        return self.columns[0]

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.kinds)

    def columns_of(self, *kinds: ColumnKind) -> list[str]:
        return [column for column, kind in self.kinds.items() if kind in kinds]


USAGE = Table(
    "resource_usage",
    {
        "usage_record_id": ColumnKind.ID,
        "timestamp_utc": ColumnKind.INSTANT,
        "resource_pool_id": ColumnKind.ID,
        "team_id": ColumnKind.ID,
        "product_id": ColumnKind.ID,
        "workload_type": ColumnKind.TEXT,
        "allocated_gpu_count": ColumnKind.INTEGER,
        "active_gpu_count": ColumnKind.NUMBER,
        "gpu_utilization_pct": ColumnKind.NUMBER,
        "memory_utilization_pct": ColumnKind.NUMBER,
        "business_volume": ColumnKind.INTEGER,
        "volume_unit": ColumnKind.TEXT,
        "p95_latency_ms": ColumnKind.NUMBER,
        "queue_time_seconds": ColumnKind.NUMBER,
        "availability_pct": ColumnKind.NUMBER,
        "telemetry_status": ColumnKind.TEXT,
    },
)

BILLING = Table(
    "cloud_billing",
    {
        "billing_line_id": ColumnKind.ID,
        "invoice_month": ColumnKind.TEXT,
        "usage_start_date": ColumnKind.DATE,
        "usage_end_date": ColumnKind.DATE,
        "resource_pool_id": ColumnKind.ID,
        "team_id": ColumnKind.ID,
        "contract_id": ColumnKind.ID,
        "charge_type": ColumnKind.TEXT,
        "procurement_model": ColumnKind.TEXT,
        "billed_gpu_hours": ColumnKind.NUMBER,
        "unit_rate_usd": ColumnKind.NUMBER,
        "gross_cost_usd": ColumnKind.NUMBER,
        "discount_usd": ColumnKind.NUMBER,
        "net_cost_usd": ColumnKind.NUMBER,
        "currency": ColumnKind.TEXT,
        "recorded_at": ColumnKind.INSTANT,
    },
)

INVENTORY = Table(
    "resource_inventory",
    {
        "resource_pool_id": ColumnKind.ID,
        "team_id": ColumnKind.ID,
        "product_id": ColumnKind.ID,
        "workload_type": ColumnKind.TEXT,
        "gpu_model": ColumnKind.TEXT,
        "gpu_count": ColumnKind.INTEGER,
        "region": ColumnKind.TEXT,
        "cloud_provider": ColumnKind.TEXT,
        "procurement_model": ColumnKind.TEXT,
        "contract_id": ColumnKind.ID,
        "start_date": ColumnKind.DATE,
        "end_date": ColumnKind.DATE,
        "hourly_list_price_usd": ColumnKind.NUMBER,
        "effective_hourly_rate_usd": ColumnKind.NUMBER,
        "failover_role": ColumnKind.TEXT,
        "environment": ColumnKind.TEXT,
        "cost_center": ColumnKind.ID,
    },
)

SLA = Table(
    "team_sla",
    {
        "sla_id": ColumnKind.ID,
        "team_id": ColumnKind.ID,
        "product_id": ColumnKind.ID,
        "workload_type": ColumnKind.TEXT,
        "region": ColumnKind.TEXT,
        "effective_from": ColumnKind.DATE,
        "effective_to": ColumnKind.DATE,
        "priority_tier": ColumnKind.TEXT,
        "availability_target_pct": ColumnKind.NUMBER,
        "p95_latency_target_ms": ColumnKind.INTEGER,
        "max_queue_time_seconds": ColumnKind.INTEGER,
        "min_spare_capacity_pct": ColumnKind.NUMBER,
        "rto_minutes": ColumnKind.INTEGER,
        "interruptible_allowed": ColumnKind.BOOLEAN,
        "business_owner": ColumnKind.TEXT,
    },
)

EVENTS = Table(
    "business_events",
    {
        "event_id": ColumnKind.ID,
        "event_type": ColumnKind.TEXT,
        "start_timestamp_utc": ColumnKind.INSTANT,
        "end_timestamp_utc": ColumnKind.INSTANT,
        "team_id": ColumnKind.ID,
        "product_id": ColumnKind.ID,
        "region": ColumnKind.TEXT,
        "severity": ColumnKind.TEXT,
        "expected_impact": ColumnKind.TEXT,
        "event_description": ColumnKind.TEXT,
        "source_system": ColumnKind.TEXT,
    },
)

TABLES = (USAGE, BILLING, INVENTORY, SLA, EVENTS)


def get_table(name: str) -> Table:
    by_name = {table.name: table for table in TABLES}
    if name not in by_name:
        raise ValueError(f"there is no table {name}, only {', '.join(by_name)}")
    return by_name[name]


# Raw telemetry feed: one row per unparsed CSV line.
FEED_NAME = "usage_feed"
FEED_SCHEMA = (
    "line_id bigint, delivery_id bigint, received_at timestamp, line_text string"
)

# Planning inputs that supplement the source exports, stored as typed Parquet.
PLANNING_SCHEMAS = {
    "commitment_contracts": "term_id bigint, contract_id string, end_date date, cancellation_fee_usd double",
    "data_residency": "team_id string, product_id string, allowed_regions array<string>",
    "gpu_supply": "region string, gpu_model string, available_gpus bigint, hourly_price_usd double",
    "action_costs": "estimate_id long, team_id string, action string, engineering_cost_usd double, duration_days long",
}

# Suffix that marks a normalized usage record ID as a revision.
REVISION_SUFFIX = "-R"
# Product ID for shared platform capacity.
SHARED_PRODUCT = "PRD-SHARED"
# Informational charge type for idle commitment. Excluded from the ledger because other lines already bill it.
UNUSED_COMMITMENT = "UnusedCommitment"
# Charge types with and without billed GPU hours.
CAPACITY_CHARGES = ("Usage", "Commitment")
NON_HOURLY_CHARGES = ("Credit", "Adjustment", "Support")
# Procurement models that require a contract, and those that don't.
COMMITTED_MODELS = ("Reserved", "SavingsPlan")
UNCOMMITTED_MODELS = ("Owned", "OnDemand")
# Workloads that run as queued jobs rather than serving requests.
QUEUED_WORKLOADS = ("Batch", "Training")
# Failover roles of intentionally idle pools.
STANDBY_ROLES = ("WarmStandby", "DR")
# The most critical priority tier.
CRITICAL_TIER = "P0"

# Allowed values for each enum column, across all tables.
ENUMS = {
    "workload_type": ("Inference", *QUEUED_WORKLOADS),
    "volume_unit": ("requests", "k_pages", "jobs"),
    "telemetry_status": ("complete", "partial", "late"),
    "charge_type": (*CAPACITY_CHARGES, *NON_HOURLY_CHARGES, UNUSED_COMMITMENT),
    "procurement_model": (*COMMITTED_MODELS, *UNCOMMITTED_MODELS),
    "currency": ("USD",),
    "failover_role": ("Primary", *STANDBY_ROLES, "None"),
    "environment": ("Production", "Research", "Development"),
    "priority_tier": ("P0", "P1", "P2", "P3"),
    "event_type": (
        "Launch",
        "Customer",
        "Campaign",
        "TrainingRun",
        "Incident",
        "Migration",
        "Procurement",
        "Pricing",
        "Capacity",
    ),
    "severity": ("info", "low", "medium", "high", "critical"),
}
