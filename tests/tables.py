"""Builders for test input tables. All values are synthetic, and the invalid ones are intentional."""

import random
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rackledger.schema import (
    BILLING,
    FEED_NAME,
    PLANNING_SCHEMAS,
    TABLES,
    USAGE,
    ColumnKind,
)

FEED = pa.schema(
    {
        "line_id": pa.int64(),
        "delivery_id": pa.int64(),
        "received_at": pa.timestamp("us", "UTC"),
        "line_text": pa.string(),
    }
)
START = datetime(2024, 1, 1)

# Synthetic values that CSV readers and writers often corrupt.
EDGE_CASE_STRINGS = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    '"quoted"',
    "line\nbreak",
    "windows\r\nbreak",
    "lone\rreturn",
    "\n",
    " padded ",
    " ",
    "\ttab\t",
    "back\\slash\\",
    '\\"',
    "#no comment",
    "冷却 ✅ é",
    "None",
    "null",
    "x" * 100_000,
    None,
]

_id_counter = count(1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "long": pa.int64(),
    "date": pa.date32(),
    "array<string>": pa.list_(pa.string()),
}

_DIRTY_VALUES = {
    ColumnKind.ID: ["", " ", "\t", " x_1\u3000", "x 1"],
    ColumnKind.TEXT: ["", " ", 'a,"b"\nc'],
    ColumnKind.INTEGER: ["", " ", "0", "-3", "8.0", " 1e1 ", "2.5", "1_0"],
    ColumnKind.NUMBER: [
        "",
        " ",
        "0",
        "-0.0",
        "-2.5",
        "+.5",
        "1e2",
        "NaN",
        "12d",
        "1e999",
    ],
    ColumnKind.DATE: ["", "2023-02-30", "2023-05", " 2023-06-15 ", "2023-12-31"],
    ColumnKind.INSTANT: [
        "",
        "2023-06-01T24:00:00Z",
        "2023-06-30 23:59:59.999999",
        "2023-07-01T02:30:00+05:30",
    ],
    ColumnKind.BOOLEAN: ["", "yes", "\tTRUE "],
}


def at(hours: float = 0, days: int = 0) -> str:
    """Return the ISO 8601 UTC timestamp at the given offset from ``START``."""
    return (START + timedelta(days=days, hours=hours)).isoformat() + "Z"


def format_date_offset(days: int) -> str:
    """Return the ISO 8601 date at the given offset from ``START``."""
    return at(days=days)[:10]


def usage_row(**overrides) -> dict:
    return {
        "usage_record_id": f"OBS-{next(_id_counter)}",
        "timestamp_utc": at(),
        "resource_pool_id": "POOL-1",
        "team_id": "TEAM-A",
        "product_id": "PRD-A",
        "workload_type": "Inference",
        "allocated_gpu_count": 8,
        "active_gpu_count": 4,
        "gpu_utilization_pct": 50,
        "memory_utilization_pct": 40,
        "business_volume": 1000,
        "volume_unit": "requests",
        "p95_latency_ms": 100,
        "queue_time_seconds": None,
        "availability_pct": 99.9,
        "telemetry_status": "complete",
    } | overrides


def billing_row(**overrides) -> dict:
    return {
        "billing_line_id": f"CHG-{next(_id_counter)}",
        "invoice_month": "2024-01",
        "usage_start_date": format_date_offset(0),
        "usage_end_date": format_date_offset(0),
        "resource_pool_id": "POOL-1",
        "team_id": "TEAM-A",
        "charge_type": "Usage",
        "procurement_model": "OnDemand",
        "billed_gpu_hours": 192,
        "gross_cost_usd": 100,
        "discount_usd": 0,
        "net_cost_usd": 100,
    } | overrides


def pool_row(**overrides) -> dict:
    return {
        "resource_pool_id": "POOL-1",
        "team_id": "TEAM-A",
        "product_id": "PRD-A",
        "workload_type": "Inference",
        "gpu_model": "G1-40GB",
        "gpu_count": 8,
        "region": "north",
        "procurement_model": "OnDemand",
        "start_date": format_date_offset(0),
        "hourly_list_price_usd": 2,
        "effective_hourly_rate_usd": 2,
        "failover_role": "None",
        "environment": "Production",
    } | overrides


def rule_row(**overrides) -> dict:
    return {
        "sla_id": f"RULE-{next(_id_counter)}",
        "team_id": "TEAM-A",
        "product_id": "PRD-A",
        "workload_type": "Inference",
        "region": "north",
        "effective_from": format_date_offset(0),
        "priority_tier": "P2",
        "p95_latency_target_ms": 200,
        "min_spare_capacity_pct": 0,
    } | overrides


def event_row(**overrides) -> dict:
    return {
        "event_id": f"NOTE-{next(_id_counter)}",
        "event_type": "Incident",
        "start_timestamp_utc": at(),
    } | overrides


def line(
    pool_id: str | None,
    team: str | None,
    net_cost: float | None,
    first: int = 0,
    last: int | None = None,
    **overrides,
):
    period = {
        "usage_start_date": format_date_offset(first),
        "usage_end_date": format_date_offset(first if last is None else last),
    }
    return (
        billing_row(
            resource_pool_id=pool_id, team_id=team, net_cost_usd=net_cost, **period
        )
        | overrides
    )


def pool(pool_id: str, team: str, product: str, **overrides):
    return (
        pool_row(resource_pool_id=pool_id, team_id=team, product_id=product) | overrides
    )


def team_usage_row(
    pool_id: str,
    team: str | None,
    product: str,
    active_gpus: float | None,
    hour: int = 0,
    day: int = 0,
    **overrides,
):
    dimensions = {"resource_pool_id": pool_id, "team_id": team, "product_id": product}
    return (
        usage_row(
            **dimensions, active_gpu_count=active_gpus, timestamp_utc=at(hour, day)
        )
        | overrides
    )


def feed_row(line: dict | str | None, delivery: int = 1) -> dict:
    """Build a feed record from raw text or a usage row. Consecutive deliveries arrive one day apart."""
    if isinstance(line, dict):
        line = ",".join(
            "" if line[column] is None else str(line[column])
            for column in USAGE.columns
        )
    received_at = START.replace(tzinfo=timezone.utc) + timedelta(days=100 + delivery)
    return {
        "line_id": next(_id_counter),
        "delivery_id": delivery,
        "received_at": received_at,
        "line_text": line,
    }


def create_string_table(rows: list[dict], columns: list[str]) -> pa.Table:
    def to_string(value) -> str | None:
        return None if value is None else str(value)

    return pa.table(
        {
            column: pa.array([to_string(row.get(column)) for row in rows], pa.string())
            for column in columns
        }
    )


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    for table in TABLES:
        string_table = create_string_table(rows.get(table.name, []), table.columns)
        pq.write_table(
            string_table, data_dir / f"{table.name}.parquet", row_group_size=2000
        )
    pq.write_table(
        pa.Table.from_pylist(rows.get(FEED_NAME, []), FEED),
        data_dir / f"{FEED_NAME}.parquet",
    )
    for name, schema in PLANNING_SCHEMAS.items():
        fields = [
            (column, _ARROW_TYPES.get(dtype, dtype))
            for column, dtype in map(str.split, schema.split(","))
        ]
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), pa.schema(fields)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def create_dirty_copy(
    source_dir: str, target_dir: Path, seed: int = 0, fraction: float = 0.02
) -> str:
    """Copy a dataset, corrupting a ``fraction`` of the cells, duplicating some fact rows, and randomizing row order."""
    rng = random.Random(seed)
    tables = {
        name: read_rows(source_dir, name) for name in (FEED_NAME, *PLANNING_SCHEMAS)
    }
    for table in TABLES:
        rows = tables[table.name] = read_rows(source_dir, table.name)
        if table in (USAGE, BILLING):
            rows += [dict(row) for row in rng.sample(rows, len(rows) // 20)]
        for column in table.columns[1:]:
            for row in rng.sample(rows, 1 + int(len(rows) * fraction)):
                row[column] = rng.choice([None, *_DIRTY_VALUES[table.kinds[column]]])
        rng.shuffle(rows)
    return write_tables(target_dir, **tables)
