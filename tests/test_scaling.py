"""Tests for query plan properties that only matter on large or skewed tables."""

import random
import re

import pytest

from rackledger.catalog import get_all_queries
from rackledger.session import temporary_settings
from tests.support import assert_same_rows, get_explain_plan, run_reference_sql
from tests.tables import at, billing_row, pool_row, rule_row, usage_row, write_tables

# Simulate a cluster where lookups are too large to broadcast, with AQE skew thresholds scaled down to the test data.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    """Write skewed tables: one pool-hour has a third of the usage, even after cleaning, and its pool a third of the billing rows."""
    rng = random.Random(4)
    owners = [
        {"resource_pool_id": f"POOL-{i}", "team_id": f"TEAM-{i}"} for i in range(400)
    ]
    usage_rows, billing_rows = [], []
    for i in range(12_000):
        owner, hour = (owners[0], 0) if i % 3 == 0 else (rng.choice(owners), i)
        record_id = f"OBS-{rng.random()}{'-R' * (i % 20 > 0)}"
        usage_rows.append(
            usage_row(
                **owner,
                usage_record_id=record_id,
                timestamp_utc=at(hour),
                p95_latency_ms=rng.random(),
            )
        )
        billing_rows.append(
            billing_row(
                resource_pool_id=owner["resource_pool_id"],
                team_id="",
                net_cost_usd=rng.random(),
            )
        )
    return write_tables(
        tmp_path_factory.mktemp("skewed"),
        resource_usage=usage_rows,
        cloud_billing=billing_rows,
        resource_inventory=[pool_row(**owner) for owner in owners],
        team_sla=[rule_row(team_id=owner["team_id"]) for owner in owners],
    )


@pytest.mark.parametrize(
    ("name", "join_keys"),
    [("usage_sla_match", {"timestamp_utc", "pool_id", "team_id"})],
)
def test_every_join_splits_skewed_partitions(spark, skewed_dir, name, join_keys):
    with temporary_settings(spark, LARGE_CLUSTER_CONF):
        result_df = get_all_queries()[name](spark, skewed_dir)

        assert_same_rows(result_df, run_reference_sql(name, skewed_dir))
        assert (
            set(re.findall(r"Join\(skew=true\) \[(\w+)", get_explain_plan(result_df)))
            == join_keys
        )
