"""Auditing, cleaning and cost analysis of GPU fleet telemetry and billing data with Spark."""

from rackledger.fleet import Fleet
from rackledger.session import build_session

__all__ = ["Fleet", "build_session"]
