"""Meterhouse: a PySpark data warehouse for taxi trips, from monthly CSV files to dashboard metrics."""

from meterhouse.operators.star import Star
from meterhouse.sources.snapshot import Snapshot
from meterhouse.sources.warehouse import Warehouse

__all__ = ["Snapshot", "Star", "Warehouse"]
