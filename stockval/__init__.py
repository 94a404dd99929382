"""FIFO stock valuation on Spark. End-to-end jobs are in ``stockval.plans``."""

from stockval.ledger import Ledger
from stockval.operators.valuation import (
    value_counts,
    value_requests,
    value_stocktake,
    value_worklist,
    value_worklist_since_count,
)
from stockval.session import build_session
from stockval.sources.warehouse import Warehouse

__all__ = [
    "Ledger",
    "Warehouse",
    "build_session",
    "value_counts",
    "value_requests",
    "value_stocktake",
    "value_worklist",
    "value_worklist_since_count",
]
