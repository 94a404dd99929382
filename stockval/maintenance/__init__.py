"""Warehouse ledger maintenance. Each change is a single commit, so interrupted jobs can be rerun."""
