"""Ingest exports, snapshots and corrections into persistent tables."""
