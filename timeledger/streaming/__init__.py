"""Structured Streaming jobs of the ledger."""
