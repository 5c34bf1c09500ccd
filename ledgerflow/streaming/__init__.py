"""Structured Streaming jobs that keep the tables current as ledger files land."""
