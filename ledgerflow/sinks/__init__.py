"""Outputs: delimited text and partitioned, idempotent table writes."""
