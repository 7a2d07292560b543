"""Structured Streaming ingest of orders: current orders, deduplicated lines
and daily sales, all restartable from their checkpoints."""
