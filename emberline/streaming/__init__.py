"""Structured Streaming utilities: message brokers, triggers, snapshots and incremental runs."""
