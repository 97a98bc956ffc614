"""Readers for stored tables and the broker feed, and idempotent sinks."""
