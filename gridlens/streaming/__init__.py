"""Structured Streaming jobs over the broker feed and the metrics store.

A sink adds each micro-batch to its table in one step and skips it when it is replayed
after a restart, so nothing is written twice. Buckets and buffers are appended as
updates and read back with the last batch winning per key.
"""
