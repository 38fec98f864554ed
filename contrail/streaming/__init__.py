"""Incremental jobs: Structured Streaming sources with foreachBatch upserts.

Every job keeps its progress in a checkpoint folder and writes idempotently
per micro-batch, so a batch replayed after a failure or restart changes
nothing twice.
"""
