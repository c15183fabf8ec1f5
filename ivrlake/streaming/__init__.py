"""Incremental jobs: streams of call-log batches merged into bucketed tables."""
