"""Structured Streaming jobs: continuous raw ingestion, request serving and run status.

Each job reads a landing folder as a file stream, keeps its progress in a checkpoint
folder and writes with ``foreachBatch`` so that a batch re-run after a failure rewrites
the same output (exactly-once results across stops and restarts).
"""
