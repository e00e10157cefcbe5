"""Structured Streaming jobs: incremental ingest, silver refinement and
continuous rules over the transaction stream."""
