"""Structured Streaming jobs: continuous ingest with quarantine and
accounting, windowed aggregates, stream joins and keyed state."""
