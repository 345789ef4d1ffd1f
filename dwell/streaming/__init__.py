"""Structured Streaming jobs: continuous ingest, visits and summaries."""
