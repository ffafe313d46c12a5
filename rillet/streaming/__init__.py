"""Structured Streaming jobs: exactly-once ingest, streaming counts into upsert sinks,
late-tolerant windows with a side output, and stateful running counts."""
