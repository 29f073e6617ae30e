"""Structured Streaming jobs: event ingestion into checkpointed Parquet sinks."""
