"""Structured Streaming versions of ingestion, tag extraction, metrics and attribution.

Each job reads a stored table as a file stream, keeps its progress (and any
state) in a checkpoint folder, and writes to a sink that a restart neither
loses nor repeats: the Parquet file sink commits each micro-batch through its
own log, and ``foreachBatch`` sinks write results that are idempotent per batch.
"""
