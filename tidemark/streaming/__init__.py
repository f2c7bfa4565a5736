"""Structured Streaming jobs: each reads a folder of arriving Parquet files, keeps its state in a
checkpoint, and publishes every micro-batch's output under ``batch=<id>`` (rewritten whole if the
batch is replayed), so a restart from the same checkpoint never repeats or loses work."""
