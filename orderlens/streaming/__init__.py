"""Structured Streaming jobs over landing exports.

Each job reads a landing folder as a file stream, keeps its per-key state in Spark's checkpointed
state store, and publishes through ``foreachBatch`` with writes that are idempotent per
micro-batch, so a restart from the checkpoint neither loses nor doubles anything.
"""
