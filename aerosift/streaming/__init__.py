"""Structured Streaming jobs: landing, raw load, incremental mart and windowed stats.

Each job reads a file source as a stream, does its work in ``foreachBatch``
with the same batch operators as the batch jobs, and keeps its progress in a
checkpoint, so a stopped job resumes where it left off.  Writes are
idempotent per key, so a micro-batch replayed after a failure adds nothing.
"""
