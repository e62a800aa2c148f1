"""Structured Streaming jobs.

Each job returns a ``DataStreamWriter`` that checkpoints to its output directory. The caller sets
the trigger and starts the query. When restarted on the same directory, a job resumes from its
checkpoint with exactly-once semantics.
"""
