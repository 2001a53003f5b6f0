"""Structured Streaming versions of the jobs.

Streams read the request logs as files arrive, keep per-key state in Spark's
checkpointed state store, and write each micro-batch's outputs once, keyed by
its batch id, so a restart from the checkpoint never writes twice.
"""
